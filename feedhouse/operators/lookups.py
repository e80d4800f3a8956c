"""Identifier lookups, the product-code map and contact lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_ids(id_map: DataFrame, recipient_prefix: str | None = None, original_ids: DataFrame | None = None,
               obfuscated_ids: DataFrame | None = None) -> DataFrame:
    """id_map rows passing every given filter.

    The recipient filter matches the upper-cased prefix at the start of the
    stored recipient id; id lists are tables and join as semi-joins.
    """
    out = id_map
    if recipient_prefix:
        out = out.where(F.col("recipient_id").startswith(recipient_prefix.upper()))
    if original_ids is not None:
        out = out.join(original_ids.select(F.col(original_ids.columns[0]).alias("original_id")),
                       "original_id", "left_semi")
    if obfuscated_ids is not None:
        out = out.join(obfuscated_ids.select(F.col(obfuscated_ids.columns[0]).alias("obfuscated_id")),
                       "obfuscated_id", "left_semi")
    return out


def apply_map_edits(current: DataFrame, removals: DataFrame, additions: DataFrame,
                    key: list[str]) -> DataFrame:
    """Remove rows, then add rows; the saved map holds each pair once."""
    kept = current.join(removals.select(*key), key, "left_anti")
    return kept.unionByName(additions.select(*key)).distinct()


def contact_history_rows(persons: DataFrame, list_name: str, added_at, extra: tuple[str, ...] = (
        "referral_id", "order_id", "item_number")) -> DataFrame:
    """History rows; the extra ids are filled only when all of them exist."""
    have_all = all(c in persons.columns for c in extra)
    cols = [F.col("person_id").cast("string").alias("person_id")]
    for c in extra:
        cols.append((F.col(c).cast("string") if have_all else F.lit(None).cast("string")).alias(c))
    cols += [F.lit(list_name).alias("list_name"), F.lit(added_at).cast("timestamp_ntz").alias("date_added")]
    return persons.select(*cols)
