"""Obfuscated identifiers for ids that a recipient's reports name for the first time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.plans.store import AppendTable

ID = ["recipient_id", "id_type", "original_id"]


def known_ids(id_map: DataFrame) -> DataFrame:
    """One obfuscated id per recipient and id, the smallest; recipients compare without case and outer spaces."""
    named = id_map.where("original_id is not null").withColumn("recipient_id", F.upper(F.trim("recipient_id")))
    return named.groupBy(*ID).agg(F.min("obfuscated_id").alias("obfuscated_id"))


def obfuscate_new_ids(id_map: AppendTable, more_ids: DataFrame) -> DataFrame:
    """Give every id an obfuscated id for every recipient and add the new ones to the map.

    The ids are those of the map and of ``more_ids`` (id_type, original_id).  New
    values are random, so nobody can work them out from the id; they are read
    back from the map, where a later run finds them too.
    """
    current = id_map.read()
    before = known_ids(current)
    # There are as many recipients as partners.
    recipients = [r[0] for r in current.select(F.upper(F.trim("recipient_id"))).distinct().collect()]
    ids = current.select("id_type", "original_id").unionByName(more_ids.select("id_type", "original_id")).where("original_id is not null").distinct()
    wanted = ids.withColumn("recipient_id", F.explode(F.array(*[F.lit(r) for r in recipients]).cast("array<string>")))
    missing = wanted.join(before, ID, "left_anti")
    if not missing.isEmpty():
        id_map.append(missing.withColumn("obfuscated_id", F.expr("uuid()")))
    old = before.select(*ID, F.lit(False).alias("is_new"))
    return known_ids(id_map.read()).join(old, ID, "left").select(*ID, "obfuscated_id", F.coalesce("is_new", F.lit(True)).alias("is_new"))
