"""Column expressions over file names: kinds, parts, zone keys and versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedhouse.functions.text import before_first, col_of, compact_text, compact_timestamp

# Kinds of a paired-feed file, tested in this order on the lower-cased name.
FEED_KIND_MARKERS = (("_data", "DATA"), ("_adhoc", "ADHOC"), ("_recon", "RECON"))
FEED_NAME_PATTERN = r"^(.+)_([A-Za-z]+)_([0-9]{14})\.(.*)$"
DATA_SUFFIXES = (".dat", ".csv.gz")
CONTROL_SUFFIXES = (".trg",)


def file_stem(name) -> Column:
    """Text before the first dot (the whole name when there is none)."""
    return before_first(name, ".")


def feed_kind(name) -> Column:
    """struct(feed_type, role) from substrings of the name, without case."""
    low = F.lower(col_of(name))
    has_ext = low.contains(".trg") | low.contains(".dat")
    feed_type = F.lit("UNKNOWN")
    for marker, kind in reversed(FEED_KIND_MARKERS):
        feed_type = F.when(low.contains(marker) & has_ext, F.lit(kind)).otherwise(feed_type)
    role = F.when(feed_type == "UNKNOWN", F.lit(None).cast("string")) \
        .when(low.contains(".trg"), F.lit("CONTROL")).otherwise(F.lit("DATA"))
    return F.struct(feed_type.alias("feed_type"), role.alias("role"))


def feed_name_parts(name) -> Column:
    """struct(feed, file_type, file_ts, ext) of <feed>_<type>_<ts>.<ext>, else nulls."""
    n = col_of(name)
    ts = compact_timestamp(F.regexp_extract(n, FEED_NAME_PATTERN, 3))
    ok = n.rlike(FEED_NAME_PATTERN) & ts.isNotNull()

    def part(i):
        return F.when(ok, F.regexp_extract(n, FEED_NAME_PATTERN, i))

    return F.struct(part(1).alias("feed"), part(2).alias("file_type"),
                    F.when(ok, ts).alias("file_ts"), part(4).alias("ext"))


def zone_folder(provider, connection, schema, table, when) -> Column:
    """provider/connection/schema/table/Y/M/D with unpadded date parts."""
    w = col_of(when)
    return F.concat(col_of(provider), F.lit("/"), col_of(connection), F.lit("/"),
                    col_of(schema), F.lit("/"), col_of(table), F.lit("/"),
                    F.year(w).cast("string"), F.lit("/"), F.month(w).cast("string"),
                    F.lit("/"), F.dayofmonth(w).cast("string"))


def raw_zone_key(provider, connection, schema, table, when, file_name) -> Column:
    return F.concat(zone_folder(provider, connection, schema, table, when), F.lit("/"),
                    col_of(file_name))


def stage_zone_key(provider, connection, schema, table, when, sequence, quarantine=False) -> Column:
    """<folder>/<table>_<sequence>[_QUARANTINE].parquet, null without a sequence."""
    suffix = "_QUARANTINE.parquet" if quarantine else ".parquet"
    return F.concat(zone_folder(provider, connection, schema, table, when), F.lit("/"),
                    col_of(table), F.lit("_"), col_of(sequence).cast("string"), F.lit(suffix))


def zone_date(feed_type, extract_end, modified) -> Column:
    """Paired feeds are dated by extract end, plain feeds by modification time."""
    return F.when(col_of(feed_type).isNotNull(), col_of(extract_end)).otherwise(col_of(modified))


def landing_date(feed_type, extract_end, modified) -> Column:
    """The date under which a file is stored: a paired file without a usable extract end goes by its modification time."""
    return F.coalesce(zone_date(feed_type, extract_end, modified), col_of(modified))


def split_last_dot(name) -> tuple[Column, Column]:
    """(stem, extension with its dot) split at the last dot."""
    n = col_of(name)
    has_dot = n.contains(".")
    stem = F.when(has_dot, F.regexp_extract(n, r"^(.*)\.[^.]*$", 1)).otherwise(n)
    ext = F.when(has_dot, F.regexp_extract(n, r"(\.[^.]*)$", 1)).otherwise(F.lit(""))
    return stem, ext


def next_version_name(name) -> Column:
    """A stem ending V<n> becomes V<n+1>; any other stem gets _V1."""
    stem, ext = split_last_dot(name)
    m = r"^(.*V)([0-9]+)$"
    bumped = F.concat(F.regexp_extract(stem, m, 1),
                      (F.regexp_extract(stem, m, 2).cast("decimal(38,0)") + 1).cast("string"))
    new_stem = F.when(stem.rlike(m), bumped).otherwise(F.concat(stem, F.lit("_V1")))
    return F.concat(new_stem, ext)


def restatement_name(name) -> Column:
    """Insert _RESTATE before the last dot."""
    stem, ext = split_last_dot(name)
    return F.concat(stem, F.lit("_RESTATE"), ext)


def report_file_name(pattern: str, date_value, quarter_number=None, restatement=False) -> Column:
    """Fill <date> in a name pattern; quarters append _Q<n> after the date."""
    before, _, after = pattern.partition("<date>")
    parts = [F.lit(before), compact_text(date_value)]
    if quarter_number is not None:
        parts += [F.lit("_Q"), col_of(quarter_number).cast("string")]
    parts.append(F.lit(after))
    name = F.concat(*parts)
    if isinstance(restatement, bool):
        return restatement_name(name) if restatement else name
    return F.when(col_of(restatement), restatement_name(name)).otherwise(name)


def record_link(base_url: str, id_col, present, kind_ok) -> Column:
    """Base URL + id when the id is present and of the linked type, else null."""
    return F.when(col_of(present) & col_of(kind_ok), F.concat(F.lit(base_url), col_of(id_col)))
