"""Records rebuilt from all deliveries: their history, and their state without some files.

A delivery is one version of a file.  It sets the records that its lines name;
an ad-hoc file first removes all records of its provider.  Instead of replaying
the files, each line is given the time of the next removal after its file,
which a single window over the (few) file versions finds.  Lines are combined
per record and time before they meet, so a record that is delivered often costs
at most one small row per file version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.datasets import EVENT_FIELDS, EVENT_RULES
from feedhouse.functions.names import feed_name_parts
from feedhouse.operators import quality

VERSION = ["file_modified", "file_name"]
RECORD = ["provider", "example_id"]
FIELDS = EVENT_FIELDS[1:]
EXPECTED_FIELDS = 6


def provider_of(file_name: str) -> Column:
    return F.upper(F.substring_index(file_name, "_", 1))


def data_lines(lines: DataFrame) -> DataFrame:
    """All lines but the header line of each file version."""
    return lines.where(F.col("line_number") > 1)


def kept_lines(lines: DataFrame) -> DataFrame:
    """Data lines with blanks as nulls, repeats within a file version dropped."""
    return quality.dedupe_lines(quality.fold_blanks(data_lines(lines), EVENT_FIELDS), VERSION, EVENT_FIELDS, carry=["field_count"])


def delivered_records(lines: DataFrame, rules=EVENT_RULES) -> DataFrame:
    """Passing lines that name a record, in their declared types, with their provider."""
    checked = quality.split_checks(kept_lines(lines), list(rules), "field_count", EXPECTED_FIELDS)
    typed = quality.declared_values(quality.fold_nulls(checked.where("passed"), EVENT_FIELDS))
    return typed.where("example_id is not null").select(provider_of("file_name").alias("provider"), "example_id", *VERSION, "line_number", *FIELDS)


def removal_times(lines: DataFrame, **counted: Column) -> DataFrame:
    """Per file version, when the provider's next ad-hoc file after it removes all records.

    Only ad-hoc files with data lines remove anything.  Each keyword names a
    column and gives the condition on file_modified and file_name under which an
    ad-hoc file counts for it; by default ``removed_at`` counts all.
    """
    adhoc = F.coalesce(feed_name_parts("file_name").file_type == "ADHOC", F.lit(False))
    versions = data_lines(lines).select(*VERSION, provider_of("file_name").alias("provider")).distinct()
    later = Window.partitionBy("provider").orderBy(*[F.desc(c) for c in VERSION]).rowsBetween(Window.unboundedPreceding, -1)
    return versions.select(*VERSION, *[F.last(F.when(adhoc & counts, F.col("file_modified")), ignorenulls=True).over(later).alias(name)
                                       for name, counts in (counted or {"removed_at": F.lit(True)}).items()])


def record_history(lines: DataFrame) -> DataFrame:
    """Every state of every record with the time span in which it held.

    A span ends when another state, or the removal of the record, begins;
    ``valid_to`` is exclusive, and null while the state holds.  Equal states that
    follow each other without a break form one span.
    """
    states = delivered_records(lines).groupBy(*RECORD, "file_modified").agg(
        F.max_by(F.struct("file_name", F.struct(*FIELDS).alias("state")), F.struct("file_name", "line_number")).alias("_last"))
    timed = states.select(*RECORD, "file_modified", "_last.*").join(removal_times(lines), VERSION)
    in_time = Window.partitionBy(*RECORD).orderBy("file_modified")
    spans = timed.withColumn("valid_to", F.least(F.lead("file_modified").over(in_time), "removed_at")) \
        .where("valid_to is null or valid_to > file_modified")
    goes_on = F.lag("valid_to").over(in_time).eqNullSafe(F.col("file_modified")) & F.lag("state").over(in_time).eqNullSafe(F.col("state"))
    numbered = spans.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_span", F.sum("_new").over(in_time))
    # Grouped by the windows' own keys and one more, so the rows stay where they are.
    merged = numbered.groupBy(*RECORD, "_span").agg(
        F.min("file_modified").alias("valid_from"), F.max_by("valid_to", "file_modified").alias("valid_to"), F.first("state").alias("state"))
    return merged.select(*RECORD, "valid_from", "valid_to", "state.*")


def current_records(lines: DataFrame) -> DataFrame:
    """The records as they stand after all deliveries."""
    latest = delivered_records(lines).groupBy(*RECORD).agg(
        F.max_by(F.struct(*VERSION, F.struct(*FIELDS).alias("state")), F.struct(*VERSION, "line_number")).alias("_last"))
    return latest.select(*RECORD, "_last.*").join(removal_times(lines), VERSION).where("removed_at is null").select(*RECORD, "state.*")


def changes_without(lines: DataFrame, withdrawn: Column) -> DataFrame:
    """Records that differ once the file versions for which ``withdrawn`` holds had never come.

    ``withdrawn`` is a condition on file_modified and file_name.  Both states of
    each record come from one pass over the lines.  ``change`` says whether the
    record is REMOVED, RETURNED or RESTORED; the fields are those after the
    withdrawal.
    """
    stays = ~F.coalesce(withdrawn, F.lit(False))
    state = F.struct(*VERSION, F.struct(*FIELDS).alias("state"))
    order = F.struct(*VERSION, "line_number")
    records = delivered_records(lines).groupBy(*RECORD).agg(
        F.max_by(state, order).alias("now"), F.max_by(state, F.when(stays, order)).alias("without"))
    removals = removal_times(lines, now=F.lit(True), without=stays)
    for which in ("now", "without"):
        # What no later file removes still stands.
        standing = removals.where(F.col(which).isNull()).select(F.struct(*VERSION).alias(f"_{which}"))
        version = F.struct(*[F.col(f"{which}.{c}").alias(c) for c in VERSION])
        records = records.join(standing, version == F.col(f"_{which}"), "left")
    now, without = [F.when(F.col(f"_{which}").isNotNull(), F.col(f"{which}.state")) for which in ("now", "without")]
    change = (F.when(now.isNotNull() & without.isNull(), "REMOVED").when(now.isNull() & without.isNotNull(), "RETURNED")
              .when(~now.eqNullSafe(without), "RESTORED"))
    return records.select(*RECORD, change.alias("change"), without.alias("_state")).where("change is not null").select(*RECORD, "change", "_state.*")


def rechecked_lines(lines: DataFrame, new_rules, rules=EVENT_RULES) -> DataFrame:
    """Every line that ``rules`` quarantine, judged by ``new_rules``.

    ``outcome`` is FAILED if the line still fails, OUTDATED if it passes but its
    record was delivered again or removed later, else LOADED.  So at most one
    line of a record is LOADED; a line that names no record can't be outdated
    by another line.  The fields are in their declared types.
    """
    order = F.struct(*VERSION, "line_number")
    checked = quality.split_checks(kept_lines(lines), list(rules), "field_count", EXPECTED_FIELDS).withColumnRenamed("passed", "_passed_before")
    judged = quality.declared_values(quality.fold_nulls(
        quality.split_checks(checked.drop("failed_checks"), list(new_rules), "field_count", EXPECTED_FIELDS), EVENT_FIELDS)) \
        .withColumn("provider", provider_of("file_name"))
    latest = judged.where("passed and example_id is not null").groupBy(*RECORD).agg(F.max(order).alias("_latest"))
    found = judged.where(~F.col("_passed_before")).join(latest, RECORD, "left").join(removal_times(lines), VERSION)
    outdated = F.col("removed_at").isNotNull() | F.coalesce(F.col("_latest") > order, F.lit(False))
    outcome = F.when(~F.col("passed"), "FAILED").when(outdated, "OUTDATED").otherwise("LOADED")
    return found.select(*VERSION, "line_number", outcome.alias("outcome"), "failed_checks", *RECORD, *FIELDS)
