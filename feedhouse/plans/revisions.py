"""Deliveries judged again: files taken back, and quarantined lines released.

Both jobs first write the new table version and then list what they took back
or released.  What is listed no longer counts, so a rerun changes nothing, and
a run that stopped in between writes the same version again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.operators import history
from feedhouse.operators.history import FIELDS, RECORD, VERSION
from feedhouse.plans.store import AppendTable, VersionedTable

WITHDRAWN_SCHEMA = "file_modified timestamp_ntz, file_name string"
RELEASED_SCHEMA = f"{WITHDRAWN_SCHEMA}, line_number bigint"


def still_delivered(lines: DataFrame, withdrawn: AppendTable) -> DataFrame:
    """Lines of the files that were not taken back; later loads start from these."""
    return lines.join(withdrawn.read(), VERSION, "left_anti")


def withdraw_files(lines: DataFrame, chosen: Column, target: VersionedTable, withdrawn: AppendTable) -> DataFrame:
    """Give every record the state it would have without the ``chosen`` file versions; return what changes."""
    delivered = still_delivered(lines, withdrawn)
    files = delivered.where(chosen).select(*VERSION).distinct()
    changes = history.changes_without(delivered, chosen)
    if not files.isEmpty():
        target.replace(history.current_records(delivered.where(~F.coalesce(chosen, F.lit(False)))))
        withdrawn.append(files)
    return changes


def release_quarantine(lines: DataFrame, new_rules, target: VersionedTable, released: AppendTable) -> DataFrame:
    """Load quarantined lines that pass ``new_rules`` and are not outdated; return every line still in quarantine before.

    A line without a record id is added as a row of its own.  The result stays
    cached, so that the lines are not checked again for it.
    """
    key = [*VERSION, "line_number"]
    judged = history.rechecked_lines(lines, new_rules).join(released.read(), key, "left_anti").persist()
    out = judged.where("outcome <> 'FAILED'").select(*key, "outcome", *RECORD, *FIELDS)
    if not out.isEmpty():
        rows, current = out.where("outcome = 'LOADED'").select(*RECORD, *FIELDS), target.read()
        target.replace(current.join(rows.select(*RECORD), RECORD, "left_anti").unionByName(rows.select(*current.columns)))
        released.append(out.select(*key))
    return judged
