"""Declared feed datasets: columns, quality rules, load mode and hooks.

A dataset is plain configuration.  The event feeds below share one layout:
six declared fields after a header line.  Dataset names are the provider
prefix of a file name (text before the first underscore), compared without
case.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.quality import Rule

EVENT_FIELDS = ["example_id", "event_category", "event_text", "account_ref", "amount", "event_time"]
EVENT_TYPES = {"example_id": "bigint", "event_category": "string", "event_text": "string",
               "account_ref": "string", "amount": "decimal(18,2)", "event_time": "timestamp_ntz"}
AUDIT_COLUMNS = ["inserted_on", "source_data", "updated_on", "updated_by"]
LOAD_MODES = ("append", "replace", "upsert")

# Quality rules of the event feeds, per column in the order they run.
EVENT_RULES = [
    Rule("example_id", "not_null"),
    Rule("example_id", "is_numeric"),
    Rule("amount", "is_numeric"),
    Rule("amount", "value_between", min_value=-100000, max_value=100000),
    Rule("event_time", "match_regex", regex="^[0-9]{14}$"),
    Rule("account_ref", "match_regex", regex="^ACCT-[0-9]{7}$"),
]

# Event categories the QUILLMARK feed may deliver.
QUILLMARK_CATEGORIES = [
    "ENROLLMENT", "REFILL", "CLAIM_PAID", "CLAIM_DENIED", "COPAY_ASSIST", "OUTREACH_CALL",
    "ADDRESS_CHANGE", "PRIOR_AUTH", "TRANSFER_IN", "TRANSFER_OUT", "SHIPMENT", "CANCELLATION",
]


# A hook is a function returning column expressions: {column: value}.  All
# datasets' hooks are applied in one projection, each to its own rows.


def quillmark_quality() -> dict[str, Column]:
    """Fail lines whose trimmed, upper-cased category is missing or unknown."""
    cat = F.upper(F.trim(F.col("event_category")))
    return {"passed": F.coalesce(cat.isin(*QUILLMARK_CATEGORIES), F.lit(False))}


def brevant_transform() -> dict[str, Column]:
    """Trim and upper-case the category; trim the account reference."""
    return {"event_category": F.upper(F.trim("event_category")), "account_ref": F.trim("account_ref")}


def all_pass() -> dict[str, Column]:
    return {"passed": F.lit(True)}


def identity() -> dict[str, Column]:
    return {}


@dataclass(frozen=True)
class DatasetSpec:
    """One feed: where its rows go and how they are checked and loaded.

    ``upsert`` merges on ``key``, ``append`` adds all rows, and ``replace``
    leaves only the rows of the last file.  With ``null_keys_match``, missing
    parts of a key equal each other; otherwise a row that lacks one is always
    inserted.  With ``adhoc_replaces``, ad-hoc files replace the table of an
    upserting feed.
    """

    name: str
    target_table: str = "event_store"
    key: tuple[str, ...] = ("example_id",)
    load_mode: str = "upsert"
    rules: tuple[Rule, ...] = tuple(EVENT_RULES)
    enabled: bool = True
    null_keys_match: bool = False
    adhoc_replaces: bool = False
    quality_hook: Callable[[], dict] | None = None
    transform_hook: Callable[[], dict] | None = None

    def __post_init__(self):
        if self.load_mode not in LOAD_MODES:
            raise ValueError(f"unknown load mode {self.load_mode!r}")


QUALITY_HOOKS = {"QUILLMARK": quillmark_quality}
TRANSFORM_HOOKS = {"BREVANT": brevant_transform}

#: The event feeds with a table of their own.
EVENT_DATASETS = [
    DatasetSpec("HALVORN", "events", adhoc_replaces=True),
    DatasetSpec("QUILLMARK", "account_events", key=("example_id", "account_ref"), null_keys_match=True, adhoc_replaces=True),
    DatasetSpec("BREVANT", "enroll_events", load_mode="append"),
    DatasetSpec("OSTREL", "dispense_events", load_mode="append", rules=(Rule("example_id", "not_null"),)),
    DatasetSpec("TAMINEX", "current_events", load_mode="replace"),
]
