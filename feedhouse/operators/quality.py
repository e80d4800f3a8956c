"""Data-quality rules, in-file deduplication and typed casts of feed lines.

A rule tests one column and yields a failure message.  All rules of a
dataset run in one projection: each row gets the list of messages of the
rules it breaks (column then rule order) and lands on exactly one side of
the split.  Deduplication is a grouped aggregate, so a line repeated many
times is combined map-side before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import (blank_to_null, compact_timestamp, fold_null_tokens,
                                      integer_value, numeric_decimal, numeric_value)

RULE_KINDS = ("not_null", "is_numeric", "value_between", "greater_than", "less_than", "match_regex")


def _num_text(v) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


@dataclass(frozen=True)
class Rule:
    """One declared check on a column; messages follow the feed's conventions."""

    column: str
    kind: str
    min_value: float | None = None
    max_value: float | None = None
    regex: str | None = None

    def __post_init__(self):
        if self.kind not in RULE_KINDS:
            raise ValueError(f"unknown rule {self.kind!r} on {self.column}")
        if self.kind in ("value_between", "greater_than") and self.min_value is None:
            raise ValueError(f"{self.kind} on {self.column} needs min_value")
        if self.kind in ("value_between", "less_than") and self.max_value is None:
            raise ValueError(f"{self.kind} on {self.column} needs max_value")
        if self.kind == "match_regex" and not self.regex:
            raise ValueError(f"match_regex on {self.column} needs regex")

    def failed(self, value: Column | None = None) -> Column:
        """True when the (blank-folded) value breaks the rule."""
        c = F.col(self.column) if value is None else value
        n = numeric_value(c)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "is_numeric":
            return n.isNull()
        if self.kind == "value_between":
            return ~F.coalesce(n.between(float(self.min_value), float(self.max_value)), F.lit(False))
        if self.kind == "greater_than":
            return ~F.coalesce(n > float(self.min_value), F.lit(False))
        if self.kind == "less_than":
            return ~F.coalesce(n < float(self.max_value), F.lit(False))
        return ~F.coalesce(c.rlike(self.regex), F.lit(False))

    def message(self) -> str:
        c = self.column
        if self.kind == "not_null":
            return f"{c} is NULL"
        if self.kind == "is_numeric":
            return f"{c} has non-numeric values"
        if self.kind == "value_between":
            return f"{c} has values outside the range [{_num_text(self.min_value)}, {_num_text(self.max_value)}]"
        if self.kind == "greater_than":
            return f"{c} has values less than or equal to {_num_text(self.min_value)}"
        if self.kind == "less_than":
            return f"{c} has values greater than or equal to {_num_text(self.max_value)}"
        return f"{c} has values that do not match regex: {self.regex}"


def check_column(df: DataFrame, rule: Rule) -> DataFrame:
    """Add ``failed`` and ``message`` (null when the row passes) for one rule."""
    failed = rule.failed()
    return df.withColumn("failed", failed).withColumn(
        "message", F.when(F.col("failed"), F.lit(rule.message())))


def failed_checks(rules: list[Rule]) -> Column:
    """Messages of every broken rule, in the declared order; empty when none."""
    if not rules:
        return F.array().cast("array<string>")
    none = F.array().cast("array<string>")
    # Joined arrays stay in generated code, which tests a line once for its messages and its verdict; array_compact does not.
    return F.concat(none, *[F.when(r.failed(), F.array(F.lit(r.message()))).otherwise(none) for r in rules])


def fold_blanks(df: DataFrame, fields: list[str]) -> DataFrame:
    return df.withColumns({f: blank_to_null(f) for f in fields})


def fold_nulls(df: DataFrame, fields: list[str]) -> DataFrame:
    return df.withColumns({f: fold_null_tokens(f) for f in fields})


def dedupe_lines(lines: DataFrame, group: list[str], fields: list[str], order: str = "line_number",
                 carry: list[str] | None = None) -> DataFrame:
    """Keep the first line of each group of lines equal in ``fields``.

    Returns the group columns, the fields, the lowest ``order`` value, how
    many lines it stands for (``dup_count``) and ``carry`` columns of that line.
    Partial aggregation collapses repeats before the shuffle.  Where Spark has to
    sort for it, the lines are told apart by a hash before their texts are compared.
    """
    first = [F.min_by(c, order).alias(c) for c in carry or []]
    return (lines.groupBy(F.xxhash64(*group, *fields).alias("_hash"), *group, *fields)
            .agg(F.min(order).alias(order), F.count(F.lit(1)).alias("dup_count"), *first).drop("_hash"))


def split_checks(lines: DataFrame, rules: list[Rule], field_count: str | None = None,
                 expected_fields: int | None = None) -> DataFrame:
    """Add ``failed_checks`` and ``passed``; malformed lines get only their message."""
    checks = failed_checks(rules)
    if field_count is not None and expected_fields is not None:
        fc = F.col(field_count)
        malformed = F.array(F.concat(F.lit("row has "), fc.cast("string"),
                                     F.lit(f" fields, expected {expected_fields}")))
        checks = F.when(fc != expected_fields, malformed).otherwise(checks)
    return lines.withColumn("failed_checks", checks).withColumn(
        "passed", F.size("failed_checks") == 0)


@dataclass(frozen=True)
class QualityResult:
    """Rows split by a quality hook."""

    passed: DataFrame
    failed: DataFrame


def apply_hooks(df: DataFrame, dataset: Column, hooks: dict[str, Callable[[], dict]],
                default: Callable[[], dict]) -> DataFrame:
    """Apply each dataset's hook to its own rows, and ``default`` to the rest, in one pass.

    A hook returns ``{column: expression}``; each output column becomes one
    ``CASE`` on the (upper-cased) dataset name, so the input is scanned once
    and the work stays in generated code.
    """
    ds = F.upper(dataset)
    per_dataset = {name.upper(): fn() for name, fn in hooks.items()}
    base = default()
    columns = list(dict.fromkeys([*base, *[c for exprs in per_dataset.values() for c in exprs]]))
    out = {}
    for c in columns:
        fallback = base.get(c, F.col(c) if c in df.columns else F.lit(None))
        expr = fallback
        for name, exprs in per_dataset.items():
            if c in exprs:
                expr = F.when(ds == name, exprs[c]).otherwise(expr)
        out[c] = expr
    return df.withColumns(out) if out else df


def declared_values(events: DataFrame) -> DataFrame:
    """Event fields in their declared types; text that does not fit its type becomes null."""
    return events.withColumns({"example_id": integer_value("example_id"), "amount": numeric_decimal("amount", 18, 2),
                               "event_time": compact_timestamp("event_time")})


def cast_fields(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast raw text to declared types and list the columns whose text failed.

    Blank text is null and never an error; ``types`` maps a column to
    ``bigint``, ``double`` or ``timestamp`` (compact yyyyMMddHHmmss).
    """
    casters = {"bigint": integer_value, "double": numeric_value, "timestamp": compact_timestamp}
    typed, errors = {}, []
    for name, t in types.items():
        raw = blank_to_null(name)
        value = casters[t](raw)
        typed[name] = value
        errors.append(F.when(raw.isNotNull() & value.isNull(), F.lit(name)))
    out = df.withColumn("cast_errors", F.array_compact(F.array(*errors)) if errors
                        else F.array().cast("array<string>"))
    return out.withColumns(typed)
