"""Record history, withdrawn files and released lines, against a replay of one file after the other."""

import os
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pyspark.sql import functions as F

from feedhouse.catalog import read_table
from feedhouse.datasets import EVENT_FIELDS
from feedhouse.jobs import history as jobs
from feedhouse.operators import history
from feedhouse.plans import revisions
from feedhouse.plans.store import AppendTable, VersionedTable

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _time(text):
    try:
        return datetime.strptime(text or "", "%Y%m%d%H%M%S")
    except ValueError:
        return None


def _passes(row, with_amount=True):
    if row["field_count"] != 6 or not NUMBER.fullmatch((row["example_id"] or "").strip(" ")):
        return False
    amount = (row["amount"] or "").strip(" ")
    if with_amount and not (NUMBER.fullmatch(amount) and -100000 <= float(amount) <= 100000):
        return False
    return bool(re.search(r"^[0-9]{14}$", row["event_time"] or "") and re.search(r"^ACCT-[0-9]{7}$", row["account_ref"] or ""))


def _record(row):
    """(id, state) of a line, in declared types."""
    text = {c: None if row[c] in (None, "", "None", "nan", "NaN", "nat", "NaT") else row[c] for c in EVENT_FIELDS}
    number = (text["example_id"] or "").strip(" ")
    amount = (text["amount"] or "").strip(" ")
    value = Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP) if NUMBER.fullmatch(amount) else None
    return (int(number) if re.fullmatch(r"[+-]?[0-9]+", number) else None,
            (text["event_category"], text["event_text"], text["account_ref"], value, _time(text["event_time"])))


def _deliveries(lines):
    """Per file version, in order: (modified, name, provider, whether it is ad hoc, its kept lines)."""
    files = defaultdict(dict)
    for r in sorted((r.asDict() for r in lines.where("line_number > 1").collect()), key=lambda r: r["line_number"]):
        files[r["file_modified"], r["file_name"]].setdefault(tuple(r[c] or None for c in EVENT_FIELDS), r)
    return [(at, name, name.split("_")[0].upper(), bool(re.fullmatch(r".+_ADHOC_[0-9]{14}\..*", name)), list(rows.values()))
            for (at, name), rows in sorted(files.items())]


def _replay(deliveries):
    """The records after each moment of delivery."""
    now, after = {}, {}
    for at, _, provider, adhoc, rows in deliveries:
        if adhoc:
            now = {k: v for k, v in now.items() if k[0] != provider}
        for r in rows:
            if _passes(r):
                key, state = _record(r)
                if key is not None:
                    now[provider, key] = state
        after[at] = dict(now)
    return now, after


def _state(row):
    return tuple(row[c] for c in history.FIELDS)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_history_equals_a_replay_of_all_files(spark, folder):
    _, after = _replay(_deliveries(read_table(spark, folder, "event_rows")))
    want, open_spans, previous = set(), {}, {}
    for at, now in sorted(after.items()):
        for key in set(previous) | set(now):
            if previous.get(key) != now.get(key):
                if key in previous:
                    want.add((*key, open_spans.pop(key), at, previous[key]))
                if key in now:
                    open_spans[key] = at
        previous = now
    want |= {(*key, since, None, previous[key]) for key, since in open_spans.items()}
    got = [(r.provider, r.example_id, r.valid_from, r.valid_to, _state(r)) for r in jobs.record_history(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_withdrawn_files_leave_the_records_of_the_other_files(spark, folder):
    deliveries = _deliveries(read_table(spark, folder, "event_rows"))
    now, _ = _replay(deliveries)
    without, _ = _replay([d for d in deliveries if not jobs.WITHDRAWN_FROM <= d[0] < jobs.WITHDRAWN_TO])
    want = {(*k, "REMOVED" if k not in without else "RESTORED" if k in now else "RETURNED", without.get(k, (None,) * 5))
            for k in set(now) | set(without) if now.get(k) != without.get(k)}
    got = [(r.provider, r.example_id, r.change, _state(r)) for r in jobs.withdraw_files(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_released_lines_are_the_latest_of_their_records(spark, folder):
    deliveries = _deliveries(read_table(spark, folder, "event_rows"))
    want = {}
    for i, (at, name, provider, _, rows) in enumerate(deliveries):
        later = [d for d in deliveries[i + 1:] if d[2] == provider]
        removed, newer = any(d[3] for d in later), {_record(r)[0] for d in later for r in d[4] if _passes(r, False)}
        for r in rows:
            if not _passes(r):
                key = _record(r)[0]
                again = key is not None and (key in newer or any(
                    o["line_number"] > r["line_number"] and _passes(o, False) and _record(o)[0] == key for o in rows))
                want[name, at, r["line_number"]] = "FAILED" if not _passes(r, False) else "OUTDATED" if removed or again else "LOADED"
    rows = jobs.release_quarantine(spark, folder).collect()
    assert {(r.file_name, r.file_modified, r.line_number): r.outcome for r in rows} == want and len(rows) == len(want)
    assert all((r.outcome == "FAILED") == bool(r.failed_checks) for r in rows)


def test_reruns_withdraw_and_release_nothing(spark, data_dir, tmp_path):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "event_rows")
    target, withdrawn = VersionedTable(spark, f"file://{tmp_path}/records"), AppendTable(spark, f"file://{tmp_path}/out", schema=revisions.WITHDRAWN_SCHEMA)
    everything, nothing = F.lit(True), F.lit(False)
    assert revisions.withdraw_files(lines, nothing, target, withdrawn).count() == 0 and not target.exists()
    changes = revisions.withdraw_files(lines, everything, target, withdrawn)
    assert changes.count() == history.current_records(lines).count() > 0 and {r.change for r in changes.collect()} == {"REMOVED"}
    assert revisions.withdraw_files(lines, everything, target, withdrawn).count() == 0
    assert target.read().count() == 0 and target.current_version() == 1

    table = VersionedTable(spark, f"file://{tmp_path}/table", history.current_records(lines))
    released = AppendTable(spark, f"file://{tmp_path}/released", schema=revisions.RELEASED_SCHEMA)
    first = revisions.release_quarantine(lines, jobs.RULES_WITHOUT_AMOUNT, table, released)
    assert first.where("outcome = 'LOADED'").count() > 0 and table.current_version() == 1
    assert first.storageLevel.useMemory  # lines are not checked again to read the result
    again = revisions.release_quarantine(lines, jobs.RULES_WITHOUT_AMOUNT, table, released)
    assert {r.outcome for r in again.collect()} == {"FAILED"} and table.current_version() == 1
