"""Every recipient gets one obfuscated id per id, and keeps it."""

import os

import duckdb
import pytest

from feedhouse.jobs import corrections
from feedhouse.plans.id_maps import obfuscate_new_ids
from feedhouse.plans.store import AppendTable

WANTED = """
  WITH i AS (SELECT id_type, original_id FROM '{0}/id_map.parquet' WHERE original_id IS NOT NULL
             UNION SELECT 'ORDER', CAST(order_id AS VARCHAR) FROM '{0}/order_facts.parquet' WHERE order_id IS NOT NULL),
  m AS (SELECT upper(trim(recipient_id)) AS r, * FROM '{0}/id_map.parquet')
  SELECT r, id_type, original_id, (SELECT min(obfuscated_id) FROM m WHERE m.r = p.r AND m.id_type = i.id_type AND m.original_id = i.original_id)
  FROM i, (SELECT DISTINCT r FROM m) p"""


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_known_ids_stay_and_new_ones_are_unique(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    want = {r[:3]: r[3] for r in duckdb.sql(WANTED.format(folder)).fetchall()}
    rows = corrections.obfuscate_new_ids(spark, folder).collect()
    assert len(rows) == len(want) and {(r.recipient_id, r.id_type, r.original_id) for r in rows} == set(want)
    assert all(r.is_new == (want[r[:3]] is None) and (r.is_new or r.obfuscated_id == want[r[:3]]) for r in rows)
    new = [r.obfuscated_id for r in rows if r.is_new]
    taken = {r[0] for r in duckdb.sql(f"SELECT obfuscated_id FROM '{folder}/id_map.parquet'").fetchall()}
    assert len(set(new)) == len(new) and not taken & set(new)


def test_a_second_run_finds_all_ids(spark, tmp_path):
    base = spark.createDataFrame([(" one", "ORDER", "b", "1"), ("ONE", "ORDER", "a", "1"), ("two", "RX", "c", None)],
                                 "recipient_id string, id_type string, obfuscated_id string, original_id string")
    table = AppendTable(spark, f"file://{tmp_path}/ids", base)
    more = spark.createDataFrame([("ORDER", "1"), ("ORDER", "2"), ("ORDER", None)], "id_type string, original_id string")
    first = {r[:3]: (r.obfuscated_id, r.is_new) for r in obfuscate_new_ids(table, more).collect()}
    assert first["ONE", "ORDER", "1"] == ("a", False) and len(first) == 4 and sum(new for _, new in first.values()) == 3
    again = {r[:3]: (r.obfuscated_id, r.is_new) for r in obfuscate_new_ids(table, more).collect()}
    assert again == {k: (v, False) for k, (v, _) in first.items()} and table.read().count() == 6
