"""Staged and quarantined files lie where the ledger says, and loads read them."""

import pyarrow.parquet as pq
import pytest
from feedhouse.sources.single_files import existing_files, read_files, write_files


def test_written_again_a_file_is_replaced(spark, tmp_path):
    rows = spark.createDataFrame([("a/b = c.txt", i, f"é{i}") for i in range(500)] + [("d.txt", 1, "x")], "name string, n int, line string")
    for part in (rows, rows.where("n < 3")):
        assert write_files(part, "name", f"file://{tmp_path}", "n", kind="text", lineSep="\r\n") == ["a/b = c.txt", "d.txt"]
    assert (tmp_path / "a/b = c.txt").read_bytes().decode() == "é0\r\né1\r\né2\r\n"
    assert not list(tmp_path.glob("_writing*"))


def test_many_files_are_written_and_read_by_name(spark, tmp_path):
    root = f"file://{tmp_path}"
    rows = spark.range(300).selectExpr("concat('day ', id % 100, '/part=', id % 100, '.parquet') as name", "id", "cast(id as string) as text")
    written = write_files(rows, "name", root, "id", compression="gzip")
    assert len(written) == 100 and sorted(p.relative_to(tmp_path).as_posix() for p in tmp_path.rglob("*.parquet")) == written
    names = spark.createDataFrame([(name,) for name in [*written[:10], "day 1/absent.parquet"]], "name string")
    here = existing_files(names, root)
    assert sorted(r.name for r in here.collect()) == written[:10]
    wanted = rows.join(here, "name", "left_semi").select("text", "id")
    found = read_files(here, root, "text string, id bigint")
    assert found.count() == 30 and found.exceptAll(wanted).isEmpty()
