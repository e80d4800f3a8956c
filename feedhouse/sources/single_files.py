"""Many finished files at once, each with a name of its own.

Spark writes folders of part files.  Partners and later steps expect one file
under an agreed name, so the rows of each file are gathered in one task, which
writes the file with Arrow to a hidden folder beside the others.  The files are
moved to their names once all tasks have ended.  A stopped run leaves no half
file behind.  Arrow opens a file in a fraction of the time that Spark's writer
and reader need, which counts when there are many small ones.
"""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from feedhouse.sources import fs

#: Arrow's own level for gzip takes five times as long, for files an eighth smaller.
GZIP_LEVEL = 1


class _TextFile:
    """Lines of text, from the only column of the rows."""

    def __init__(self, out, line_end: str):
        self.out, self.line_end = out, line_end

    def write_batch(self, rows: pa.RecordBatch) -> None:
        self.out.write("".join(f"{line or ''}{self.line_end}" for line in rows.column(0).to_pylist()).encode())

    def close(self) -> None:
        pass


def _writer(hidden: str, kind: str, left_out: list[str], compression: str, line_end: str):
    def write(batches):
        files, folder = fs.arrow_path(f"{hidden}/{uuid4().hex}")
        files.create_dir(folder, recursive=True)
        names, out, writer = [], None, None
        for batch in batches:
            runs, start = pc.run_end_encode(batch.column("_name")), 0
            rows = batch.drop_columns(["_name", *left_out])
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if not names or name != names[-1]:
                    if writer:
                        writer.close()
                        out.close()
                    out = files.open_output_stream(f"{folder}/{len(names)}", compression=None)
                    writer = _TextFile(out, line_end) if kind == "text" else pq.ParquetWriter(
                        out, rows.schema, compression=compression, compression_level=GZIP_LEVEL if compression == "gzip" else None)
                    names.append(name)
                writer.write_batch(rows.slice(start, end - start))
                start = end
        if writer:
            writer.close()
            out.close()
        yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string()), "path": pa.array([f"{folder}/{i}" for i in range(len(names))], pa.string())})
    return write


def _tasks(rows: DataFrame) -> int:
    """Many small files are much work for few bytes, so Spark must not join their partitions by size."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_files(rows: DataFrame, name: str, root: str, *order: str, kind: str = "parquet", compression: str = "snappy",
                lineSep: str = "\n") -> list[str]:
    """Write one file per value of column ``name``, below ``root``; return the names.

    A name may hold folders and must not be null.  The rows of a file are in
    the given order.  ``kind`` is ``parquet`` or ``text``, which needs one string
    column besides those named.  An older file of the same name is replaced.
    """
    hidden = f"{root.rstrip('/')}/_writing-{uuid4().hex}"
    sorted_rows = rows.withColumnRenamed(name, "_name").repartition(_tasks(rows), "_name").sortWithinPartitions("_name", *order)
    left_out = list(order) if kind == "text" else []
    written = sorted_rows.mapInArrow(_writer(hidden, kind, left_out, compression, lineSep), "name string, path string").collect()
    files, folder = fs.arrow_path(root.rstrip("/"))
    for parent in {f"{folder}/{r.name}".rsplit("/", 1)[0] for r in written}:
        files.create_dir(parent, recursive=True)
    for r in written:
        files.move(r.path, f"{folder}/{r.name}")
    fs.remove_own(rows.sparkSession, hidden)
    return sorted(r.name for r in written)


def existing_files(names: DataFrame, root: str) -> DataFrame:
    """Those rows of a single column of file names whose file lies below ``root``."""
    def look(batches):
        files, folder = fs.arrow_path(root.rstrip("/"))
        for batch in batches:
            found = files.get_file_info([f"{folder}/{name}" for name in batch.column(0).to_pylist()])
            yield batch.filter(pa.array([f.is_file for f in found], pa.bool_()))
    return names.repartition(_tasks(names)).mapInArrow(look, names.schema)


def read_files(names: DataFrame, root: str, schema: str) -> DataFrame:
    """The rows of the Parquet files below ``root`` that a single column names, with the columns of ``schema``."""
    columns = [field.strip().split(" ")[0] for field in schema.split(",")]

    def read(batches):
        files, folder = fs.arrow_path(root.rstrip("/"))
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_file(f"{folder}/{name}") as source:
                    for rows in pq.ParquetFile(source).iter_batches(columns=columns):
                        yield rows.select(columns)
    return names.repartition(_tasks(names)).mapInArrow(read, schema)
