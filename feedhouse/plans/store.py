"""Tables kept as versioned Parquet folders.

Parquet files cannot be updated in place, so a table that is merged or
replaced is written as a new version folder ``v=<n>`` and becomes current
only when Spark's job commit has written its ``_SUCCESS`` marker: a crash
mid-write leaves the previous version current.  Appends go into the current
version.  A version may carry a small note table (for example the ledger
records it applied) that is written before the data, so a retry can tell
what the last committed version already contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.sources import fs


class TableStore:
    """One table at ``root`` with versioned data folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        """Committed versions: folders whose job commit wrote ``_SUCCESS``."""
        names = fs.glob_parents(self.spark, f"{self.root}/v=*/_SUCCESS")
        return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())

    def current_version(self) -> int | None:
        v = self._versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            raise FileNotFoundError(f"table {self.root} has no committed version")
        return self.spark.read.parquet(self.path(v))

    def create(self, df: DataFrame) -> bool:
        """Write ``df`` as the first version unless the table exists."""
        if self.exists():
            return False
        self.replace(df)
        return True

    def append(self, df: DataFrame) -> None:
        v = self.current_version()
        if v is None:
            self.replace(df)
            return
        df.write.mode("append").parquet(self.path(v))

    def replace(self, df: DataFrame, note: DataFrame | None = None) -> int:
        """Write a new version (and its note), then it becomes current.

        A write that stopped halfway keeps its number, whether it left data or
        only a note; the next one takes a new number.
        """
        names = fs.list_names(self.spark, self.root) + fs.list_names(self.spark, f"{self.root}/_notes")
        used = [int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit()]
        nxt = (max(used) + 1) if used else 1
        if note is not None:
            note.write.mode("errorifexists").parquet(f"{self.root}/_notes/v={nxt}")
        df.write.mode("errorifexists").parquet(self.path(nxt))
        return nxt

    def note(self, version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        if v is None:
            return None
        p = f"{self.root}/_notes/v={v}"
        if not fs.exists(self.spark, f"{p}/_SUCCESS"):
            return None
        return self.spark.read.parquet(p)

    def committed_notes(self) -> DataFrame | None:
        """Notes of every committed version, read in one scan."""
        committed = set(self._versions())
        noted = [int(n[2:]) for n in fs.glob_parents(self.spark, f"{self.root}/_notes/v=*/_SUCCESS")
                 if n[2:].isdigit()]
        keep = sorted(v for v in noted if v in committed)
        if not keep:
            return None
        return self.spark.read.parquet(*[f"{self.root}/_notes/v={v}" for v in keep])


class VersionedTable(TableStore):
    """A versioned table that starts from an existing table (``base``).

    Until the first version is written, reads return ``base``; the first
    merge or replace writes a full new version, so the base is never copied
    or changed.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        super().__init__(spark, root)
        self.base = base

    def read(self) -> DataFrame:
        if self.current_version() is None and self.base is not None:
            return self.base
        return super().read()

    def exists(self) -> bool:
        return self.base is not None or super().exists()


class AppendTable:
    """An append-only table: an existing table plus rows appended under ``root``.

    Appends are ordinary Spark append writes, each committed as a whole by
    the job commit; reads stack the base and every committed append.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None,
                 schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.schema = schema

    def _has_rows(self) -> bool:
        return fs.exists(self.spark, f"{self.root}/_SUCCESS")

    def exists(self) -> bool:
        return self.base is not None or self._has_rows()

    def create(self, schema: str | None = None) -> bool:
        """Create the table empty on first use; no change when it exists."""
        if self.exists():
            return False
        schema = schema or self.schema
        self.spark.createDataFrame([], schema).write.mode("append").parquet(self.root)
        return True

    def read(self) -> DataFrame:
        parts = []
        if self.base is not None:
            parts.append(self.base)
        if self._has_rows():
            added = self.spark.read.parquet(self.root)
            if parts:
                added = added.select(*[added[c].cast(parts[0].schema[c].dataType) for c in parts[0].columns])
            parts.append(added)
        if not parts:
            if self.schema:
                return self.spark.createDataFrame([], self.schema)
            raise FileNotFoundError(f"table {self.root} does not exist")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, df: DataFrame) -> None:
        if self.base is not None:
            df = df.select(*[F.col(c).cast(self.base.schema[c].dataType) for c in self.base.columns])
        df.write.mode("append").parquet(self.root)

    def append_missing(self, df: DataFrame, keys: list[str]) -> None:
        """Append the rows whose keys are not stored yet, so that a retry adds nothing twice."""
        if self.exists():
            there = self.read()
            same = [df[k].eqNullSafe(there[k]) for k in keys]
            df = df.join(there, same, "left_anti")
        self.append(df)
