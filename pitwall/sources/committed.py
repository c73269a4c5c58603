"""Stored tables that grow by numbered commits.

A commit adds rows to several tables at once. Its rows are written to new folders first; an
empty marker file then makes all of them visible together. Nothing that readers see is ever
overwritten, a commit that was cut off is never read, and a number that was committed is not
committed again. That makes a replayed micro-batch harmless and keeps tables in step.

A table without a key is a log: commits add to it. In a table with a key, a later row takes
the place of the earlier row of its key, so a commit writes only the keys it changes. After
``FOLD_AFTER`` commits the next one writes such a table as a whole, and readers start from
there. Folders that this leaves behind are deleted if the same process wrote them.

The marker's name says all a reader needs, so listing one folder is enough. One writer at a
time may use a folder, as with a stream's checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Commits that a reader of a keyed table merges at most.
FOLD_AFTER = 16

# Marks a row that only says that its key is gone.
REMOVED = "_removed"


class Table(NamedTuple):
    """Columns of a stored table, and the columns that identify a row, if later rows replace
    earlier ones."""

    schema: T.StructType
    key: tuple[str, ...] = ()


class Commit(NamedTuple):
    number: int
    attempt: str
    whole: bool


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` as it knows it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


class CommittedTables:
    """The tables under ``root``, by name."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, Table], fold_after: int = FOLD_AFTER):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(tables)
        self.fold_after = fold_after
        self._own: list[Commit] = []

    def commits(self, before: int | None = None) -> list[Commit]:
        """All commits with numbers below ``before``, in order."""
        fs, jpath = file_system(self.spark, f"{self.root}/_commits")
        if not fs.exists(jpath):
            return []
        names = (status.getPath().getName().split(".") for status in fs.listStatus(jpath))
        found = sorted(Commit(int(n[0]), n[1], n[2] == "whole") for n in names if len(n) == 3 and n[0].isdigit())
        return [c for c in found if before is None or c.number < before]

    def has(self, number: int) -> bool:
        return any(c.number == number for c in self.commits())

    def _folder(self, name: str, commit: Commit) -> str:
        return f"{self.root}/{name}/commit={commit.number}/attempt={commit.attempt}"

    def _stored(self, name: str, commits: list[Commit]) -> DataFrame:
        """Rows as written, with the number of their commit."""
        table = self.tables[name]
        fields = [*table.schema.fields, *([T.StructField(REMOVED, T.BooleanType())] if table.key else [])]
        if not commits:
            return self.spark.createDataFrame([], T.StructType([*fields, T.StructField("commit", T.LongType())]))
        parts = [T.StructField("commit", T.LongType()), T.StructField("attempt", T.StringType())]
        reader = self.spark.read.schema(T.StructType([*fields, *parts])).option("basePath", f"{self.root}/{name}")
        return reader.parquet(*[self._folder(name, c) for c in commits]).drop("attempt")

    def _newest(self, name: str, rows: DataFrame) -> DataFrame:
        """The latest row of every key that is not removed."""
        table = self.tables[name]
        others = [c for c in table.schema.fieldNames() if c not in table.key] + [REMOVED]
        latest = rows.groupBy(*table.key).agg(F.max_by(F.struct(*others), F.col("commit")).alias("_row"))
        kept = latest.where(~F.col(f"_row.{REMOVED}"))
        return kept.select(*[F.col(c) if c in table.key else F.col(f"_row.{c}").alias(c) for c in table.schema.fieldNames()])

    def read(self, name: str, before: int | None = None) -> DataFrame:
        """A table as the commits below ``before`` left it."""
        commits, table = self.commits(before), self.tables[name]
        if table.key:
            whole = max((i for i, c in enumerate(commits) if c.whole), default=0)
            commits = commits[whole:]
            if len(commits) > 1:
                return self._newest(name, self._stored(name, commits))
            return self._stored(name, commits).where(f"not {REMOVED}").select(*table.schema.fieldNames())
        return self._stored(name, commits).select(*table.schema.fieldNames())

    def added(self, name: str, number: int) -> DataFrame:
        """What one commit wrote to a table."""
        rows = self._stored(name, [c for c in self.commits() if c.number == number])
        return rows.select(*self.tables[name].schema.fieldNames())

    def commit(self, number: int, rows: Mapping[str, DataFrame]) -> None:
        """Add rows to every table, to all or none of them, unless ``number`` was committed.

        Rows of a keyed table must be unique on its key; they may have a boolean column
        ``_removed``, true for keys that are gone.
        """
        before = self.commits()
        if any(c.number == number for c in before):
            return
        start = max((i for i, c in enumerate(before) if c.whole), default=0)
        commit = Commit(number, uuid.uuid4().hex, len(before) - start >= self.fold_after)
        for name, table in self.tables.items():
            df = rows[name]
            if table.key:
                df = df if REMOVED in df.columns else df.withColumn(REMOVED, F.lit(False))
                df = df.select(*table.schema.fieldNames(), REMOVED)
                if commit.whole:
                    old = self.read(name, number).withColumns({REMOVED: F.lit(False), "commit": F.lit(0)})
                    df = self._newest(name, old.unionByName(df.withColumn("commit", F.lit(1)))).withColumn(REMOVED, F.lit(False))
            else:
                df = df.select(*table.schema.fieldNames())
            df.write.parquet(self._folder(name, commit))
        fs, marker = self._marker(commit)
        fs.create(marker, False).close()
        self._own.append(commit)
        if commit.whole:
            self._forget(before)

    def _marker(self, commit: Commit):
        kind = "whole" if commit.whole else "part"
        return file_system(self.spark, f"{self.root}/_commits/{commit.number}.{commit.attempt}.{kind}")

    def _forget(self, before: list[Commit]) -> None:
        """Delete what this process wrote to keyed tables before the last whole commit but
        one; readers that started from there may still be at work."""
        last = max((c.number for c in before if c.whole), default=None)
        old = [c for c in self._own if last is not None and c.number < last]
        keyed = [name for name, table in self.tables.items() if table.key]
        for commit in old:
            if len(keyed) == len(self.tables):  # logs need their markers
                fs, marker = self._marker(commit)
                fs.delete(marker, False)
            for name in keyed:
                fs, folder = file_system(self.spark, self._folder(name, commit))
                fs.delete(folder, True)
        self._own = [c for c in self._own if c not in old]
