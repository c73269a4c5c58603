"""Reading and writing the relational tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.schemas import DEFAULTS, SCHEMAS
from pitwall.sources.committed import is_directory

TABLE_NAMES = tuple(SCHEMAS)


# Change-stamp columns that take the load instant when a source lacks them.
STAMPED_ON_LOAD = ("created_at", "updated_at")


def _literal(value: object, kind: T.DataType) -> str:
    """``value`` as a SQL constant of type ``kind``."""
    return f"CAST('{value}' AS {kind.simpleString()})"


def stored_schema(table: str, at: datetime | None = None) -> T.StructType:
    """The declared schema, with each column's default as the value that rows of a file
    without that column have. Files of one table may differ in their columns."""
    defaults = dict(DEFAULTS.get(table, {}))
    if at is not None:
        defaults.update({c: at.isoformat() for c in STAMPED_ON_LOAD if c in SCHEMAS[table].fieldNames()})
    fields = []
    for f in SCHEMAS[table].fields:
        value = _literal(defaults[f.name], f.dataType) if f.name in defaults else None
        metadata = {"CURRENT_DEFAULT": value, "EXISTS_DEFAULT": value} if value else {}
        fields.append(T.StructField(f.name, f.dataType, f.nullable, metadata))
    return T.StructType(fields)


def conform(df: DataFrame, table: str, present: Iterable[str] | None = None, at: datetime | None = None) -> DataFrame:
    """Shape ``df`` to the declared schema of ``table``.

    Declared columns that ``df`` lacks take their default when one is declared and
    NULL otherwise; with ``at``, absent ``created_at`` and ``updated_at`` take that
    instant, as rows inserted then would. A column that is present keeps its values,
    NULLs included. Types are cast exactly (ANSI), so a value that does not fit
    fails the job.
    """
    schema = SCHEMAS[table]
    have = set(df.columns) if present is None else set(present) & set(df.columns)
    defaults = dict(DEFAULTS.get(table, {}))
    if at is not None:
        defaults.update({c: at for c in STAMPED_ON_LOAD if c in schema.fieldNames()})
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet", at: datetime | None = None) -> DataFrame:
    """Read one table from ``path`` with its declared schema and column defaults.

    Every file is read with the whole declared schema: stored values and NULLs stay, and
    a column that a file lacks takes its default for the rows of that file. A stored column
    of another type, or a value that does not convert, fails the job. CSV columns match by
    their header, not by position.
    """
    if fmt == "csv":
        return conform(spark.read.option("header", "true").csv(path), table, at=at)
    reader = spark.read.schema(stored_schema(table, at))
    return conform(reader.option("mode", "FAILFAST").json(path) if fmt == "json" else reader.parquet(path), table)


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one table as a stream of the files that arrive at ``path``.

    ``path`` is a folder that new files land in, or a single file (then its folder
    is watched for that name only). Rows get the declared schema and defaults, as
    with :func:`read_table`. ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(stored_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        df = reader.parquet(path)
    else:
        folder, _, name = path.rstrip("/").rpartition("/")
        df = reader.option("pathGlobFilter", name).parquet(folder)
    return conform(df, table)


class Catalog:
    """The tables of one data set, read lazily from ``<base>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.base}/{table}.{self.fmt}"

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.path(table), table, self.fmt)
        return self._cache[table]

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a stream of arriving files."""
        return read_stream(self.spark, self.path(table), table, max_files_per_trigger)

    def raw(self, table: str) -> DataFrame:
        """The stored rows as they are, for checks of the stored types themselves."""
        return self.spark.read.parquet(self.path(table))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name, row count and declared column count.

    The counts are computed in one distributed job: each table contributes a partial
    count per partition and the union is summed.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = [
        df.select(F.lit(name).alias("table_name")).groupBy("table_name").count()
        for name, df in tables.items()
    ]
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionByName(part)
    declared = spark.createDataFrame(
        [(name, len(df.columns)) for name, df in tables.items()],
        "table_name string, columns int",
    )
    return (
        declared.join(counted, "table_name", "left")
        .select("table_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("rows"), "columns")
    )


def append_rows(rows: DataFrame, path: str, table: str) -> None:
    """Add ``rows`` to the stored table at ``path`` as new files; stored files stay as they
    are. Columns match by name, and missing ones take their defaults."""
    conform(rows, table).write.mode("append").parquet(path)
