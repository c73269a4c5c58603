"""Commits add to all tables at once, count once, and fold into whole tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.committed import CommittedTables, Table

PAIR = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def _tables(spark, root, **kwargs):
    return CommittedTables(spark, str(root), {"log": Table(PAIR), "state": Table(PAIR, ("k",))}, **kwargs)


def _commit(spark, tables, number, rows):
    df = spark.createDataFrame(rows, "k bigint, v string, _removed boolean")
    tables.commit(number, {"log": df, "state": df})


def _rows(df):
    return sorted((r.k is None, r.k, r.v) for r in df.collect())


def test_a_number_counts_once_and_cut_off_attempts_never(spark, tmp_path):
    tables = _tables(spark, tmp_path)
    assert tables.read("state").count() == tables.read("log").count() == 0
    _commit(spark, tables, 0, [(1, "a", False), (2, "b", False), (None, "n", False)])
    _commit(spark, tables, 0, [(9, "x", False)])
    spark.createDataFrame([(7, "cut")], PAIR).write.parquet(f"{tmp_path}/log/commit=1/attempt=cut")
    _commit(spark, tables, 1, [(1, "c", False), (2, None, True), (None, "m", False)])
    assert _rows(tables.read("log", before=1)) == [(False, 1, "a"), (False, 2, "b"), (True, None, "n")]
    assert tables.read("log").count() == 6
    assert _rows(tables.read("state")) == [(False, 1, "c"), (True, None, "m")]
    assert _rows(_tables(spark, tmp_path).read("state", before=1)) == [(False, 1, "a"), (False, 2, "b"), (True, None, "n")]
    assert tables.added("state", 1).count() == 3


def test_folding_keeps_the_tables_and_clears_old_files(spark, tmp_path):
    tables, want = _tables(spark, tmp_path, fold_after=2), {}
    kept = tmp_path / "state" / "commit=99"
    kept.mkdir(parents=True)
    for i in range(8):
        rows = [(i, f"v{i}", False), (i // 2, f"w{i}", False)] if i // 2 != i else [(i, f"v{i}", False)]
        want.update({k: v for k, v, _ in rows})
        if i == 5:
            rows.append((0, None, True))
            want.pop(0)
        _commit(spark, tables, i, rows)
        assert {r.k: r.v for r in tables.read("state").collect()} == want
    assert any(c.whole for c in tables.commits())
    assert tables.read("log").count() == 16
    left = {p.name for p in Path(tmp_path, "state").glob("commit=*/attempt=*/..")}
    assert kept.exists() and len(list(Path(tmp_path, "state").glob("commit=*/attempt=*"))) < 8, left
    assert {r.k: r.v for r in _tables(spark, tmp_path).read("state").collect()} == want
    assert tables.read("state").where(F.col("k") == 7).first().v == "v7"
