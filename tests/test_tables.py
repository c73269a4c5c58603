"""Reading tables with their declared schemas, defaults and load stamps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from pitwall.sources.tables import conform, read_stream, read_table

AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def test_absent_columns_take_defaults_and_explicit_nulls_stay(spark, tmp_path):
    path = str(tmp_path / "tickets")
    spark.createDataFrame([(1, 10), (2, None)], "id bigint, session_id bigint").write.parquet(path)
    got = read_table(spark, path, "tickets", at=AT).orderBy("id").collect()
    assert [r.is_sold for r in got] == [False, False]
    assert [r.session_id for r in got] == [10, None]
    assert got[0].updated_at == dt.datetime(2027, 1, 1)
    assert got[0].deleted_at is None


def test_explicit_null_is_not_replaced_by_default(spark):
    df = spark.createDataFrame([(1, None), (2, "PAID")], "id bigint, status string")
    got = {r.id: (r.status, r.total) for r in conform(df, "ticket_orders").collect()}
    assert got == {1: (None, 0), 2: ("PAID", 0)}


def test_type_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "seasons")
    # Made-up stored rows whose year column holds text.
    spark.createDataFrame([(1, "nineteen ninety")], "id bigint, year string").write.parquet(path)
    with pytest.raises(Exception):
        read_table(spark, path, "seasons").collect()


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_files_of_one_table_may_differ_in_columns(spark, tmp_path, order):
    path = str(tmp_path / "tickets")
    parts = [
        spark.createDataFrame([(1, 10)], "id bigint, session_id bigint"),
        spark.createDataFrame([(2, True), (3, None)], "id bigint, is_sold boolean"),
    ]
    for i in order:
        parts[i].coalesce(1).write.mode("append").parquet(path)
    want = {1: (10, False), 2: (None, True), 3: (None, None)}
    assert {r.id: (r.session_id, r.is_sold) for r in read_table(spark, path, "tickets").collect()} == want
    stream = read_stream(spark, path, "tickets").writeStream.format("memory").queryName(f"mixed{order[0]}")
    stream = stream.option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    stream.awaitTermination()
    assert {r.id: (r.session_id, r.is_sold) for r in spark.table(f"mixed{order[0]}").collect()} == want


def test_text_files_match_columns_by_name_and_fail_on_bad_values(spark, tmp_path):
    (tmp_path / "good.csv").write_text("year,id\n2026,1\n")
    (tmp_path / "bad.csv").write_text("id,year\n1,soon\n")
    (tmp_path / "good.json").write_text('{"year": 2026, "id": 1}\n')
    (tmp_path / "bad.json").write_text('{"id": 1, "year": "soon"}\n')
    for kind in ("csv", "json"):
        row = read_table(spark, str(tmp_path / f"good.{kind}"), "seasons", kind).first()
        assert (row.id, row.year, row.is_active) == (1, 2026, False)
        with pytest.raises(Exception):
            read_table(spark, str(tmp_path / f"bad.{kind}"), "seasons", kind).collect()

