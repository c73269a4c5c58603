"""Jobs that change tables write all of them, consistently with their outcomes."""

from __future__ import annotations

from pitwall.plans import jobs
from pitwall.plans.outputs import write_outputs

from .frames import rows_of_spark
from pitwall.sources.tables import Catalog


def test_sale_run_writes_every_table(spark, sf0001, tmp_path):
    out = str(tmp_path / "sales")
    names = write_outputs(spark, "sell_tickets", sf0001, out)
    assert set(names) == {"outcomes", "tickets", "ticket_orders", "order_items", "audit_log"}
    c = Catalog(spark, sf0001)
    read = {n: spark.read.parquet(f"{out}/{n}") for n in names}
    sold = read["outcomes"].where("sold").count()
    assert read["ticket_orders"].count() == c["ticket_orders"].count() + sold
    assert read["order_items"].count() == c["order_items"].count() + sold
    assert read["audit_log"].where("action = 'INSERT'").count() == sold
    newly = read["outcomes"].where("sold").select("ticket_id")
    assert read["tickets"].join(newly.withColumnRenamed("ticket_id", "id"), "id", "left_semi").where("is_sold").count() == sold
    assert read["tickets"].count() == c["tickets"].count()


def test_call_log_leaves_no_trace_of_rejected_units(spark, sf0001, tmp_path):
    out = str(tmp_path / "log")
    write_outputs(spark, "apply_request_log", sf0001, out)
    outcomes = spark.read.parquet(f"{out}/outcomes")
    applied_sales = outcomes.where("applied AND kind = 'sell_ticket'").count()
    c = Catalog(spark, sf0001)
    assert spark.read.parquet(f"{out}/ticket_orders").count() == c["ticket_orders"].count() + applied_sales
    assert spark.read.parquet(f"{out}/audit_log").where("action = 'INSERT'").count() == applied_sales
    applied_results = outcomes.where("applied AND kind = 'record_result'").count()
    submissions = spark.read.parquet(f"{out}/session_results").agg({"submissions": "sum"}).first()[0] or 0
    assert submissions == applied_results


def test_document_load_keeps_a_quarantine(spark, sf0001, tmp_path):
    out = str(tmp_path / "docs")
    write_outputs(spark, "load_telemetry_documents", sf0001, out)
    accepted = spark.read.parquet(f"{out}/telemetry_documents").count()
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert accepted + rejected.count() == Catalog(spark, sf0001)["telemetry_docs"].count()
    assert rejected.where("reason IS NULL").count() == 0


def test_dashboard_after_requests_reads_the_written_state(spark, sf0001, tmp_path):
    from pitwall.operators import reports

    out = str(tmp_path / "log")
    write_outputs(spark, "apply_request_log", sf0001, out)
    c = Catalog(spark, sf0001)
    want = reports.dashboard_summary(
        c["grand_prix"], c["seasons"], c["tracks"], c["race_sessions"],
        spark.read.parquet(f"{out}/tickets"), spark.read.parquet(f"{out}/order_items"),
    )
    assert rows_of_spark(jobs.dashboard_after_requests(spark, sf0001)) == rows_of_spark(want)


def test_fresh_run_starts_from_empty_sales(spark, sf0001, tmp_path):
    out = str(tmp_path / "fresh")
    write_outputs(spark, "fresh_sales_run", sf0001, out)
    c = Catalog(spark, sf0001)
    outcomes = spark.read.parquet(f"{out}/outcomes")
    applied_sales = outcomes.where("applied AND kind = 'sell_ticket'").count()
    orders = spark.read.parquet(f"{out}/ticket_orders")
    assert orders.count() == applied_sales
    assert spark.read.parquet(f"{out}/order_items").count() == applied_sales
    audit = spark.read.parquet(f"{out}/audit_log")
    assert audit.where("action = 'DELETE'").count() == c["ticket_orders"].count()
    assert audit.where("action = 'INSERT'").count() == applied_sales
    # Every ticket starts unsold, so exactly the tickets of orders still paid are sold.
    sold = {r.id for r in spark.read.parquet(f"{out}/tickets").where("is_sold").select("id").collect()}
    items = spark.read.parquet(f"{out}/order_items")
    # New items never reuse an id of an item that the reset removed.
    assert items.agg({"id": "min"}).first()[0] > c["order_items"].agg({"id": "max"}).first()[0]
    paid = {r.ticket_id for r in items.join(orders.where("status = 'PAID'").selectExpr("id AS order_id"), "order_id").collect()}
    assert sold == paid
    assert spark.read.parquet(f"{out}/sessions_extended").count() == Catalog(spark, sf0001)["race_sessions"].join(
        c["grand_prix"].selectExpr("id AS grand_prix_id", "track_id"), "grand_prix_id").join(
        c["tracks"].selectExpr("id AS track_id"), "track_id").count()


def test_load_writes_every_table_typed(spark, sf0001, tmp_path):
    from pitwall.schemas import SCHEMAS

    out = str(tmp_path / "load")
    names = write_outputs(spark, "load_tables", sf0001, out)
    assert set(names) == {"table_counts", *SCHEMAS}
    counts = {r.table_name: r.rows for r in spark.read.parquet(f"{out}/table_counts").collect()}
    for table, schema in SCHEMAS.items():
        written = spark.read.parquet(f"{out}/{table}")
        assert [f.dataType for f in written.schema] == [f.dataType for f in schema]
        assert written.count() == counts[table]
