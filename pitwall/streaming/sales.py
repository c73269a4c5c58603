"""Ticket sales processed as sale calls stream in, with the outcomes of one pass.

The starting ticket state (sold flag, existing items, tier price) and the largest order and
item ids are computed once per run and written to the checkpoint folder. A micro-batch then
reads only which of its tickets earlier batches sold: those count as ``already_sold``. The
number of sales so far is stored and continues the order and item ids. Within a batch,
:func:`pitwall.operators.sales.sell_tickets` decides winners and numbers sales by seq.
Outcomes, orders, items and sold tickets are committed together.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.config import materialize
from pitwall.operators.numbering import max_id
from pitwall.operators.sales import sale_calls, sell_tickets, ticket_state
from pitwall.schemas import SCHEMAS
from pitwall.sources.committed import CommittedTables, Table
from pitwall.streaming.state import run_available

OUTCOMES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("ticket_id", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("sold", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("order_id", T.LongType()),
])

SOLD_TICKETS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("updated_at", T.TimestampType()),
    T.StructField("updated_by", T.LongType()),
])

# One row: how many tickets were sold so far.
TOTALS = T.StructType([T.StructField("name", T.StringType()), T.StructField("sold", T.LongType())])


def run_live_ticket_sales(
    spark: SparkSession,
    requests: DataFrame,
    tickets: DataFrame,
    price_tiers: DataFrame,
    users: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    root: str,
    at: datetime | None = None,
) -> DataFrame:
    """Sell from the sale calls available in ``requests`` (a stream); return the
    outcome of every call processed so far, one row per call."""
    state = CommittedTables(spark, f"{root}/tables", {
        "outcomes": Table(OUTCOMES), "orders": Table(SCHEMAS["ticket_orders"]), "order_items": Table(SCHEMAS["order_items"]),
        "sold_tickets": Table(SOLD_TICKETS), "totals": Table(TOTALS, ("name",)),
    })
    at_start = materialize(ticket_state(tickets, price_tiers, order_items))
    order_base, item_base = max_id(orders), max_id(order_items)

    def changes(batch: DataFrame, number: int) -> dict[str, DataFrame]:
        wanted = batch.where(F.col("ticket_id").isNotNull()).select("ticket_id").distinct()
        sold = state.read("sold_tickets", number).select(F.col("id").alias("ticket_id")).join(wanted, "ticket_id", "left_semi")
        now = at_start.join(wanted, "ticket_id", "left_semi").join(sold.withColumn("_sold", F.lit(True)), "ticket_id", "left")
        totals = state.read("totals", number).first()
        so_far = totals.sold if totals else 0
        run = sell_tickets(
            batch, tickets, price_tiers, users, orders, order_items, at,
            state=now.select("ticket_id", (F.col("is_available") & F.col("_sold").isNull()).alias("is_available"), "price"),
            order_base=order_base + so_far, item_base=item_base + so_far,
        )
        sales = run.new_orders.join(run.new_items.select(F.col("order_id").alias("id"), "ticket_id"), "id")
        return {
            "outcomes": run.outcomes, "orders": run.new_orders, "order_items": run.new_items,
            "sold_tickets": sales.select(F.col("ticket_id").alias("id"), "updated_at", "updated_by"),
            "totals": run.new_orders.agg((F.count(F.lit(1)) + so_far).alias("sold")).withColumn("name", F.lit("tickets")),
        }

    run_available(sale_calls(requests), state, changes, f"{root}/checkpoints/sales")
    return state.read("outcomes")
