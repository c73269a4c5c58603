"""Integrity checks: the uniqueness and reference rules, and cross-table consistency.

Each check returns the violating rows (or keys) and the rule they break instead of
rejecting writes. Keys are aggregated before any join, so a hot key (one session
holding many tickets) is collapsed by partial aggregation, and anti joins run on
distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# References between tables: (child table, column, parent table); the parent key is id.
REFERENCES = (
    ("grand_prix", "season_id", "seasons"),
    ("grand_prix", "track_id", "tracks"),
    ("price_tiers", "track_id", "tracks"),
    ("race_sessions", "grand_prix_id", "grand_prix"),
    ("tickets", "session_id", "race_sessions"),
    ("tickets", "price_tier_id", "price_tiers"),
    ("ticket_orders", "user_id", "users"),
    ("order_items", "order_id", "ticket_orders"),
    ("order_items", "ticket_id", "tickets"),
)

# Natural keys meant to be unique: table -> key columns.
NATURAL_KEYS = (
    ("tickets", ("session_id", "section", "seat_row", "seat")),
    ("lap_times", ("session_id", "driver_id", "lap_number")),
    ("order_items", ("ticket_id",)),
    ("seasons", ("year",)),
)


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(df: DataFrame, key: Sequence[str], table_name: str, id_col: str = "id") -> DataFrame:
    """Key values held by more than one row; a key with any NULL never collides.

    Returns ``table_name, key_value`` (values as text joined by ``|``), ``rows``,
    ``min_id`` and ``max_id``.
    """
    not_null = F.lit(True)
    for c in key:
        not_null = not_null & F.col(c).isNotNull()
    grouped = df.where(not_null).groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), F.min(id_col).alias("min_id"), F.max(id_col).alias("max_id")
    )
    return grouped.where(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws("|", *[F.col(c).cast("string") for c in key]).alias("key_value"),
        "rows", "min_id", "max_id",
    )


def email_key(email: str = "email") -> F.Column:
    """The case-insensitive form of an email: Unicode lower case, spaces kept."""
    return F.lower(F.col(email))


def duplicate_emails(users: DataFrame) -> DataFrame:
    """Groups of two or more users whose emails are equal ignoring case."""
    grouped = users.groupBy(email_key().alias("email_key")).agg(
        F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("id")).alias("ids")
    )
    return grouped.where(F.col("users") >= 2)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str = "id") -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row."""
    keys = parent.select(F.col(parent_key).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def orphan_counts(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Per reference: rows pointing at a missing parent and distinct such values.

    Child values are counted per distinct value first; the anti join then runs on
    distinct values only.
    """
    parts = []
    for child, column, parent in references:
        per_value = (
            tables[child].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        )
        missing = per_value.join(tables[parent].select(F.col("id").alias(column)), column, "left_anti")
        parts.append(
            missing.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans"),
                F.count(F.lit(1)).cast("bigint").alias("values"),
            ).select(F.lit(f"{child}.{column}").alias("reference"), "orphans", "values")
        )
    return _union_all(parts)


def integrity_report(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Every violating row with the rule it breaks: ``table_name, row_id, rule, value``.

    Rules: ``duplicate_email`` (emails equal ignoring case), ``duplicate_ticket_item``
    (a ticket in two items), ``duplicate_year`` (two seasons with one year) and
    ``orphan:<table>.<column>`` for every reference. NULL never violates.
    """
    users = tables["users"]
    dup_email_keys = users.groupBy(email_key().alias("_k")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = [
        users.withColumn("_k", email_key())
        .join(dup_email_keys.select("_k"), "_k", "left_semi")
        .select(F.lit("users").alias("table_name"), F.col("id").alias("row_id"),
                F.lit("duplicate_email").alias("rule"), F.col("email").alias("value"))
    ]
    for table, column, rule in (("order_items", "ticket_id", "duplicate_ticket_item"), ("seasons", "year", "duplicate_year")):
        df = tables[table]
        dups = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        parts.append(
            df.join(dups.select(column), column, "left_semi").select(
                F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                F.lit(rule).alias("rule"), F.col(column).cast("string").alias("value"),
            )
        )
    for child, column, parent in references:
        parts.append(
            orphans(tables[child], column, tables[parent]).select(
                F.lit(child).alias("table_name"), F.col("id").alias("row_id"),
                F.lit(f"orphan:{child}.{column}").alias("rule"), F.col(column).cast("string").alias("value"),
            )
        )
    return _union_all(parts)


def blocked_deletes(requested: Sequence[tuple[str, DataFrame]], children: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Requested deletions that other rows still refer to (no reference cascades).

    ``requested`` pairs a table name with the ids asked to be deleted (column
    ``id``). ``children`` lists ``(parent table, child label, child rows, column)``.
    One row per requested id and child reference: ``table_name, id, child,
    children`` with the number of referring rows. Children are counted per value
    before the join.
    """
    by_table = dict(requested)
    parts = []
    for parent, label, child, column in children:
        counts = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(
            F.count(F.lit(1)).alias("children")
        )
        ids = by_table[parent].select("id").distinct()
        parts.append(
            ids.join(counts, "id").select(
                F.lit(parent).alias("table_name"), "id", F.lit(label).alias("child"), F.col("children").cast("bigint")
            )
        )
    return _union_all(parts)


# Arguments each call kind needs.
REQUIRED_ARGUMENTS = {
    "record_result": ("session_id", "driver_id"),
    "sell_ticket": ("ticket_id", "user_id"),
    "cancel_order": ("order_id",),
    "set_score": ("board", "member", "score"),
    "add_score": ("board", "member", "score"),
    "drop_board": ("board",),
}


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Calls missing an argument their kind needs (``missing:<column>``), or of an
    unknown kind (``unknown_kind``, NULL included): ``seq, kind, rule``."""
    known = F.col("kind").isin(*REQUIRED_ARGUMENTS)
    rules = [F.when(~known | F.col("kind").isNull(), F.lit("unknown_kind"))]
    for kind, args in REQUIRED_ARGUMENTS.items():
        for arg in args:
            rules.append(F.when((F.col("kind") == kind) & F.col(arg).isNull(), F.lit(f"missing:{arg}")))
    broken = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return requests.select("seq", "kind", F.explode(broken).alias("rule"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Calls that break no rule of :func:`invalid_requests`."""
    return requests.join(invalid_requests(requests).select("seq"), "seq", "left_anti")


def ticket_item_mismatch(tickets: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Tickets whose sold flag disagrees with their items: ``ticket_id, rule, items``.

    Rules: ``sold_without_item``, ``unsold_with_paid_item``, ``freed_after_refund``
    (unsold, and every item's order refunded) and ``unknown_sold_state``.
    """
    o = orders.select(F.col("id").alias("order_id"), "status")
    per_ticket = (
        order_items.where(F.col("ticket_id").isNotNull())
        .join(o, "order_id", "left")
        .groupBy("ticket_id")
        .agg(
            F.count(F.lit(1)).alias("_items"),
            F.count_if(F.col("status") == "PAID").alias("_paid"),
            F.bool_and(F.coalesce(F.col("status") == "REFUNDED", F.lit(False))).alias("_all_refunded"),
        )
    )
    t = tickets.select(F.col("id").alias("ticket_id"), "is_sold").join(per_ticket, "ticket_id", "left")
    items = F.coalesce("_items", F.lit(0)).cast("bigint")
    rule = (
        F.when(F.col("is_sold").isNull(), F.lit("unknown_sold_state"))
        .when(F.col("is_sold") & (items == 0), F.lit("sold_without_item"))
        .when(~F.col("is_sold") & (F.coalesce("_paid", F.lit(0)) > 0), F.lit("unsold_with_paid_item"))
        .when(~F.col("is_sold") & (items > 0) & F.col("_all_refunded"), F.lit("freed_after_refund"))
    )
    return t.select("ticket_id", rule.alias("rule"), items.alias("items")).where(F.col("rule").isNotNull())


def order_total_mismatch(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose stored total is NULL or differs from the sum of item prices."""
    per_order = order_items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("price").alias("_sum"), F.count(F.lit(1)).alias("_items")
    )
    o = orders.select(F.col("id").alias("order_id"), "status", "total").join(per_order, "order_id", "left")
    items_total = F.coalesce("_sum", F.lit(0)).cast("decimal(28,2)")
    out = o.select("order_id", "status", "total", items_total.alias("items_total"),
                   F.coalesce("_items", F.lit(0)).cast("bigint").alias("items"))
    return out.where(F.col("total").isNull() | (F.col("total") != F.col("items_total")))


def invalid_values(raw: DataFrame, table_name: str, schema, required: Sequence[str], id_col: str = "id") -> DataFrame:
    """Values a table's rules reject: a required column that is NULL
    (``missing_required``), or a stored value that does not convert to the declared
    type (``bad_type``, e.g. text in a number column or a number too wide for it).

    ``raw`` is the table as stored, with its own column types. Returns
    ``table_name, row_id`` (text), ``column_name, rule``. A required column absent from
    the stored table is missing in every row; other absent columns take their defaults.
    """
    checks = []
    stored = set(raw.columns)
    for field in schema.fields:
        if field.name not in stored:
            if field.name in required:
                checks.append(F.struct(F.lit(field.name).alias("c"), F.lit("missing_required").alias("r")))
            continue
        col = F.col(field.name)
        if field.name in required:
            checks.append(F.when(col.isNull(), F.struct(F.lit(field.name).alias("c"), F.lit("missing_required").alias("r"))))
        if raw.schema[field.name].dataType != field.dataType:
            bad = col.isNotNull() & col.try_cast(field.dataType).isNull()
            checks.append(F.when(bad, F.struct(F.lit(field.name).alias("c"), F.lit("bad_type").alias("r"))))
    if not checks:
        checks = [F.lit(None).cast("struct<c:string,r:string>")]
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    row_id = F.col(id_col).cast("string") if id_col in stored else F.lit(None).cast("string")
    return (
        raw.select(row_id.alias("row_id"), F.explode(found).alias("_v"))
        .select(F.lit(table_name).alias("table_name"), "row_id", F.col("_v.c").alias("column_name"), F.col("_v.r").alias("rule"))
    )
