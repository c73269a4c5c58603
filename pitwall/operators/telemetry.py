"""Lap telemetry in two shapes: flat laps and one nested document per key.

The key is (session_id, driver_id). Flat laps are ``lap_times`` rows; a document
holds a free-form ``car_setup`` (VARIANT) and the laps as an array of structs in
lap order. Nesting is one grouped aggregation; flattening is ``posexplode``.
VARIANT values cannot be grouped on, so setups are attached after aggregating.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import lap_time
from pitwall.operators.numbering import assign_ids
from pitwall.schemas import LAP_COLUMNS, LAP_FIELDS
from pitwall.sources.documents import load_documents

KEY = ("session_id", "driver_id")


def request_keys(requests: DataFrame) -> DataFrame:
    """Distinct non-NULL (session_id, driver_id) keys of result submissions."""
    return (
        requests.where((F.col("kind") == "record_result") & F.col("session_id").isNotNull() & F.col("driver_id").isNotNull())
        .select(*KEY)
        .distinct()
    )


def lap_history(laps: DataFrame, keys: DataFrame) -> DataFrame:
    """All laps of the given keys, redeliveries included, columns unchanged."""
    return laps.join(keys.select(*KEY), list(KEY), "left_semi").select(*laps.columns)


def first_documents(docs: DataFrame) -> DataFrame:
    """Per key, the document loaded first (lowest seq): what a lookup returns."""
    rest = [c for c in docs.columns if c not in KEY]
    # One pass: the grouped min_by keeps the whole first document per key, so the
    # documents are read (and parsed) once instead of once more for a join back.
    firsts = docs.groupBy(*KEY).agg(F.min_by(F.struct(*rest), F.col("seq")).alias("_first"))
    return firsts.select(*KEY, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*docs.columns)


def find_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """For each requested key with an accepted raw document in ``docs``, the first loaded one."""
    accepted, _ = load_documents(docs, keys=keys)
    return first_documents(accepted)


def setup_fields(docs: DataFrame) -> DataFrame:
    """Top-level fields of every object ``car_setup``: ``seq, field, value, value_type``.

    ``value`` is the field's JSON text; ``value_type`` is its JSON type.
    """
    fields = F.try_variant_get(F.col("car_setup"), "$", "map<string,variant>")
    exploded = docs.select("seq", F.explode(fields).alias("field", "_v"))
    kind = F.schema_of_variant(F.col("_v"))
    value_type = (
        F.when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )
    return exploded.select("seq", "field", F.to_json(F.col("_v")).alias("value"), value_type.alias("value_type"))


# Known fields of a car setup: where each lies, and the JSON type it must have.
SETUP_FIELDS = {
    "wing": ("$.wing", "double"), "engine": ("$.engine", "string"), "brake_bias": ("$.brake_bias", "double"),
    "ballast_kg": ("$.ballast_kg", "double"), "pressure_fl": ("$.tyre_pressure.fl", "double"),
    "pressure_fr": ("$.tyre_pressure.fr", "double"), "notes": ("$.notes", "string"),
}

# How Spark names the types of JSON numbers; big ones are decimals or doubles.
_NUMBER = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def setup_values(docs: DataFrame, fields: dict[str, tuple[str, str]] = SETUP_FIELDS) -> DataFrame:
    """Typed values out of ``car_setup``: ``seq``, the document's key if it has one, and one
    column per entry of ``fields``, name -> (JSON path, SQL type: ``string`` or a number).

    Only a JSON number is read as a number and only a JSON string as text. A field that is
    absent, null or of another type gives NULL, so no setup makes the read fail.
    """
    def value(path: str, kind: str) -> F.Column:
        found = F.try_variant_get(F.col("car_setup"), path, "variant")
        fits = F.schema_of_variant(found).rlike("^STRING$" if kind == "string" else _NUMBER)
        return F.when(fits, F.try_variant_get(found, "$", kind))

    return docs.select("seq", *[c for c in KEY if c in docs.columns], *[value(path, kind).alias(name) for name, (path, kind) in fields.items()])


def flatten_laps(docs: DataFrame) -> DataFrame:
    """One row per lap element: ``seq, lap_index`` (1-based), key and lap fields."""
    exploded = docs.select("seq", *KEY, F.posexplode("laps").alias("_pos", "_lap"))
    return exploded.select(
        "seq", (F.col("_pos") + 1).cast("int").alias("lap_index"), *KEY,
        *[F.col("_lap")[f].alias(f) for f in LAP_FIELDS],
    )


def nest_laps(laps: DataFrame, setups: DataFrame | None = None) -> DataFrame:
    """One document per key from flat laps: laps ordered by lap_number, then id.

    ``setups`` (``session_id, driver_id, car_setup``, one row per key) is joined
    after the aggregation; keys without a setup get NULL.
    """
    lap = F.struct(F.col("lap_number"), F.col("id"), *[F.col(f) for f in LAP_FIELDS[1:]])
    nested = laps.groupBy(*KEY).agg(F.sort_array(F.collect_list(lap)).alias("_laps")).select(
        *KEY, F.transform("_laps", lambda x: F.struct(*[x[f].alias(f) for f in LAP_FIELDS])).alias("laps")
    )
    if setups is None:
        return nested.select(*KEY, F.lit(None).cast("variant").alias("car_setup"), "laps")
    return nested.join(setups.select(*KEY, "car_setup"), list(KEY), "left").select(*KEY, "car_setup", "laps")


def first_setups(docs: DataFrame) -> DataFrame:
    """Per key, the car setup of its first loaded document."""
    return first_documents(docs).select(*KEY, "car_setup")


def pace_series(laps: DataFrame) -> DataFrame:
    """Lap time of every lap, exact in decimal; NULL when a sector is missing."""
    return laps.select("id", *KEY, "lap_number", lap_time().alias("lap_time"))


def tyre_stints(laps: DataFrame) -> DataFrame:
    """Runs of laps on one tyre, numbered from 1 per session and driver.

    ``laps`` holds each lap once. Laps without a tyre are left out; case and outer spaces of
    the name don't matter. Laps follow each other by lap number, then id; a missing number
    does not end a stint. ``median_lap`` is the exact median of the complete laps, in seconds.
    """
    # Upper-cased by Unicode rules, as Spark does for text in its default collation.
    tyre = F.upper(F.trim("tyre_compound"))
    order = Window.partitionBy(*KEY).orderBy("lap_number", "id")
    before = F.lag("tyre").over(order)
    runs = laps.where(F.col("tyre_compound").isNotNull()).select(*KEY, "lap_number", "id", tyre.alias("tyre"), lap_time().alias("_t"))
    runs = runs.withColumn("_new", (before.isNull() | (before != F.col("tyre"))).cast("int"))
    runs = runs.withColumn("stint", F.sum("_new").over(order).cast("int"))
    return runs.groupBy(*KEY, "stint", "tyre").agg(
        F.min("lap_number").alias("first_lap"), F.max("lap_number").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
        F.median("_t").cast("double").alias("median_lap"),
    )


def race_trace(laps: DataFrame) -> DataFrame:
    """The running order lap by lap: each driver's ``position``, the seconds to the first
    (``gap``) and the places ``gained`` since the driver's previous lap.

    Of several rows of a lap the one with the lowest id counts. Drivers are in the order in
    which they finished the lap. The previous lap may lie several numbers back; the first has
    none, and ``gained`` is NULL.
    """
    once = laps.groupBy(*KEY, "lap_number").agg(F.min_by("recorded_at", "id").alias("_at"))
    order = Window.partitionBy("session_id", "lap_number").orderBy("_at", "driver_id")
    first = F.first("_at").over(order)
    micros = F.unix_micros("_at") - F.unix_micros(first)
    placed = once.select(*KEY, "lap_number", F.row_number().over(order).alias("position"),
                         (micros.cast("decimal(18,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)").alias("gap"))
    before = F.lag("position").over(Window.partitionBy(*KEY).orderBy("lap_number"))
    return placed.withColumn("gained", (before - F.col("position")).cast("int"))


def purge_sessions(laps: DataFrame, docs: DataFrame, session_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove all telemetry of the given sessions (column ``id``) in both shapes."""
    ids = session_ids.select(F.col("id").alias("session_id")).distinct()
    kept_laps = laps.join(ids, "session_id", "left_anti").select(*laps.columns)
    kept_docs = docs.join(ids, "session_id", "left_anti").select(*docs.columns)
    return kept_laps, kept_docs


def dedupe_laps(laps: DataFrame) -> DataFrame:
    """Keep the lowest-id row of every set of rows equal in all columns but id.

    Grouping treats NULLs as equal, and since the group key is every other column
    the kept row is rebuilt from the key and ``min(id)`` with no join back.
    """
    others = [c for c in LAP_COLUMNS if c != "id"]
    return laps.groupBy(*others).agg(F.min("id").alias("id")).select(*LAP_COLUMNS)


def new_laps(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Laps of ``delivery`` that ``stored`` lacks: rows equal in all columns but id, NULLs
    included, are the same lap, and the lowest id of a lap delivered twice counts.

    Only stored laps recorded within the delivery's time span are compared; that span is
    read first, so that files of other times are skipped.
    """
    first, last = delivery.agg(F.min("recorded_at"), F.max("recorded_at")).first()
    at = F.col("recorded_at")
    near = stored.where(at.isNull() | at.between(F.lit(first), F.lit(last))) if first else stored.where(at.isNull())
    near = near.select(*[F.col(c).alias(f"_{c}") for c in LAP_COLUMNS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LAP_COLUMNS if c != "id"]
    return dedupe_laps(delivery).join(near, same, "left_anti")


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Per (session, driver): fastest complete lap, number of complete laps, and the
    driver's position in the session by that lap (ties by driver id).

    The ranking window runs on one row per driver and session, after aggregation.
    """
    complete = laps.select(*KEY, lap_time().alias("_t")).where(F.col("_t").isNotNull())
    best = complete.groupBy(*KEY).agg(F.min("_t").alias("best_lap"), F.count(F.lit(1)).alias("laps"))
    w = Window.partitionBy("session_id").orderBy(F.col("best_lap").asc(), F.col("driver_id").asc())
    return best.select(*KEY, F.col("best_lap").cast("decimal(8,3)"), "laps", F.row_number().over(w).cast("int").alias("position"))


def lap_time_quantiles(laps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile lap time per session, exact count.

    ``percentile_approx`` merges per-task sketches, so a session holding a tenth of
    all laps is aggregated in parallel; rank error is at most ``n / accuracy``.
    """
    t = lap_time().cast("double")
    complete = laps.select("session_id", t.alias("_t")).where(F.col("_t").isNotNull())
    q = F.percentile_approx("_t", [0.5, 0.9], accuracy)
    return complete.groupBy("session_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q")).select(
        "session_id", "laps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def _elements(df: DataFrame) -> DataFrame:
    return df.select(*KEY, *LAP_FIELDS).distinct()


def shape_consistency(flat: DataFrame, docs: DataFrame) -> DataFrame:
    """Keys whose document's set of laps differs from the flat laps' set.

    Sets of ``(lap_number, sectors, tyre)`` with NULLs equal, compared with a full
    outer join on null-safe equality. ``docs`` holds one document per key; keys
    with a document are compared, whether or not they have flat laps.
    """
    doc_laps = _elements(flatten_laps(docs)).withColumn("_d", F.lit(1))
    flat_laps = _elements(flat.join(docs.select(*KEY), list(KEY), "left_semi")).withColumn("_f", F.lit(1))
    cond = [doc_laps[c].eqNullSafe(flat_laps[c]) for c in (*KEY, *LAP_FIELDS)]
    both = doc_laps.join(flat_laps, cond, "full").select(
        F.coalesce(doc_laps["session_id"], flat_laps["session_id"]).alias("session_id"),
        F.coalesce(doc_laps["driver_id"], flat_laps["driver_id"]).alias("driver_id"),
        doc_laps["_d"], flat_laps["_f"],
    )
    per_key = both.groupBy(*KEY).agg(
        F.count("_d").alias("doc_laps"),
        F.count("_f").alias("flat_laps"),
        F.count_if(F.col("_f").isNull()).alias("only_in_doc"),
        F.count_if(F.col("_d").isNull()).alias("only_in_flat"),
    )
    keys = docs.select(*KEY).distinct()
    out = keys.join(per_key, list(KEY), "left").select(
        *KEY, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("doc_laps", "flat_laps", "only_in_doc", "only_in_flat")]
    )
    return out.where((F.col("only_in_doc") > 0) | (F.col("only_in_flat") > 0))


def missing_laps(laps: DataFrame, docs: DataFrame) -> DataFrame:
    """Laps that only the documents hold, one per (key, lap_number).

    ``docs`` holds one document per key with ``received_at``; within it the first
    lap of each non-NULL lap number counts. Returns lap fields and ``recorded_at``.
    """
    exploded = docs.select(*KEY, "received_at", F.posexplode("laps").alias("_pos", "_lap")).select(
        *KEY, "received_at", "_pos", *[F.col("_lap")[f].alias(f) for f in LAP_FIELDS]
    ).where(F.col("lap_number").isNotNull())
    firsts = exploded.groupBy(*KEY, "lap_number").agg(F.min("_pos").alias("_pos"))
    doc_laps = exploded.join(firsts, [*KEY, "lap_number", "_pos"], "left_semi")
    have = laps.select(*KEY, "lap_number").distinct()
    return doc_laps.join(have, [*KEY, "lap_number"], "left_anti").select(
        *KEY, *LAP_FIELDS, F.col("received_at").alias("recorded_at")
    )


def backfill_laps(laps: DataFrame, docs: DataFrame, above: int) -> DataFrame:
    """Missing laps with new ids ``above + 1, ...`` by session, driver, lap number."""
    rows = missing_laps(laps, docs)
    return assign_ids(rows, ["session_id", "driver_id", "lap_number"], above=above).select(*LAP_COLUMNS)


def write_clustered(df: DataFrame, path: str, cluster_by=KEY, sort_by=("lap_number",), num_files: int | None = None,
                    max_records_per_file: int = 1_000_000, mode: str = "errorifexists") -> None:
    """Write ``df`` so that the rows of one key sit together in few files.

    Range partitioning on the full sort key cuts the key space into ranges of even
    size, so a key or session holding a tenth of all rows is split over several
    files rather than making one huge file; rows are sorted within each file, so
    Parquet min/max statistics let a filter on the key skip the other files.
    """
    n = num_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*cluster_by, *sort_by]
    (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .parquet(path)
    )
