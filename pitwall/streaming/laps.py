"""Laps folded into one document per (session, driver) as the timing feed delivers them.

A micro-batch adds its laps to the stored laps of the cars it names and writes those cars'
documents anew. A redelivered lap equals a stored one in every column but id and is dropped;
late laps sort into place by lap number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.config import materialize
from pitwall.operators.telemetry import KEY, dedupe_laps
from pitwall.schemas import LAP_COLUMNS, LAP_FIELDS, SCHEMAS
from pitwall.sources.committed import CommittedTables, Table
from pitwall.streaming.state import run_available

# A stored lap has every column of a delivered one; lap number and id come first, to sort by.
_REST = [c for c in LAP_COLUMNS if c not in (*KEY, "lap_number", "id")]
LAP = T.StructType([SCHEMAS["lap_times"][c] for c in ("lap_number", "id", *_REST)])

DOCUMENTS = T.StructType([
    T.StructField("session_id", T.LongType()), T.StructField("driver_id", T.LongType()),
    T.StructField("car_setup", T.VariantType()), T.StructField("laps", T.ArrayType(LAP)),
])


def fold_laps(documents: DataFrame, laps: DataFrame) -> DataFrame:
    """The laps of ``documents`` and ``laps``, each once, as one array per session and driver."""
    stored = documents.select(*KEY, F.inline("laps")).select(*LAP_COLUMNS)
    lap = F.struct(*LAP.fieldNames())
    return dedupe_laps(stored.unionByName(laps)).groupBy(*KEY).agg(F.sort_array(F.collect_list(lap)).alias("laps"))


def run_ingest_laps(spark: SparkSession, laps: DataFrame, setups: DataFrame, root: str) -> DataFrame:
    """Fold the laps available in ``laps`` (a stream) into documents; return them.

    ``setups`` gives the car setup of each key (``session_id, driver_id,
    car_setup``), NULL where a key has none.
    """
    state = CommittedTables(spark, f"{root}/tables", {"documents": Table(DOCUMENTS, KEY)})
    # Parsed once per run, not once per micro-batch.
    setups = materialize(setups.select(*KEY, "car_setup"))

    def changes(batch: DataFrame, number: int) -> dict[str, DataFrame]:
        cars = batch.select(*KEY).distinct()
        stored = state.read("documents", number).join(cars, list(KEY), "left_semi")
        return {"documents": fold_laps(stored, batch).join(setups, list(KEY), "left")}

    run_available(laps.select(*LAP_COLUMNS), state, changes, f"{root}/checkpoints/laps")
    declared = F.transform("laps", lambda lap: F.struct(*[lap[f].alias(f) for f in LAP_FIELDS]))
    return state.read("documents").select(*KEY, "car_setup", declared.alias("laps"))
