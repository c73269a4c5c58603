"""Lap telemetry jobs against straightforward Python over the collected rows.

The data sets here are small, so each expected result is computed from the
collected laps and accepted documents with plain loops and sets.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from pitwall.plans import jobs
from pitwall.sources.tables import Catalog

LAP = ("lap_number", "sector_1", "sector_2", "sector_3", "tyre_compound")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def dataset(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def laps(spark, dataset):
    return Catalog(spark, dataset)["lap_times"].collect()


@pytest.fixture(scope="module")
def first_docs(spark, dataset):
    """Per key, the accepted document with the lowest seq."""
    best = {}
    for d in jobs.load_telemetry_documents(spark, dataset).collect():
        key = (d.session_id, d.driver_id)
        if key not in best or d.seq < best[key].seq:
            best[key] = d
    return best


def _deduped(laps):
    firsts = {}
    for r in laps:
        content = (r.session_id, r.driver_id, *(r[c] for c in LAP), r.recorded_at)
        if content not in firsts or r.id < firsts[content].id:
            firsts[content] = r
    return list(firsts.values())


def test_find_documents(spark, dataset, first_docs):
    req = Catalog(spark, dataset)["app_requests"].where("kind = 'record_result'").collect()
    keys = {(r.session_id, r.driver_id) for r in req if r.session_id is not None and r.driver_id is not None}
    want = {k: first_docs[k].seq for k in keys if k in first_docs}
    got = {(r.session_id, r.driver_id): r.seq for r in jobs.find_documents(spark, dataset).collect()}
    assert got == want


def test_shape_consistency(spark, dataset, laps, first_docs):
    flat = defaultdict(set)
    for r in _deduped(laps):
        flat[(r.session_id, r.driver_id)].add(tuple(r[c] for c in LAP))
    want = {}
    for key, doc in first_docs.items():
        in_doc = {tuple(lap) for lap in doc.laps}
        in_flat = flat.get(key, set())
        if in_doc != in_flat:
            want[key] = (len(in_doc), len(in_flat), len(in_doc - in_flat), len(in_flat - in_doc))
    got = {(r.session_id, r.driver_id): (r.doc_laps, r.flat_laps, r.only_in_doc, r.only_in_flat)
           for r in jobs.shape_consistency(spark, dataset).collect()}
    assert got == want


def test_backfill_laps_from_documents(spark, dataset, laps, first_docs):
    have = {(r.session_id, r.driver_id, r.lap_number) for r in laps}
    received = {r.seq: r.received_at for r in Catalog(spark, dataset)["telemetry_docs"].select("seq", "received_at").collect()}
    missing = []
    for key, doc in first_docs.items():
        seen = set()
        for lap in doc.laps:
            if lap.lap_number is None or lap.lap_number in seen:
                continue
            seen.add(lap.lap_number)
            if (*key, lap.lap_number) not in have:
                missing.append((*key, lap.lap_number, lap.sector_1, lap.sector_2, lap.sector_3, lap.tyre_compound,
                                received[doc.seq]))
    top = max((r.id for r in laps), default=0)
    want = {top + i: row for i, row in enumerate(sorted(missing, key=lambda m: m[:3]), start=1)}
    cols = ["session_id", "driver_id", "lap_number", "sector_1", "sector_2", "sector_3", "tyre_compound", "recorded_at"]
    got = {r.id: tuple(r[c] for c in cols) for r in jobs.backfill_laps_from_documents(spark, dataset).collect()}
    assert got == want


def _nested(rows, first_docs):
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r.session_id, r.driver_id)].append(r)
    out = {}
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r.lap_number, r.id))
        out[key] = tuple(tuple(r[c] for c in LAP) for r in rs)
    return out


def test_store_laps_both_shapes(spark, dataset, laps, first_docs, tmp_path):
    out = str(tmp_path / "both")
    docs = jobs.store_laps_both_shapes(spark, dataset, out)
    got = {(d.session_id, d.driver_id): tuple(tuple(lap) for lap in d.laps) for d in docs.collect()}
    assert got == _nested(laps, first_docs)
    flat = spark.read.parquet(f"{out}/flat").select(*[f.name for f in Catalog(spark, dataset)["lap_times"].schema])
    assert Counter(tuple(r) for r in flat.collect()) == Counter(tuple(r) for r in laps)


def test_write_clustered_laps_keeps_rows_and_groups_keys(spark, dataset, laps, tmp_path):
    out = str(tmp_path / "clustered")
    got = jobs.write_clustered_laps(spark, dataset, out)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in laps)
    per_file = (
        spark.read.parquet(out).selectExpr("input_file_name() AS f", "session_id", "driver_id")
        .groupBy("session_id", "driver_id").agg({"f": "approx_count_distinct"}).collect()
    )
    # Keys sit together: a key spans at most two files (a split at a file boundary).
    assert max(r[2] for r in per_file) <= 2


def test_lap_time_quantiles_within_rank_error(spark, dataset, laps):
    times = defaultdict(list)
    for r in laps:
        if None not in (r.sector_1, r.sector_2, r.sector_3):
            times[r.session_id].append(float(r.sector_1 + r.sector_2 + r.sector_3))
    got = {r.session_id: r for r in jobs.lap_time_quantiles(spark, dataset).collect()}
    assert got.keys() == times.keys()
    for session, ts in times.items():
        ts.sort()
        n = len(ts)
        assert got[session].laps == n
        for q, value in ((0.5, got[session].p50), (0.9, got[session].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(ts) if abs(t - value) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1, (session, q, value)


def _trigrams(text):
    grams = set()
    for word in re.findall(r"[^\W_]+", text.lower()):
        padded = f"  {word} "
        grams |= {padded[i:i + 3] for i in range(len(padded) - 2)}
    return grams


def test_similar_track_names_brute_force(spark, dataset):
    tracks = [(r.id, r.name) for r in Catalog(spark, dataset)["tracks"].select("id", "name").collect() if r.name is not None]
    want = {}
    for term in {name for _, name in tracks}:
        a = _trigrams(term)
        for tid, name in tracks:
            b = _trigrams(name)
            sim = len(a & b) / len(a | b) if a | b else 0.0
            if sim >= 0.3:
                want[(term, tid)] = round(sim, 9)
    got = {(r.term, r.track_id): round(r.similarity, 9) for r in jobs.similar_track_names(spark, dataset).collect()}
    assert got == want


def test_trigram_example(spark):
    a, b = _trigrams("valmora"), _trigrams("Valmora Ring")
    assert (len(a & b), len(a | b)) == (8, 13)


def test_setup_values_by_path(spark):
    from pyspark.sql import functions as F

    from pitwall.operators.telemetry import setup_values

    docs = spark.createDataFrame(
        [(1, '{"wing": 3, "tyre_pressure": {"front": 21.5}}'), (2, '{"wing": "high"}'), (3, None)],
        "seq bigint, s string",
    ).select("seq", F.parse_json("s").alias("car_setup"))
    got = {r.seq: (r.wing, r.front) for r in setup_values(
        docs, {"wing": ("$.wing", "int"), "front": ("$.tyre_pressure.front", "double")}).collect()}
    assert got == {1: (3, 21.5), 2: (None, None), 3: (None, None)}
