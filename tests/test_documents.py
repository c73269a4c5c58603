"""Telemetry documents: the distributed parser against a plain Python reading.

The reference reading below applies the document rules with the standard JSON
module and exact decimals, one body at a time; it is run over the raw bodies of
the small data sets (including deliberately broken ones) and must agree with the
parser on which documents are accepted, their typed laps and setups, and every
rule each document breaks.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from pitwall.plans import jobs
from pitwall.sources.tables import Catalog

_INT_TEXT = re.compile(r"^[+-]?\d+$")
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1


def _integral(v, limit):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, Decimal):
        if not v.is_finite() or v != v.to_integral_value():
            return None
        n = int(v)
    elif isinstance(v, str) and _INT_TEXT.match(v.strip()):
        n = int(v.strip())
    else:
        return None
    return n if -limit - 1 <= n <= limit else None


def _sector(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        d = Decimal(v.strip()) if isinstance(v, str) else Decimal(v)
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    d = d.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return d if abs(d) < 1000 else None


def read_body(body):
    """(typed document or None, Counter of rules broken)."""
    rules = Counter()
    try:
        doc = json.loads(body, parse_float=Decimal)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        rules["not_json"] += 1
        return None, rules
    ids = {}
    for name in ("session_id", "driver_id"):
        if doc.get(name) is None:
            rules[f"missing_{name}"] += 1
        else:
            ids[name] = _integral(doc[name], LONG_MAX)
            if ids[name] is None:
                rules[f"bad_{name}"] += 1
    laps = doc.get("laps")
    typed = []
    if laps is not None and not isinstance(laps, list):
        rules["laps_not_array"] += 1
    for lap in laps if isinstance(laps, list) else []:
        if not isinstance(lap, dict):
            rules["laps_not_array"] += 1
            continue
        row = []
        n = lap.get("lap_number")
        row.append(_integral(n, INT_MAX) if n is not None else None)
        if n is not None and row[-1] is None:
            rules["bad_lap_number"] += 1
        for s in ("sector_1", "sector_2", "sector_3"):
            v = lap.get(s)
            row.append(_sector(v) if v is not None else None)
            if v is not None and row[-1] is None:
                rules["bad_sector"] += 1
        t = lap.get("tyre_compound")
        if t is not None and not isinstance(t, str):
            rules["bad_tyre"] += 1
        row.append(t if isinstance(t, str) else None)
        typed.append(tuple(row))
    if rules:
        return None, rules
    setup = doc.get("car_setup")
    return (ids["session_id"], ids["driver_id"], _canon(setup) if setup is not None else None, tuple(typed)), rules


def _canon(value):
    """JSON value in a form where equal JSON compares equal."""
    if isinstance(value, dict):
        return tuple(sorted((k, _canon(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(_canon(v) for v in value)
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    return Decimal(value).normalize()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def dataset(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def reading(spark, dataset):
    bodies = Catalog(spark, dataset)["telemetry_docs"].select("seq", "body").collect()
    return {r.seq: read_body(r.body) for r in bodies}


def test_accepted_documents(spark, dataset, reading):
    got_df = jobs.load_telemetry_documents(spark, dataset).selectExpr(
        "seq", "session_id", "driver_id", "to_json(car_setup) AS car_setup", "laps"
    )
    got = {}
    for r in got_df.collect():
        setup = _canon(json.loads(r.car_setup, parse_float=Decimal)) if r.car_setup is not None else None
        laps = tuple((x.lap_number, x.sector_1, x.sector_2, x.sector_3, x.tyre_compound) for x in r.laps)
        got[r.seq] = (r.session_id, r.driver_id, setup, laps)
    want = {seq: doc for seq, (doc, _) in reading.items() if doc is not None}
    assert got.keys() == want.keys(), (sorted(got.keys() - want.keys())[:10], sorted(want.keys() - got.keys())[:10])
    wrong = [(s, got[s], want[s]) for s in want if got[s] != want[s]]
    assert not wrong, wrong[:3]


def test_document_violations(spark, dataset, reading):
    got = {(r.seq, r.rule): r["count"] for r in jobs.document_violations(spark, dataset).collect()}
    want = {(seq, rule): n for seq, (_, rules) in reading.items() for rule, n in rules.items()}
    assert got == want, (sorted(set(got.items()) ^ set(want.items()))[:10])


def test_setup_fields(spark, dataset, reading):
    got = Counter()
    for r in jobs.setup_fields(spark, dataset).collect():
        got[(r.seq, r.field, _canon(json.loads(r.value, parse_float=Decimal)), r.value_type)] += 1
    want = Counter()
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    bodies = {r.seq: r.body for r in Catalog(spark, dataset)["telemetry_docs"].select("seq", "body").collect()}
    for seq, (doc, _) in reading.items():
        if doc is None:
            continue
        setup = json.loads(bodies[seq], parse_float=Decimal).get("car_setup")
        if not isinstance(setup, dict):
            continue
        for field, value in setup.items():
            want[(seq, field, _canon(value), kinds.get(type(value), "number"))] += 1
    assert got == want, (list((got - want).elements())[:5], list((want - got).elements())[:5])


def test_flatten_is_inverse_of_nesting(spark, dataset):
    docs = jobs.load_telemetry_documents(spark, dataset)
    flat = jobs.flatten_laps(spark, dataset)
    want = Counter()
    for r in docs.collect():
        for lap in r.laps:
            want[(r.seq, r.session_id, r.driver_id, *lap)] += 1
    cols = ["seq", "session_id", "driver_id", "lap_number", "sector_1", "sector_2", "sector_3", "tyre_compound"]
    got = Counter(tuple(r) for r in flat.select(*cols).collect())
    assert got == want
