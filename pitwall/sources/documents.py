"""Raw telemetry documents: parse, validate and type them.

A raw document is a JSON text ``{session_id, driver_id, car_setup, laps: [...]}``.
Bodies are parsed once into a VARIANT with ``try_parse_json``; every check and
conversion is a built-in expression on that value, so the whole load is one
projection with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.schemas import LAP_FIELDS

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
SECTORS = ("sector_1", "sector_2", "sector_3")


def _kind(v: Column) -> Column:
    """The JSON type of a variant value (``OBJECT<...>``, ``STRING``, ``VOID``...)."""
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _present(v: Column) -> Column:
    """Present and not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def integral(v: Column, sql_type: str) -> Column:
    """``v`` as an integer of ``sql_type`` when it is integral, else NULL.

    Numbers must have no fractional part; strings must hold an integer. Booleans,
    objects and arrays are never integral, and values out of range give NULL.
    """
    kind = _kind(v)
    as_int = F.try_variant_get(v, "$", sql_type)
    as_double = F.try_variant_get(v, "$", "double")
    return (
        F.when(kind.isin(*_INTEGER_KINDS) | (kind == "STRING"), as_int)
        .when(_is_number(kind) & (as_double == as_int.cast("double")), as_int)
    )


def decimal_value(v: Column, sql_type: str = "decimal(6,3)") -> Column:
    """``v`` as a decimal (rounding half up) when it is a number or a numeric string
    that fits, else NULL."""
    kind = _kind(v)
    return F.when(_is_number(kind) | (kind == "STRING"), F.try_variant_get(v, "$", sql_type))


def _once(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """``df`` with ``fields`` computed exactly once per row.

    The fields are produced by a generator (``inline`` of a one-element array), which
    filters above cannot be pushed below; without it Catalyst would push a filter on
    a derived column through the projection and re-evaluate the JSON parse or the
    per-lap checks inside the filter and again in every projection that uses them.
    """
    row = F.struct(*[c.alias(k) for k, c in fields.items()])
    return df.select(*keep, F.inline(F.array(row)))


def _lap_fields(lap: Column) -> Column:
    """Per lap element: whether it is an object, and its raw field values."""
    return F.struct(
        F.coalesce(_kind(lap).startswith("OBJECT"), F.lit(False)).alias("is_object"),
        *[_field(lap, f).alias(f) for f in LAP_FIELDS],
    )


def _lap_kinds(lap: Column) -> Column:
    """Per lap element: the JSON type and raw conversions of each field, once each."""
    cols = [lap["is_object"].alias("is_object")]
    for f in LAP_FIELDS:
        cols += [_present(lap[f]).alias(f"{f}_present"), _kind(lap[f]).alias(f"{f}_kind")]
    n = lap["lap_number"]
    cols += [F.try_variant_get(n, "$", "int").alias("n_int"), F.try_variant_get(n, "$", "double").alias("n_double")]
    cols.append(F.try_variant_get(lap["tyre_compound"], "$", "string").alias("tyre_text"))
    for sec in SECTORS:
        cols.append(F.try_variant_get(lap[sec], "$", "decimal(6,3)").alias(f"{sec}_decimal"))
    return F.struct(*cols)


def _number_kind(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def _lap_checks(lap: Column) -> Column:
    """Per lap element: typed fields and whether each one converted."""
    nk = lap["lap_number_kind"]
    lap_number = (
        F.when(nk.isin(*_INTEGER_KINDS) | (nk == "STRING"), lap["n_int"])
        .when(_number_kind(nk) & (lap["n_double"] == lap["n_int"].cast("double")), lap["n_int"])
    )
    tyre_is_text = lap["tyre_compound_kind"] == "STRING"
    checks = {
        "is_object": lap["is_object"],
        "lap_number": lap_number,
        "lap_number_ok": ~lap["lap_number_present"] | lap_number.isNotNull(),
        "tyre_compound": F.when(tyre_is_text, lap["tyre_text"]),
        "tyre_ok": ~lap["tyre_compound_present"] | tyre_is_text,
    }
    for sec in SECTORS:
        kind = lap[f"{sec}_kind"]
        value = F.when(_number_kind(kind) | (kind == "STRING"), lap[f"{sec}_decimal"])
        checks[sec] = value
        checks[f"{sec}_ok"] = ~lap[f"{sec}_present"] | value.isNotNull()
    return F.struct(*[c.alias(k) for k, c in checks.items()])


def _spread(docs: DataFrame) -> DataFrame:
    """Spread documents over the cluster's cores when the input arrives in fewer
    splits than that (a single large file), since parsing is CPU work with no
    shuffle before it. Inputs of many files are left as they are."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() < cores:
        return docs.repartition(cores)
    return docs


def _checked(docs: DataFrame, keep: tuple[str, ...] = ("received_at",), keys: DataFrame | None = None) -> DataFrame:
    """Parsed documents with typed ids, laps and per-field check results, besides the raw
    columns in ``keep``; with ``keys``, only those of the given sessions and drivers.

    Three stages, each evaluated once per document: the parse with the top-level
    fields, the typed ids, and the per-lap checks, which run as a chain of array
    transforms so that each raw lap field is looked up and typed only once.
    """
    raw = ["seq", *keep]
    parsed = _spread(docs.select("seq", "received_at", "body")).select(*raw, F.try_parse_json(F.col("body")).alias("_v"))
    v = F.col("_v")
    top = _once(parsed, raw, {
        "_is_object": F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False)),
        "_sid": _field(v, "session_id"),
        "_did": _field(v, "driver_id"),
        "_laps_raw": _field(v, "laps"),
        "car_setup": _field(v, "car_setup"),
    })
    if keys is not None:
        # The other documents go before their laps are looked at.
        wanted = keys.select(F.col("session_id").alias("_ks"), F.col("driver_id").alias("_kd"))
        same = (integral(F.col("_sid"), "bigint") == F.col("_ks")) & (integral(F.col("_did"), "bigint") == F.col("_kd"))
        top = top.join(wanted, same, "left_semi")
    laps_raw = F.col("_laps_raw")
    lap_array = F.try_variant_get(laps_raw, "$", "array<variant>")
    with_laps = _once(top, [*raw, "_is_object", "_sid", "_did", "car_setup"], {
        "_laps_not_array": _present(laps_raw) & lap_array.isNull(),
        "_laps": F.transform(
            F.transform(F.transform(F.coalesce(lap_array, F.array().cast("array<variant>")), _lap_fields), _lap_kinds),
            _lap_checks,
        ),
    })
    sid, did = F.col("_sid"), F.col("_did")
    return with_laps.select(
        *raw, "_is_object",
        _present(sid).alias("_sid_present"), integral(sid, "bigint").alias("session_id"),
        _present(did).alias("_did_present"), integral(did, "bigint").alias("driver_id"),
        "_laps_not_array",
        F.when(_present(F.col("car_setup")), F.col("car_setup")).alias("car_setup"),
        "_laps",
    )


def _lap_ok(lap: Column) -> Column:
    ok = lap["is_object"] & lap["lap_number_ok"] & lap["tyre_ok"]
    for s in SECTORS:
        ok = ok & lap[f"{s}_ok"]
    return ok


def _typed_laps(laps: Column) -> Column:
    return F.transform(laps, lambda lap: F.struct(*[lap[f].alias(f) for f in LAP_FIELDS]))


def _first_fault() -> Column:
    """The first rule that a checked document breaks; NULL if it is accepted."""
    return (
        F.when(~F.col("_is_object"), F.lit("not_json"))
        .when(~F.col("_sid_present"), F.lit("missing_session_id"))
        .when(F.col("session_id").isNull(), F.lit("bad_session_id"))
        .when(~F.col("_did_present"), F.lit("missing_driver_id"))
        .when(F.col("driver_id").isNull(), F.lit("bad_driver_id"))
        .when(F.col("_laps_not_array"), F.lit("laps_not_array"))
        .when(~F.forall("_laps", _lap_ok), F.lit("bad_lap"))
    )


def load_documents(docs: DataFrame, keep_received: bool = False, keys: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split raw documents into (accepted, rejected).

    Accepted: the body is a JSON object whose ``session_id`` and ``driver_id`` are
    integral (numbers or integer strings); ``laps`` is absent, null or an array of
    objects whose fields convert (lap number to INT, sectors to DECIMAL(6,3) rounding
    half up and below 1000, tyre as text). ``car_setup`` stays any JSON value.
    Accepted rows are ``seq, session_id, driver_id, car_setup, laps``; rejected rows
    are ``seq, reason`` with the first rule broken. With ``keys`` (``session_id``,
    ``driver_id``), only documents with these keys are checked and returned.
    """
    c = _checked(docs, keys=keys).withColumn("_reason", _first_fault())
    received = ["received_at"] if keep_received else []
    accepted = c.where(F.col("_reason").isNull()).select(
        "seq", "session_id", "driver_id", "car_setup", _typed_laps(F.col("_laps")).alias("laps"), *received
    )
    rejected = c.where(F.col("_reason").isNotNull()).select("seq", F.col("_reason").alias("reason"))
    return accepted, rejected


def accepted_with_received(docs: DataFrame) -> DataFrame:
    """Accepted documents together with ``received_at``, for appending laps."""
    accepted, _ = load_documents(docs, keep_received=True)
    return accepted


def with_session(docs: DataFrame) -> DataFrame:
    """Every raw document, unchanged, with ``session_id``: NULL if the document is not accepted."""
    session = F.when(_first_fault().isNull(), F.col("session_id"))
    return _checked(docs, ("received_at", "body")).select("seq", "received_at", "body", session.alias("session_id"))


def document_violations(docs: DataFrame) -> DataFrame:
    """Every rule each raw document breaks, counted: ``seq, rule, count``.

    ``not_json`` stops further checks. Lap rules are counted per lap element:
    ``bad_lap_number``, ``bad_sector`` (per sector) and ``bad_tyre``; a lap element
    that is not an object counts as ``laps_not_array``.
    """
    c = _checked(docs)
    doc_rules = F.array(
        F.when(~F.col("_is_object"), F.lit("not_json")),
        F.when(F.col("_is_object") & ~F.col("_sid_present"), F.lit("missing_session_id")),
        F.when(F.col("_is_object") & F.col("_sid_present") & F.col("session_id").isNull(), F.lit("bad_session_id")),
        F.when(F.col("_is_object") & ~F.col("_did_present"), F.lit("missing_driver_id")),
        F.when(F.col("_is_object") & F.col("_did_present") & F.col("driver_id").isNull(), F.lit("bad_driver_id")),
        F.when(F.col("_is_object") & F.col("_laps_not_array"), F.lit("laps_not_array")),
    )

    def lap_rules(lap: Column) -> Column:
        return F.array(
            F.when(~lap["is_object"], F.lit("laps_not_array")),
            F.when(lap["is_object"] & ~lap["lap_number_ok"], F.lit("bad_lap_number")),
            *[F.when(lap["is_object"] & ~lap[f"{s}_ok"], F.lit("bad_sector")) for s in SECTORS],
            F.when(lap["is_object"] & ~lap["tyre_ok"], F.lit("bad_tyre")),
        )

    per_lap = F.flatten(F.transform(F.when(F.col("_is_object"), F.col("_laps")), lap_rules))
    rules = F.filter(F.concat(doc_rules, F.coalesce(per_lap, F.array().cast("array<string>"))), lambda r: r.isNotNull())
    return (
        c.select("seq", F.explode(rules).alias("rule"))
        .groupBy("seq", "rule")
        .agg(F.count(F.lit(1)).alias("count"))
    )
