"""Declared schemas of the event-operations tables.

Every table is read with these schemas, never by inference. Money is
DECIMAL(18,2), sector times DECIMAL(6,3) seconds and timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampType()
MONEY = T.DecimalType(18, 2)
SECTOR = T.DecimalType(6, 3)
LAP_TIME = T.DecimalType(8, 3)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_CREATED = (("created_at", TS),)
_UPDATED = (
    ("updated_at", TS),
    ("updated_by", LONG),
    ("deleted_at", TS),
    ("deleted_by", LONG),
)

SCHEMAS: dict[str, T.StructType] = {
    "tracks": _struct(
        ("id", LONG), ("name", STR), ("country", STR), ("city", STR),
        ("length_km", T.DecimalType(9, 3)), *_CREATED, *_UPDATED,
    ),
    "seasons": _struct(("id", LONG), ("year", INT), ("is_active", BOOL), *_CREATED, *_UPDATED),
    "price_tiers": _struct(
        ("id", LONG), ("track_id", LONG), ("name", STR), ("base_price", MONEY), *_UPDATED,
    ),
    "grand_prix": _struct(
        ("id", LONG), ("season_id", LONG), ("track_id", LONG), ("name", STR),
        ("round_number", INT), *_CREATED, *_UPDATED,
    ),
    "race_sessions": _struct(
        ("id", LONG), ("grand_prix_id", LONG), ("session_type", STR),
        ("session_datetime", TS), ("status", STR), *_CREATED, *_UPDATED,
    ),
    "users": _struct(
        ("id", LONG), ("email", STR), ("full_name", STR), ("is_active", BOOL),
        *_CREATED, *_UPDATED,
    ),
    "tickets": _struct(
        ("id", LONG), ("session_id", LONG), ("section", STR), ("seat_row", STR),
        ("seat", STR), ("price_tier_id", LONG), ("is_sold", BOOL), *_UPDATED,
    ),
    "ticket_orders": _struct(
        ("id", LONG), ("user_id", LONG), ("status", STR), ("total", MONEY), *_UPDATED,
    ),
    "order_items": _struct(("id", LONG), ("order_id", LONG), ("ticket_id", LONG), ("price", MONEY)),
    "app_requests": _struct(
        ("seq", LONG), ("unit_id", LONG), ("actor_id", LONG), ("requested_at", TS),
        ("kind", STR), ("session_id", LONG), ("driver_id", LONG), ("constructor_id", LONG),
        ("position", INT), ("ticket_id", LONG), ("user_id", LONG), ("order_id", LONG),
        ("board", STR), ("member", STR), ("score", T.DoubleType()),
    ),
    "lap_times": _struct(
        ("id", LONG), ("session_id", LONG), ("driver_id", LONG), ("lap_number", INT),
        ("sector_1", SECTOR), ("sector_2", SECTOR), ("sector_3", SECTOR),
        ("tyre_compound", STR), ("recorded_at", TS),
    ),
    "telemetry_docs": _struct(("seq", LONG), ("received_at", TS), ("body", STR)),
}

# Values that an absent optional column takes on load. An explicit NULL stays NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    "seasons": {"is_active": False},
    "race_sessions": {"status": "Scheduled"},
    "users": {"is_active": True},
    "tickets": {"is_sold": False},
    "ticket_orders": {"status": "PENDING", "total": 0},
}

# Columns that must never be NULL, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "tracks": ("id",),
    "seasons": ("id", "year"),
    "price_tiers": ("id",),
    "grand_prix": ("id",),
    "race_sessions": ("id",),
    "users": ("id", "email"),
    "tickets": ("id",),
    "ticket_orders": ("id",),
    "order_items": ("id",),
    "app_requests": ("seq", "kind", "requested_at"),
    "lap_times": ("id", "session_id", "driver_id", "lap_number", "recorded_at"),
    "telemetry_docs": ("seq", "received_at", "body"),
}

LAP_FIELDS = ("lap_number", "sector_1", "sector_2", "sector_3", "tyre_compound")

LAP_STRUCT = _struct(
    ("lap_number", INT), ("sector_1", SECTOR), ("sector_2", SECTOR), ("sector_3", SECTOR),
    ("tyre_compound", STR),
)
LAPS = T.ArrayType(LAP_STRUCT, True)

# A stored telemetry document: one per load, several may share a key.
DOCUMENT = T.StructType([
    T.StructField("seq", LONG, True),
    T.StructField("session_id", LONG, True),
    T.StructField("driver_id", LONG, True),
    T.StructField("car_setup", T.VariantType(), True),
    T.StructField("laps", LAPS, True),
])

LAP_COLUMNS = tuple(f.name for f in SCHEMAS["lap_times"].fields)

AUDIT = _struct(
    ("id", LONG), ("table_name", STR), ("row_id", STR), ("action", STR),
    ("changed_at", TS), ("changed_by", LONG),
)

SESSION_RESULTS = _struct(
    ("id", LONG), ("session_id", LONG), ("driver_id", LONG), ("constructor_id", LONG),
    ("position", INT), ("points", INT),
)

STANDINGS_DRIVERS = _struct(("season_id", LONG), ("driver_id", LONG), ("points", INT), ("wins", INT))
