"""Rule checks on stored values: required columns and declared types."""

from __future__ import annotations

from pitwall.operators.integrity import invalid_values
from pitwall.schemas import REQUIRED, SCHEMAS


def test_required_and_type_rules(spark):
    # Made-up stored rows: ids and flags as text, as a loose export might hold them.
    raw = spark.createDataFrame(
        [("1", "a@x", "true"), ("2", None, "maybe"), ("x", "c@x", None), (None, "d@x", "false")],
        "id string, email string, is_active string",
    )
    got = {tuple(r) for r in invalid_values(raw, "users", SCHEMAS["users"], REQUIRED["users"]).collect()}
    assert got == {
        ("users", "2", "email", "missing_required"),
        ("users", "2", "is_active", "bad_type"),
        ("users", "x", "id", "bad_type"),
        ("users", None, "id", "missing_required"),
    }


def test_clean_table_has_no_findings(spark):
    raw = spark.createDataFrame([(1, 2026, True)], "id bigint, year int, is_active boolean")
    assert invalid_values(raw, "seasons", SCHEMAS["seasons"], REQUIRED["seasons"]).count() == 0
