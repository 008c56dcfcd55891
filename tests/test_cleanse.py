"""Tests for column prefixing and null filling."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from siltworks import Source
from siltworks.operators.cleanse import fill_nulls, prefix_columns


@pytest.mark.parametrize(
    "name, prefix", [("SalesOrderHeader", "soh_"), ("plain", "_"), ("ÄrgerList2", "l_")]
)
def test_prefix_is_derived_from_ascii_uppercase_letters(name, prefix):
    assert Source("S", name, ()).prefix == prefix


def test_prefix_columns_avoids_name_collisions(frame):
    assert prefix_columns(frame("a int, x_a int"), "x_").columns == ["x_a", "x_x_a"]


def test_fill_nulls_applies_defaults_to_supported_types_only(frame):
    defaults = {
        "string": "NA",
        "smallint": -1,
        "int": -1,
        "bigint": -1,
        "decimal(8,2)": Decimal("-1.00"),
        "date": date(1900, 1, 1),
        "timestamp_ntz": datetime(1900, 1, 1),
        **dict.fromkeys(
            ["tinyint", "double", "boolean", "binary", "decimal(2,2)", "array<int>"]
        ),
    }
    nulls_df = frame("id int", (1,)).selectExpr(
        *(f"CAST(NULL AS {t}) AS `{t}`" for t in defaults)
    )
    filled_df = fill_nulls(nulls_df)
    assert filled_df.first().asDict() == defaults
    assert filled_df.dtypes == nulls_df.dtypes
