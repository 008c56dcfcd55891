"""Build small DataFrames from driver-side data, such as one status row per source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def inline_frame(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the columns in ``schema``; missing values become null.

    Using Arrow produces a relation of known size that does not need a Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {name: [row.get(name) for row in rows] for name in schema.names}
    return spark.createDataFrame(pa.table(columns), schema)
