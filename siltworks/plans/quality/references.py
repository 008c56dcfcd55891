"""Referential integrity checks that count null and orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from siltworks import retail
from siltworks.functions.sql import exprs, literal, total
from siltworks.operators.joins import union_by_name
from siltworks.sources.extracts import Extracts
from siltworks.sources.inline import inline_frame

# For each child source, maps its foreign key columns to the parent source and column.
FOREIGN_KEYS = {
    retail.LINE: {
        "sales_order_id": (retail.ORDER, "sales_order_id"),
        "product_id": (retail.PRODUCT, "product_id"),
    },
    retail.ORDER: {
        "customer_id": (retail.CUSTOMER, "customer_id"),
        "ship_to_address_id": (retail.ADDRESS, "address_id"),
        "bill_to_address_id": (retail.ADDRESS, "address_id"),
    },
    retail.CUSTOMER_ADDRESS: {
        "customer_id": (retail.CUSTOMER, "customer_id"),
        "address_id": (retail.ADDRESS, "address_id"),
    },
    retail.PRODUCT: {
        "product_category_id": (retail.CATEGORY, "product_category_id"),
        "product_model_id": (retail.MODEL, "product_model_id"),
    },
    retail.BRIDGE: {
        "product_model_id": (retail.MODEL, "product_model_id"),
        "product_description_id": (retail.DESCRIPTION, "product_description_id"),
    },
}


def _ids(
    df: DataFrame, references: Iterable[tuple[str, str]], refers: bool
) -> DataFrame:
    structs = [
        f"struct({literal(name)} AS reference_name, {c} AS id)"
        for name, c in references
    ]
    return df.selectExpr(
        f"inline(array({', '.join(structs)}))", f"{literal(refers)} AS refers"
    )


def referential_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count current rows whose value is null or missing from the parent.

    Child and parent ids are unioned and aggregated once instead of joined per foreign key, so
    skewed ids are counted map-side. A parent id is part of the parent's primary key, so its
    presence in any batch proves that it exists.
    """
    extracts = Extracts(spark, data_dir)
    placeholders = []
    dfs = []
    for source, foreign_keys in FOREIGN_KEYS.items():
        references = [(f"{source.name}.{column}", column) for column in foreign_keys]
        dfs.append(_ids(extracts.current(source), references, refers=True))
        for name, column in references:
            parent, parent_key = foreign_keys[column]
            dfs.append(
                _ids(extracts.batches(parent), [(name, parent_key)], refers=False)
            )
            placeholders.append({"reference_name": name, "refers": False})
    # Placeholders affect no counts; they keep a foreign key in the result when its source is empty.
    dfs.append(
        inline_frame(
            spark, placeholders, "reference_name string, id bigint, refers boolean"
        )
    )

    id_counts = (
        union_by_name(dfs)
        .groupBy("reference_name", "id")
        .agg(
            *exprs(
                "count_if(refers) AS uses",
                "id IS NOT NULL AND bool_and(refers) AS orphan",
            )
        )
    )
    return id_counts.groupBy("reference_name").agg(
        *exprs(
            "sum(uses) AS child_rows",
            f"{total('IF(id IS NULL, uses, 0)')} AS null_rows",
            f"{total('IF(orphan, uses, 0)')} AS orphan_rows",
            "count_if(orphan) AS orphan_ids",
        )
    )
