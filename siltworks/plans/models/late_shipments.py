"""Predict at order time whether an order will ship after its due date."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import exprs, literal
from siltworks.functions.text import normalize_label
from siltworks.functions.times import truncate_to_day, seconds_between
from siltworks.plans.reports.orders import CHANNEL
from siltworks.retail import LINE, ORDER
from siltworks.session import checkpoint_to_storage
from siltworks.sources.extracts import Extracts

# Use only data available at order time. String features are categorical; no feature is ever null.
FEATURES = {
    "method": normalize_label("ship_method"),
    "channel": CHANNEL,
    "weekday": f"CAST(weekday({truncate_to_day('order_date')}) AS string)",
    "hour": "hour(order_date) / 24",
    "days_allowed": f"ln(1 + greatest({seconds_between('order_date', 'due_date')} / 86400, 0))",
    "lines": "ln(1 + coalesce(line_count, 0))",
    "amount": "ln(1 + greatest(CAST(total_due AS double), 0))",
}


def shipped_orders(orders: DataFrame, line_batches: DataFrame) -> DataFrame:
    """Return the ``is_late`` label and model features for orders with a known outcome."""
    line_counts = line_batches.groupBy("sales_order_id").agg(
        *exprs("count(DISTINCT sales_order_detail_id) AS line_count")
    )
    shipped = orders.dropna(subset=["order_date", "due_date", "ship_date"])
    return shipped.join(line_counts, "sales_order_id", "left").selectExpr(
        "sales_order_id",
        "order_date",
        "ship_date > due_date AS is_late",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def with_late_probability(train_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``late_probability`` to ``orders`` using a logistic regression fitted on ``train_df``.

    Feature hashing handles categories unseen in training. If the training data does not contain
    both classes, every order gets the Laplace-smoothed late rate.
    """
    total_count, late_count = train_df.selectExpr(
        "count(*)", "count_if(is_late)"
    ).first()
    if late_count in (0, total_count):
        return orders.selectExpr(
            "*", f"{(late_count + 1) / (total_count + 2)!r}D AS late_probability"
        )

    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=2048
    )
    examples = hasher.transform(train_df).selectExpr(
        "features", "CAST(is_late AS double) AS label"
    )
    model = LogisticRegression(regParam=0.003, maxIter=25, tol=1e-4).fit(examples)
    scored = model.transform(hasher.transform(orders))
    return scored.select(
        *orders.columns,
        vector_to_array(scored.probability)[1].alias("late_probability"),
    )


def late_shipment_model(
    spark: SparkSession, data_dir: str, *, learn_before: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Train on orders before ``learn_before`` and predict late-shipment probability for the rest."""
    extracts = Extracts(spark, data_dir)
    orders = checkpoint_to_storage(
        shipped_orders(extracts.current(ORDER), extracts.batches(LINE))
    )
    train_filter = f"order_date < {literal(learn_before)}"
    scored = with_late_probability(
        orders.filter(train_filter), orders.filter(f"NOT {train_filter}")
    )
    return scored.select("sales_order_id", "is_late", "late_probability")
