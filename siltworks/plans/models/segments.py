"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import exprs, literal
from siltworks.functions.times import truncate_to_day
from siltworks.plans.reports.customers import order_totals
from siltworks.retail import ORDER
from siltworks.session import map_concurrently, checkpoint_to_storage
from siltworks.sources.extracts import Extracts

# Points are binned on a grid with this many cells per standard deviation before training.
CELLS_PER_UNIT = 20

# k-means converges to a local optimum, so train with several seeds and keep the best model.
SEEDS = (1, 2, 3, 4)


def with_segment(df: DataFrame, features: Sequence[str], segments: int) -> DataFrame:
    """Standardize ``features`` and add each row's k-means cluster as ``segment``.

    The model is trained on grid cell centroids weighted by row count. Every row contributes, but
    the cost of an iteration depends on the number of cells rather than the number of rows.
    """
    moments = df.selectExpr(
        *(f"struct(avg({c}), stddev_pop({c}))" for c in features)
    ).first()
    scaled = {
        f"_axis_{i}": (
            f"({expr} - {mean!r}D) / {stddev!r}D" if stddev and stddev > 1e-12 else "0D"
        )
        for i, (expr, (mean, stddev)) in enumerate(zip(features, moments))
    }
    points = df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in scaled.items()))
    cells = points.groupBy(
        *exprs(*(f"floor({c} * {CELLS_PER_UNIT}) AS {c}_cell" for c in scaled))
    )
    cells = checkpoint_to_storage(
        cells.agg(*exprs("count(*) AS weight", *(f"avg({c}) AS {c}" for c in scaled)))
    )
    if len(cells.take(2)) < 2:
        return df.selectExpr("*", "0 AS segment")

    assembler = VectorAssembler(inputCols=list(scaled), outputCol="features")
    train_df = assembler.transform(cells)

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(k=segments, seed=seed, maxIter=40, tol=0.01, weightCol="weight")
        return kmeans.setPredictionCol("segment").fit(train_df)

    models = map_concurrently(df.sparkSession, fit_kmeans, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(points)).select(
        *df.columns, "segment"
    )


def customer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster customers by log-transformed recency, order count and spend."""
    orders = (
        Extracts(spark, data_dir)
        .current(ORDER)
        .dropna(subset=["customer_id", "order_date"])
    )
    totals = checkpoint_to_storage(order_totals(orders))
    as_of_date = totals.selectExpr(f"max({truncate_to_day('last_order')})").first()[0]
    rfm = totals.selectExpr(
        "customer_id",
        f"datediff({literal(as_of_date)}, {truncate_to_day('last_order')}) AS recency_days",
        "order_count",
        "spend",
    )
    features = [
        "log1p(recency_days)",
        "log1p(order_count)",
        "log1p(greatest(spend, 0))",
    ]
    return with_segment(rfm, features, segments)
