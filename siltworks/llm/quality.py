"""Quality filtering: two fixed rules, then robust outlier detection per language and source."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, min_by, sqrt, struct, to_json

from siltworks.llm.corpus import build_doc_key, text_or_empty
from siltworks.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from siltworks.llm.text_statistics import STATISTICS, text_statistics
from siltworks.llm.workspace import Workspace
from siltworks.operators.joins import lookup_join

# Too short to judge, or more than 30% repetition.
BASE_RULES = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


class Feature(NamedTuple):
    """A transformed statistic, and the spread that is harmless however uniform a group is."""

    sql: str
    floor: float


# Roots and logarithms even out the variances. The constants in the denominators keep a single
# address or repeated line from making a short text an outlier. Length itself is no feature.
FEATURES = (
    Feature("ln((word_chars + 100) / (n_words + 20))", 0.06),
    Feature("ln(n_distinct_words + 2) / ln(n_words + 2)", 0.04),
    Feature("sqrt(n_symbols / (word_chars + 200))", 0.025),
    Feature("sqrt(n_marks / (word_chars + 200))", 0.04),
    Feature("sqrt(n_capitals / (word_chars + 200))", 0.05),
    Feature("n_dup_lines / (n_lines + 4)", 0.06),
    Feature("n_repeat_words / (n_words + 20)", 0.06),
)

GROUP_COLUMNS = ("lang", "source")
FALSE_ALARM_RATE = 1e-6
MIN_GROUP_SIZE = 50
MAX_STEPS = 10


def assess_quality(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: Sequence[str] = GROUP_COLUMNS,
    false_alarm_rate: float = FALSE_ALARM_RATE,
    min_group_size: int = MIN_GROUP_SIZE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Judge every row by the Mahalanobis distance of its ``FEATURES`` from its group's MCD estimate.

    Returns ``doc_id``, ``doc_key``, the text's statistics, ``base_failed``, ``distance`` and
    ``kept``. A row is rejected if it fails the ``BASE_RULES``, or lies further out than all but
    ``false_alarm_rate`` of normally distributed rows would.

    Estimates come from all rows that pass the base rules, with equal vectors of a group counted
    once, so that a flood of copies cannot become the norm. A group below ``min_group_size`` is
    judged with ever fewer group columns: by its language, then by the whole table. If that is too
    small as well, ``distance`` is null and the base rules decide.

    Null is a group value like any other. Null and empty texts fail the base rules, and long ones
    are read in full. Null ids and repeated rows keep their rows; an empty table gives none.
    """
    key = build_doc_key(id_column, text_column).alias("doc_key")
    with Workspace(documents.sparkSession, "quality") as work:
        rows = work.keep(
            _compute_statistics(documents, text_column, group_columns, key)
        )
        judges = _fit_group_estimates(rows, work, min_group_size, max_steps)
    return _apply_quality_checks(rows, judges, false_alarm_rate).select(
        "doc_key.doc_id", "doc_key", *STATISTICS, "base_failed", "distance", "kept"
    )


def drop_low_quality(
    documents: DataFrame,
    *,
    text_column: str = "text",
    group_columns: Sequence[str] = GROUP_COLUMNS,
    false_alarm_rate: float = FALSE_ALARM_RATE,
    min_group_size: int = MIN_GROUP_SIZE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with all their columns; ids play no part.

    Texts are measured twice: for the estimates, and again as they pass the filter. So they are
    joined to one row per group rather than to a verdict per document, and need not be shuffled.
    """
    with Workspace(documents.sparkSession, "quality") as work:
        rows = work.stage(_compute_statistics(documents, text_column, group_columns))
        judges = _fit_group_estimates(rows, work, min_group_size, max_steps)
    whole_rows = _compute_statistics(
        documents, text_column, group_columns, struct("*").alias("document")
    )
    return (
        _apply_quality_checks(whole_rows, judges, false_alarm_rate)
        .filter("kept")
        .select("document.*")
    )


def _compute_statistics(
    documents: DataFrame,
    text_column: str,
    group_columns: Sequence[str],
    *carried: Column,
) -> DataFrame:
    # Behind a generator, a text is measured once however many filters use its statistics.
    statistics = inline(array(text_statistics(text_or_empty(text_column))))
    return documents.select(
        *carried, _build_group_hierarchy(group_columns).alias("groups"), statistics
    )


def _add_feature_vectors(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"{BASE_RULES} AS base_failed",
        f"array({', '.join(feature.sql for feature in FEATURES)}) AS point",
    )


def _fit_group_estimates(
    rows: DataFrame, work: Workspace, min_group_size: int, max_steps: int
) -> DataFrame:
    """For each value of ``groups``, the estimate by which its rows are judged."""
    passed = _add_feature_vectors(rows).filter("NOT base_failed")
    points = work.stage(
        passed.selectExpr("explode(groups) AS group", "point").distinct()
    )
    floors = [feature.floor for feature in FEATURES]
    estimates = fit_mcd(points, floors, work, min_group_size, max_steps)
    return work.keep(
        _select_most_specific_estimates(rows.select("groups").distinct(), estimates)
    )


def _apply_quality_checks(
    rows: DataFrame, judges: DataFrame, false_alarm_rate: float
) -> DataFrame:
    limit = chi_square_quantile(1 - false_alarm_rate, len(FEATURES)) ** 0.5
    distance = sqrt(squared_mahalanobis_distance(len(FEATURES)))
    judged = lookup_join(_add_feature_vectors(rows), judges, "groups").withColumn(
        "distance", distance
    )
    return judged.selectExpr(
        "*", f"NOT base_failed AND coalesce(distance, 0) <= {limit}D AS kept"
    )


def _build_group_hierarchy(columns: Sequence[str]) -> Column:
    """The names of a row's groups, from its own to the whole table."""
    values = [col(column).cast("string") for column in columns]
    named = [to_json(array(*values[:depth])) for depth in range(len(values), 0, -1)]
    return array(*named, lit("[]"))


def _select_most_specific_estimates(
    groups: DataFrame, estimates: DataFrame
) -> DataFrame:
    choices = groups.selectExpr("groups", "posexplode(groups) AS (width, group)")
    narrowest = min_by(struct("center", "whitening"), "width").alias("estimate")
    chosen = (
        lookup_join(choices, estimates, "group", "inner")
        .groupBy("groups")
        .agg(narrowest)
    )
    return chosen.select("groups", "estimate.*")
