"""Detect and redact PII by scoring candidate spans with gradient-boosted trees.

Candidate spans come from ``pii_candidates``. Those in a standard format are accepted without
scoring. The rest are scored on format and context features, and kept if their calibrated
probability meets the threshold for their kind. The trees are compiled to SQL, so the whole operator
is a single projection of built-in functions, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltworks.functions.sql import quoted
from siltworks.llm import boosting
from siltworks.llm.pii_candidates import FEATURES, KINDS, candidates_sql
from siltworks.llm.pii_examples import generate_synthetic_examples
from siltworks.llm.sql_arrays import let, prefix_scan

_KIND_ORDER = f"array_position(array{KINDS!r}, span.kind)"


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees, calibration coefficients and per-kind thresholds."""

    forest: list[boosting.SplitNode | float]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability_sql(self, features: str) -> str:
        """Return SQL for the calibrated probability that a span is PII, given its feature array."""
        margin = boosting.margin_sql(
            self.forest, [f"x[{i}]" for i in range(len(FEATURES))]
        )
        return let(
            "x",
            features,
            f"1 / (1 + exp(-({self.slope}D * {margin} + {self.intercept}D)))",
        )


def fit_span_model(
    examples: DataFrame,
    *,
    max_spans: int = 50_000,
    num_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
    miss_cost: float = 2.0,
) -> SpanModel:
    """Train a model on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``stop``).

    A candidate is labelled positive if it exactly matches a ground-truth span. At most
    ``max_spans`` candidates, sampled by hash, are collected to the driver. Three quarters of the
    texts train the trees; the rest are held out for calibration and threshold selection, where a
    false negative costs ``miss_cost`` times as much as a false positive.
    """
    candidates_df = examples.selectExpr(
        "xxhash64(text) AS lot", "spans AS truth", f"inline({candidates_sql('text')})"
    )
    labelled_df = candidates_df.filter("NOT certain").selectExpr(
        "lot",
        "kind",
        "features",
        """coalesce(exists(truth, true_span -> (true_span.kind, true_span.start, true_span.stop)
            = (kind, start, stop)), false) AS label""",
    )
    rows = labelled_df.orderBy(*labelled_df.columns).limit(max_spans).collect()
    if len({row.lot % 4 == 0 for row in rows}) < 2:
        raise ValueError(
            "the examples hold too few candidate spans to train and to calibrate"
        )
    text_hashes, kinds, features, labels = map(np.array, zip(*rows))
    held_out = text_hashes % 4 == 0

    forest = boosting.fit_trees(
        features[~held_out], labels[~held_out], num_trees, max_depth, learning_rate
    )
    kinds, labels = kinds[held_out], labels[held_out]
    margins = boosting.predict_margins(forest, features[held_out])
    slope, intercept = boosting.fit_calibration(margins, labels)
    probabilities = boosting.sigmoid(slope * margins + intercept)
    thresholds = {
        kind: boosting.find_best_threshold(
            probabilities[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in KINDS
    }
    return SpanModel(forest, slope, intercept, thresholds)


def fit_default_span_model(spark: SparkSession, num_examples: int = 8000) -> SpanModel:
    """Train a model on ``num_examples`` synthetic sentences."""
    return fit_span_model(generate_synthetic_examples(spark, num_examples))


def find_personal_data(
    documents: DataFrame,
    model: SpanModel | None = None,
    *,
    text_column: str = "text",
    spans_column: str = "spans",
) -> DataFrame:
    """Add a column of the PII spans in each text, sorted by start and then in ``KINDS`` order.

    Each span has ``kind``, ``start``, exclusive ``stop`` (zero-based code point offsets),
    ``certain`` and ``probability``. Spans marked ``certain`` are always reported; any other span is
    dropped if a reported span contains it. An existing ``spans_column`` is overwritten.

    Rows are processed independently, so ids and duplicate rows have no effect. Null or empty texts
    have no spans, long texts are not truncated, and empty input returns no rows.
    """
    model = model or fit_default_span_model(documents.sparkSession)
    return documents.withColumn(
        spans_column, expr(_spans_sql(quoted(text_column), model))
    )


def redact_personal_data(
    documents: DataFrame, model: SpanModel | None = None, *, text_column: str = "text"
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into the first span's placeholder. Texts without spans, including
    nulls, and all other columns are unchanged.
    """
    model = model or fit_default_span_model(documents.sparkSession)

    # Slice fixed-width UTF-32 bytes to avoid scanning the text up to each offset.
    def slice_sql(start: str, stop: str) -> str:
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({stop} - {start}))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    segments = f"""transform(found, (span, i) -> IF(span.start < covered[i], '',
        concat({slice_sql("covered[i]", "span.start")}, '[', upper(span.kind), ']')))"""
    redacted = f"concat(array_join({segments}, ''), substr(original, element_at(covered, -1) + 1))"
    redacted = let(
        "wide",
        "encode(original, 'UTF-32')",
        let("covered", _running_max_stop_sql("found"), redacted),
    )
    result = let(
        "found",
        _spans_sql("original", model),
        f"IF(size(found) = 0, original, {redacted})",
    )
    return documents.withColumn(
        text_column, expr(let("original", quoted(text_column), result))
    )


def _running_max_stop_sql(spans: str) -> str:
    """Return SQL for the maximum ``stop`` before each span, followed by the overall maximum."""
    return prefix_scan(f"concat(array(0), {spans}.stop)", "greatest({a}, {b})")


def _sort_spans_sql(spans: str, *sort_keys: str) -> str:
    keyed_spans = f"transform({spans}, span -> named_struct('rank', array({', '.join(sort_keys)}), 'span', span))"
    return f"sort_array({keyed_spans}).span"


def _spans_sql(text: str, model: SpanModel) -> str:
    scored_spans = f"""transform({candidates_sql(text)}, span -> named_struct(
        'kind', span.kind, 'start', span.start, 'stop', span.stop, 'certain', span.certain,
        'probability', IF(span.certain, 1D, {model.probability_sql("span.features")})))"""
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {threshold}D"
        for kind, threshold in model.thresholds.items()
    )
    accepted_spans = f"filter({scored_spans}, span -> span.probability >= CASE span.kind {threshold_cases} END)"
    outermost_spans = let(
        "chosen",
        _sort_spans_sql(
            accepted_spans,
            "span.start",
            "-span.stop",
            "-int(span.certain)",
            "-span.probability",
        ),
        let(
            "covered",
            _running_max_stop_sql("chosen"),
            "filter(chosen, (span, i) -> span.certain OR span.stop > covered[i])",
        ),
    )
    return _sort_spans_sql(outermost_spans, "span.start", _KIND_ORDER, "span.stop")
