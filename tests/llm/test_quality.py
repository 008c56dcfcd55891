"""Test text statistics against a reference implementation, and robust estimates against known values."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from siltworks.llm.jobs import quality_verdicts
from siltworks.llm.quality import assess_quality, drop_low_quality
from siltworks.llm.robust_covariance import chi_square_quantile, fit_mcd
from siltworks.llm.workspace import Workspace
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, sample_rows


def reference_statistics(text) -> tuple:
    content = (text or "").encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.split()]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(map(content.count, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_statistics_match_reference(spark, corpus_dir, sample_dir):
    edge_cases = ["a " * 7, "a " * 8, "a " * 9, "a\na\n \n \na \nA", "a b c d"] * 3
    rows = sample_rows(sample_dir) + EDGE_CASE_ROWS + list(enumerate(edge_cases, 3000))
    verdicts = quality_verdicts(spark, corpus_dir(rows)).collect()
    assert_same_rows(
        [row[:7] for row in verdicts], [(i, *reference_statistics(t)) for i, t in rows]
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_mcd_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.5], [1.5, 1.0]])
    inliers = rng.multivariate_normal([10, -3], covariance, 4000)
    points = np.vstack([inliers, rng.normal([8, 9], 0.3, (2000, 2))])
    df = spark.createDataFrame(
        pa.table({"group": ["g"] * 5997 + ["few"] * 3, "point": [*points]})
    )
    with Workspace(spark, "test") as ws:
        (estimate,) = fit_mcd(df, [0.05, 0.05], ws, min_size=10, max_steps=10).collect()
    whitening = np.reshape(estimate.whitening, (2, 2))
    assert estimate.center == pytest.approx([10, -3], abs=0.15)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.12)


def test_chi_square_quantile():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, rel=0.005)


def test_outliers_are_detected_per_source_despite_mass_duplicates(documents):
    def make_table_text(seed: int) -> str:
        return generate_text(seed, 200).replace(" ", " | ")

    rows = [(i, generate_text(i, 25 + 9 * i), "en", "news") for i in range(70)]
    rows += [(100 + i, make_table_text(i), "en", "tables") for i in range(60)]
    rows += [(200 + i, generate_text(200 + i, 150), "en", None) for i in range(40)]
    rows += [
        (300, generate_text(300, 20_000), "en", "news"),
        (301, generate_text(301, 100), None, None),
    ]
    expected = [row[:1] for row in rows]
    rows += [(1000 + i, make_table_text(99), "en", "news") for i in range(200)]
    rows += [
        (400, generate_text(400, 200).upper(), "en", "news"),
        (401, None, "en", "news"),
    ]

    input_df = documents(rows)
    filtered_df = drop_low_quality(input_df)
    assert filtered_df.columns == input_df.columns
    assert_same_rows(filtered_df.select("doc_id"), expected)


def test_verdicts_agree_with_labels(spark, data_root):
    labels = spark.read.parquet(str(data_root / "sf0.01/labels.parquet"))
    verdicts = (
        quality_verdicts(spark, str(data_root / "sf0.01"))
        .join(labels, "doc_id")
        .collect()
    )
    assert (
        np.mean([row.kept for row in verdicts if row.quality and not row.base_failed])
        > 0.98
    )
    assert np.mean([row.kept for row in verdicts if not row.quality]) < 0.2


def test_small_corpus_falls_back_to_base_rules(documents):
    verdicts = assess_quality(
        documents([(1, generate_text(1, 50).upper()), (2, "short")])
    )
    expected = [(1, None, True), (2, None, False)]
    assert_same_rows(verdicts.select("doc_id", "distance", "kept"), expected)


def test_empty_input_returns_no_rows(spark, corpus_dir):
    assert quality_verdicts(spark, corpus_dir([])).collect() == []


def test_filter_avoids_shuffle_and_evaluates_udf_once(documents):
    filtered_df = drop_low_quality(
        documents([(i, generate_text(i, 100 + i)) for i in range(60)])
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and plan.count("ArrowEvalPython") == 1
    assert filtered_df.count() == 60
