"""Tests for standard PII formats against reference regexes, and the classifier on held-out sentences.

All addresses, numbers and credentials in this module are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from siltworks.llm import boosting
from siltworks.llm.jobs import personal_data_spans
from siltworks.llm.pii import (
    fit_default_span_model,
    find_personal_data,
    redact_personal_data,
)
from siltworks.llm.pii_examples import generate_synthetic_examples
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, sample_rows


def digits(value: str) -> list[int]:
    return [int(char) for char in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(d << position % 2, 10))
        for position, d in enumerate(digits(value)[::-1])
    )
    return 14 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_spans(text) -> list[str]:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [span[2] for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return fit_default_span_model(spark)


def test_standard_formats_match_reference_without_udfs_or_shuffles(
    spark, corpus_dir, sample_dir
):
    rng = random.Random(0)
    fragments = [
        *"0149..  -+@(_é\n\U0001f600",
        "a.b",
        "x@y.z",
        "1.2.3",
        "255",
        "256",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += ["a@b.c_d@e.f", "0000000000001.2.3.4", "+4222222222222 0", "1 " * 50_000]
    texts += ["a@b" + ".c" * 50_000, "é 10.0.0.1 " * 5000]
    rows = sample_rows(sample_dir) + EDGE_CASE_ROWS + list(enumerate(texts, 3000))

    report_df = personal_data_spans(spark, corpus_dir(rows))
    actual, expected = report_df.collect(), []
    for doc_id, text in rows:
        spans = reference_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    assert_same_rows([row[:6] for row in actual], expected)
    spans_by_doc = {row.doc_id: set(row.spans.split(",")) for row in actual}
    assert all(
        set(reference_spans(text)) <= spans_by_doc[doc_id] for doc_id, text in rows
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_recall_and_false_positive_rate_on_held_out_sentences(spark, model):
    held_out_df = generate_synthetic_examples(spark, 11_000).exceptAll(
        generate_synthetic_examples(spark, 8000)
    )
    rows = find_personal_data(held_out_df, model, spans_column="found").collect()
    pii_rows = [row for row in rows if row.spans]
    assert (
        np.mean([row.spans[0][1:] in [s[1:3] for s in row.found] for row in pii_rows])
        > 0.97
    )
    assert (
        np.mean(
            [any(not s.certain for s in row.found) for row in rows if not row.spans]
        )
        < 0.03
    )


def test_redaction_depends_on_context(documents, model):
    cases = {
        "Please call 2025550143 today": "Please call [PHONE] today",
        "Your order 2025550143 has left": None,
        "﻿\U0001f600 ann@example.org,﻿ 10.1.2.3é": "﻿\U0001f600 [EMAIL],﻿ [IP]é",
        "paid 4451718024887799 27.65.93.188 ok": "paid [CARD] [IP] ok",
        "at +1 (826) 555-4081 190.137.223.204": "at [PHONE] [IP]",
        "mail 4111111111111111@example.org": "mail [EMAIL]",
        "Write to ann [at] example [dot] org.": "Write to [EMAIL].",
        "with password=b7db7aa4a5fcc78305 set": "with password=[SECRET] set",
        "SSN 000-12-3456, IBAN DE89 3704 0044 0532 0130 00": "SSN [NATIONAL_ID], IBAN [IBAN]",
        "commit 04dbebab91ab85687d33eeaaf9ac699e1188f962 of 03.04.2021 at 12:30:45": None,
        "Note: licensed under the Apache License, Version 2.0.": None,
        generate_text(1, 500): None,
    }
    input_df = documents([*enumerate(cases), *EDGE_CASE_ROWS])
    redacted_df = redact_personal_data(input_df, model)
    expected = [(i, after or before) for i, (before, after) in enumerate(cases.items())]
    assert redacted_df.columns == input_df.columns
    assert_same_rows(redacted_df.select("doc_id", "text"), expected + EDGE_CASE_ROWS)
    assert_same_rows(redacted_df.drop("text"), input_df.drop("text"))


def test_boosted_trees_learn_xor_and_sql_margins_match(frame):
    features = np.random.default_rng(0).integers(0, 10, (600, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    forest = boosting.fit_trees(features, labels, trees=15, depth=3, learning_rate=0.5)
    margins = boosting.predict_margins(forest, features)
    assert ((margins > 0) == labels).all()
    features_df = frame("a int, b int, c int", *map(tuple, features.tolist()))
    sql_margins = features_df.selectExpr(boosting.margin_sql(forest, "abc")).collect()
    assert [row[0] for row in sql_margins] == pytest.approx(margins)


def test_calibration_recovers_true_parameters_and_optimal_threshold():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < boosting.sigmoid(0.5 * margins - 1)
    assert boosting.fit_calibration(margins, labels) == pytest.approx(
        (0.5, -1), abs=0.06
    )
    threshold = boosting.find_best_threshold(
        boosting.sigmoid(0.5 * margins - 1), labels, miss_cost=3
    )
    assert threshold == pytest.approx(0.25, abs=0.06)


def test_empty_input_returns_no_rows(documents, model):
    assert find_personal_data(documents([]), model).collect() == []
    assert redact_personal_data(documents([]), model).collect() == []
