"""Tests for detecting verbatim and modified license notices embedded in other text."""

import textwrap

from siltworks.llm.jobs import license_findings
from siltworks.llm.license_templates import TEMPLATES
from siltworks.llm.licenses import find_licenses
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, sample_rows

NOTICES = {
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
}
MIT = max(
    (template.wording for template in TEMPLATES if template.license == "MIT"), key=len
)


def collect_findings(documents, texts) -> list:
    findings_df = find_licenses(documents(list(enumerate(texts)))).orderBy("doc_id")
    return [row.findings for row in findings_df.collect()]


def test_each_template_matches_only_its_own_license(documents):
    texts = [
        f"{generate_text(i, 40)}\n# é {t.wording.upper()}\n{generate_text(-i, 9)}"
        for i, t in enumerate(TEMPLATES)
    ]
    for template, text, findings in zip(
        TEMPLATES, texts, collect_findings(documents, texts), strict=True
    ):
        assert [(finding.license, finding.differences) for finding in findings] == [
            (template.license, [])
        ]
        assert text[
            findings[0].start : findings[0].stop
        ] == template.wording.upper().rstrip(".")
        assert findings[0].saved_bytes > 0


def test_reports_minor_edits_and_rejects_substantive_changes(documents):
    # These license texts are intentionally modified for the test.
    reworded = textwrap.fill(MIT.replace("any person", "any kind soul"), 60)
    negative_texts = [
        MIT.replace("is hereby granted", "is hereby not granted"),
        "Licensed under the Apache License, Version 1.1.",
        "Not all rights are reserved.",
        "She lost her driving license and some software at MIT.",
    ]
    (finding,), *negative_findings = collect_findings(
        documents, [reworded, *negative_texts]
    )
    assert (finding.license, finding.differences) == ("MIT", [("person", "kind soul")])
    assert negative_findings == [[]] * len(negative_texts)


def test_detects_each_notice_once_in_long_block(documents):
    multiline_findings, single_line_findings = collect_findings(
        documents,
        [
            "\n".join([*NOTICES] * 60),
            f" {generate_text(1, 700)} ".replace("\n", " ").join(NOTICES),
        ],
    )
    assert [finding.license for finding in multiline_findings] == [
        *NOTICES.values()
    ] * 60
    assert [finding.license for finding in single_line_findings] == [*NOTICES.values()]


def test_sample_findings_match_substring_search(spark, corpus_dir, data_root):
    rows = sample_rows(data_root / "sf0.01") + EDGE_CASE_ROWS
    expected = [
        (
            doc_id,
            ",".join(
                name for notice, name in NOTICES.items() if notice in (text or "")
            ),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        license_findings(spark, corpus_dir(rows)).select("doc_id", "licenses"), expected
    )


def test_empty_input_returns_no_rows(spark, corpus_dir):
    assert license_findings(spark, corpus_dir([])).collect() == []
