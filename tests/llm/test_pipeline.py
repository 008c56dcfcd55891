"""End-to-end tests for the corpus pipeline stages."""

import corpus_pipeline
from siltworks.session import checkpoint_to_storage
from tests.llm.samples import EDGE_CASE_ROWS, generate_text


def test_each_stage_processes_previous_stage_output(spark, documents):
    rows = [(i, generate_text(i, 100 + i)) for i in range(60)] + EDGE_CASE_ROWS
    rows += [
        (100, generate_text(100, 200).replace(" ", "### ")),
        (101, generate_text(0, 100)),
    ]
    rows += [(102, generate_text(102, 3000)), (103, generate_text(102, 3000) + " more")]
    # The email address is synthetic test data.
    rows += [
        (104, f"{generate_text(104, 150)} ann@example.org"),
        (None, generate_text(105, 80)),
    ]

    docs_df = input_df = documents(rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = checkpoint_to_storage(stage(spark, docs_df, ""))
        stage_outputs[name] = docs_df.collect()

    def get_doc_ids(stage_name: str) -> list:
        return sorted(
            -1 if row.doc_id is None else row.doc_id
            for row in stage_outputs[stage_name]
        )

    final_ids = [-1, *range(1, 60), 101, 102, 104, 9004, 2**62]
    assert get_doc_ids("quality_rules") == sorted([*final_ids, 0, 103, 9004])
    assert get_doc_ids("exact_dedup") == sorted([*final_ids, 103])
    assert (
        get_doc_ids("simhash_near_dedup") == get_doc_ids("pii_redaction") == final_ids
    )
    assert sorted(set(get_doc_ids("best_fit_packing"))) == final_ids
    (redacted_row,) = set(stage_outputs["pii_redaction"]) - set(
        stage_outputs["simhash_near_dedup"]
    )
    assert redacted_row.text.endswith(" [EMAIL]") and redacted_row.n_chars == len(
        redacted_row.text
    )


def test_empty_input_returns_no_rows(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([])).collect() == []
