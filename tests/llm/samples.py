"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns and variables.
CONFLICTING_COLUMNS = (
    "key Doc_Key body span spans found original content digest count length piece ids block "
    "held_out group groups point kept fingerprint findings size line cell value x i"
).split()

_SYLLABLES = "ka lo mi ren tus va bel or di nu és schü".split()


def generate_text(seed: int, num_words: int, syllables=_SYLLABLES) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip()


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (None, "A text without an id"),
    (None, None),
    (9004, generate_text(9004, 90)),
    (9004, generate_text(9004, 90)),
    (9005, "one id"),
    (9005, "two texts"),
    (-7, "Ünï cödé \U0001f600  a\x00b\x1fc ﻿漢字  \n\n <|endoftext|> it's"),
    (2**62, generate_text(9006, 12_000)),
    (9007, "x" * 3000),
]


def make_documents_table(rows) -> pa.Table:
    """Build a table from (id, text) or (id, text, lang, source) tuples, plus conflicting columns."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in padded_rows], SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return table


def sample_rows(folder: str) -> list[tuple]:
    """Read (doc_id, text) tuples from the sample documents in ``folder``."""
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return (text or "").encode().lower().split()
