"""License detection using conditional compression.

The text around license keywords forms candidate blocks. Each block is compressed on its own and
once with each template as a raw Zstandard dictionary: the more a template overlaps the block, the
more bytes it saves. The top-ranked templates are then aligned with the block word by word to verify
a match and identify exactly where the text differs from the template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from siltworks.llm.license_templates import (
    LICENSE_KEYWORD_PATTERN,
    SIGNIFICANT_WORDS,
    TEMPLATES,
    LicenseTemplate,
)

_FINDINGS_TYPE = (
    "array<struct<license: string, terms: string, start: int, stop: int, saved_bytes: int, "
    "differences: array<struct<expected: string, found: string>>>>"
)
_WORD_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")
# Canonical forms of equivalent spellings.
_SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "https": "http",
}

# Characters of context that a block includes on each side of a keyword match.
_MARGIN = 160
_COMPRESSION_LEVEL = 12


class TemplateMatch(NamedTuple):
    """A verified match, with its word span in the block and its differences from the template."""

    evidence: int
    first: int
    stop: int
    template: LicenseTemplate
    saved_bytes: int
    differences: list[tuple[str, str]]


class LicenseScanner:
    """Per-task scanner that holds the compressors and caches matches for previously seen blocks."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        keyword_pattern: str,
        candidates_per_round: int,
        tolerance: float,
    ):
        self._templates = templates
        self._finalists = candidates_per_round
        self._tolerance = tolerance
        self._cues = re.compile(keyword_pattern, re.IGNORECASE)
        self._words = [
            _normalize_words(_WORD_PATTERN.findall(template.wording))
            for template in templates
        ]
        self._plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self._primed = [
            _build_compressor(_encode_for_compression(words)) for words in self._words
        ]
        self._stride = 2 * max(map(len, self._words))
        self._matches = lru_cache(4096)(self._search)

    def blocks(self, text: str) -> list[list[int]]:
        """Return the start and stop offsets of each candidate block in ``text``."""
        blocks: list[list[int]] = []
        for keyword in self._cues.finditer(text):
            if not blocks or keyword.start() - _MARGIN > blocks[-1][1]:
                blocks.append([max(keyword.start() - _MARGIN, 0), 0])
            blocks[-1][1] = keyword.end() + _MARGIN
        return blocks

    def ranking(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return (bytes saved, template index) pairs in descending order of bytes saved."""
        block = _encode_for_compression(words)
        baseline_size = len(self._plain.compress(block))
        savings = [
            (baseline_size - len(compressor.compress(block)), idx)
            for idx, compressor in enumerate(self._primed)
        ]
        return sorted(
            savings, key=lambda saving: (-saving[0], len(self._words[saving[1]]))
        )

    def findings(self, text: str, start: int, stop: int) -> Iterator[tuple]:
        """Yield a block's findings, using sliding windows that overlap enough to fit any notice."""
        word_matches = list(_WORD_PATTERN.finditer(text, start, stop))
        words = _normalize_words([word[0] for word in word_matches])
        cursor = 0
        while cursor < len(words):
            window_start = cursor
            cursor = cursor + self._stride
            for match in self._matches(
                words[window_start : window_start + 2 * self._stride]
            ):
                if match.first < self._stride:
                    cursor = max(cursor, window_start + match.stop)
                    span = (
                        word_matches[window_start + match.first].start(),
                        word_matches[window_start + match.stop - 1].end(),
                    )
                    yield *match.template[
                        :2
                    ], *span, match.saved_bytes, match.differences

    def _search(self, words: tuple[str, ...]) -> list[TemplateMatch]:
        """Find the best verified match, then recursively search the words on either side of it.

        Candidate templates are checked in rank order, one batch at a time, until one is verified.
        """
        if not self._cues.search(" ".join(words)):
            return []
        ranking = [
            (saved_bytes, template_idx)
            for saved_bytes, template_idx in self.ranking(words)
            if saved_bytes > 0
        ]
        for offset in range(0, len(ranking), self._finalists):
            candidate_matches = (
                self._confirm(words, *entry)
                for entry in ranking[offset:][: self._finalists]
            )
            if best := max(
                filter(None, candidate_matches),
                key=lambda match: match.evidence,
                default=None,
            ):
                following_matches = [
                    match._replace(
                        first=best.stop + match.first, stop=best.stop + match.stop
                    )
                    for match in self._matches(words[best.stop :])
                ]
                return [*self._matches(words[: best.first]), best, *following_matches]
        return []

    def _confirm(
        self, words: tuple[str, ...], saved_bytes: int, template_idx: int
    ) -> TemplateMatch | None:
        template_words = self._words[template_idx]
        max_edits = int(self._tolerance * len(template_words))
        anchor = SequenceMatcher(
            None, template_words, words, autojunk=False
        ).find_longest_match()
        window_start = max(0, anchor.b - anchor.a - max_edits)
        window = words[
            window_start : anchor.b - anchor.a + len(template_words) + max_edits
        ]
        *runs, _ = SequenceMatcher(
            None, template_words, window, autojunk=False
        ).get_matching_blocks()
        if not runs:
            return None

        gaps = [(template_words[: runs[0].a], ())]
        gaps += [
            (
                template_words[left.a + left.size : right.a],
                window[left.b + left.size : right.b],
            )
            for left, right in zip(runs, runs[1:])
        ]
        gaps += [(template_words[runs[-1].a + runs[-1].size :], ())]
        num_edits = sum(max(map(len, gap)) for gap in gaps)
        if num_edits > max_edits or any(_alters_meaning(*gap) for gap in gaps):
            return None
        return TemplateMatch(
            evidence=sum(run.size for run in runs) - num_edits,
            first=window_start + runs[0].b,
            stop=window_start + runs[-1].b + runs[-1].size,
            template=self._templates[template_idx],
            saved_bytes=saved_bytes,
            differences=[
                (" ".join(expected), " ".join(found))
                for expected, found in gaps
                if expected or found
            ],
        )


def find_licenses(
    documents: DataFrame,
    *,
    text_column: str = "text",
    findings_column: str = "findings",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    candidates_per_round: int = 6,
    tolerance: float = 0.15,
) -> DataFrame:
    """Add each text's license findings in order, replacing any existing ``findings_column``.

    A finding has ``license``, ``terms``, ``start`` and exclusive ``stop`` (code points), the
    ``saved_bytes`` and the ``differences`` from the template. Case, punctuation and line breaks are
    ignored. Up to a ``tolerance`` fraction of a template's words may differ, but version numbers
    and ``SIGNIFICANT_WORDS`` must match. Custom templates must match ``keyword_pattern``.

    Rows are processed independently without a shuffle, so ids and duplicates have no effect. Null
    or empty texts have no findings, long texts are scanned in full, and empty input returns no rows.
    """
    findings_type = DataType.fromDDL(_FINDINGS_TYPE)

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(
            templates, keyword_pattern, candidates_per_round, tolerance
        )
        for texts in batches:
            findings: list[list[tuple]] = [[] for _ in range(len(texts))]
            has_keyword = pc.match_substring_regex(
                texts, keyword_pattern, ignore_case=True
            )
            for row_idx in pc.indices_nonzero(has_keyword).to_pylist():
                text = texts[row_idx].as_py()
                for block in scanner.blocks(text):
                    findings[row_idx] += scanner.findings(text, *block)
            yield pa.array(findings, to_arrow_type(findings_type))

    findings_expr = arrow_udf(scan_batches, findings_type)(
        col(text_column).cast("string")
    )
    return documents.withColumn(findings_column, findings_expr)


def _normalize_words(words: Sequence[str]) -> tuple[str, ...]:
    return tuple(
        _SYNONYMS.get(word, word).removesuffix(".0") for word in map(str.lower, words)
    )


def _encode_for_compression(words: Sequence[str]) -> bytes:
    """Encode each word with its reverse so that even short titles outweigh Zstandard match overhead."""
    return "".join(f" {word} {word[::-1].upper()}" for word in words).encode() + b" "


def _build_compressor(template: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        template, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)


def _alters_meaning(expected: Sequence[str], found: Sequence[str]) -> bool:
    changes_number = any(word[0].isdigit() for word in expected)
    return changes_number or not SIGNIFICANT_WORDS.isdisjoint([*expected, *found])
