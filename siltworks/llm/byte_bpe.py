"""Byte-level BPE encoding from a Hugging Face ``tokenizers`` file.

That library spends most of its time computing token offsets, which packing does not need. Plain
words (ASCII letters only) use ``tiktoken`` with the file's merges instead, producing the same ids.
"""

from __future__ import annotations

import json
import re
import string
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from siltworks.llm.arrays import to_list_array, sizes_to_offsets, portions
from siltworks.llm.word_memo import CachedWordEncoder

# Possible UTF-8 lead bytes of a Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_VISIBLE, _LETTER, _ENDS_WORD = 1, 2, 4
_BYTES_PER_CALL = 2048
# Longer words fall back to ``tokenizers``, whose merge speed does not degrade with word length.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-z]{1,64}$"
# Represents the space character in a byte-level vocabulary.
_SPACE_MARKER = "Ġ"


class TokenizerDefinition(NamedTuple):
    """A tokenizer file's JSON text and its merged plain-word tokens, in merge order."""

    text: str
    plain_tokens: str


def read_tokenizer_definition(path: str) -> TokenizerDefinition:
    """Read a tokenizer file and validate that its tokens reproduce each word's bytes exactly."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model.get("merges", [])]
    if (
        (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or model.get("ignore_merges")
        or len(set(merged_tokens)) < len(merged_tokens)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
        or any(re.search(r"\s", token["content"]) for token in config["added_tokens"])
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    plain_tokens = filter(
        re.compile(f"{_SPACE_MARKER}?[A-Za-z]+").fullmatch, merged_tokens
    )
    return TokenizerDefinition(definition, " ".join(plain_tokens))


def build_encoder(definition: TokenizerDefinition) -> CachedWordEncoder:
    """Build an encoder that adds no special tokens.

    Texts are split only at guaranteed token boundaries: at a space before a visible character,
    after a word's last letter, and after a single newline. Added tokens are never split.
    """
    tokenizer = Tokenizer.from_str(definition.text)
    plain_encoder, id_by_rank = _build_plain_word_encoder(
        tokenizer, definition.plain_tokens.split()
    )
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_sizes = np.fromiter(map(len, tokens), np.int64)
    byte_flags = np.full(256, _VISIBLE, np.uint8)
    byte_flags[_WHITESPACE_LEAD_BYTES] = 0
    byte_flags[list(string.ascii_letters.encode())] |= _LETTER
    byte_flags[list(f"{string.punctuation}\n".encode())] |= _ENDS_WORD
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_bytes = list(token.content.encode())
        byte_flags[token_bytes] &= _VISIBLE | _LETTER
        token_sizes[token_id], byte_flags[token_bytes[0]] = len(token_bytes), 0

    def find_word_boundaries(content: np.ndarray) -> np.ndarray:
        flags = np.frombuffer(content.tobytes().translate(byte_flags), np.uint8)
        is_visible, is_letter, ends_word = (
            flags & bit > 0 for bit in (_VISIBLE, _LETTER, _ENDS_WORD)
        )
        is_boundary = is_letter[:-1] & ends_word[1:]
        is_boundary[:-1] |= (content[1:-1] == ord(" ")) & is_visible[2:]
        is_boundary[1:] |= (
            (is_letter | ends_word & is_visible)[:-2]
            & (content[1:-1] == ord("\n"))
            & is_visible[2:]
        )
        return np.flatnonzero(is_boundary) + 1

    def encode_plain(words: pa.Array) -> np.ndarray:
        lines = "\n".join(words.to_numpy(zero_copy_only=False))
        return id_by_rank[plain_encoder.encode_ordinary(lines)]

    def encode_fallback(words: pa.Array) -> np.ndarray:
        sizes = pc.binary_length(words).to_numpy()
        strings = words.to_numpy(zero_copy_only=False)
        encodings = (
            tokenizer.encode_batch_fast(
                [strings[batch_slice].tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0]
            for batch_slice in portions(sizes, _BYTES_PER_CALL)
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )

    def encode_words(words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        ids = np.concatenate(
            [
                encode_plain(words.filter(is_plain)),
                encode_fallback(words.filter(~is_plain)),
            ]
        )
        order = np.argsort(~is_plain, kind="stable")
        word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy()[order])
        encoded = to_list_array(
            ids, np.searchsorted(sizes_to_offsets(token_sizes[ids]), word_starts)
        )
        return encoded.take(np.argsort(order))

    return CachedWordEncoder(find_word_boundaries, encode_words)


def _build_plain_word_encoder(
    tokenizer: Tokenizer, merged_tokens: list[str]
) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Build a ``tiktoken`` encoder for newline-separated plain words and a rank-to-id lookup.

    Merging by resulting token is equivalent to merging by pair if every token encodes to itself.
    Tokens that do not are never produced, so they are excluded.
    """
    tokenize = tokenizer.model.tokenize
    tokens = [
        t
        for t in (_SPACE_MARKER, *string.ascii_letters, *merged_tokens)
        if len(tokenize(t)) == 1
    ]
    ranks = {
        token.replace(_SPACE_MARKER, " ").encode(): rank
        for rank, token in enumerate(tokens)
    }
    encoder = tiktoken.Encoding(
        "plain", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    return encoder, np.fromiter(map(tokenizer.token_to_id, tokens), np.int32)
