"""Exact per-text counts and ratios, computed one batch at a time."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from stationflow.llm import ragged
from stationflow.llm.words import TokenizedTexts, factorize_keys

# Characters that are common in markup and spam and rare in prose.
SYMBOLS = b"#*$%&|<>"
# Every UTF-8 byte except a continuation byte starts a code point.
_CODE_POINT_LEAD_BYTES = bytes([*range(0x80), *range(0xC0, 0x100)])
_LETTER_LEAD_BYTES = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))

RULE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    codes, rows = words.codes, words.rows
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    trigram_ids = factorize_keys(
        rows[starts], codes[starts], codes[starts + 1], codes[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return ragged.row_sums(is_repeated, words.offsets)


def _rule_counts(texts: pa.BinaryArray, words: TokenizedTexts) -> list[np.ndarray]:
    return [
        words.counts,
        words.total(words.bytes_among(_CODE_POINT_LEAD_BYTES)),
        words.total(words.bytes_among(SYMBOLS)),
        np.fromiter(
            map(_count_duplicate_lines, texts.to_pylist()), np.int64, len(texts)
        ),
        _count_repeated_words(words),
    ]


def rule_counts(texts: pa.BinaryArray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        _rule_counts(texts, TokenizedTexts.of(texts)), RULE_COUNT_COLUMNS
    )


def _lexical_diversity(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word count and maximum word frequency for each text."""
    text_word_ids = factorize_keys(words.rows, words.codes)
    word_freq = np.bincount(text_word_ids)[text_word_ids]
    max_word_freq = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_word_freq, words.rows, word_freq)
    return np.bincount(words.rows, 1 / word_freq, len(words.counts)), max_word_freq


def style_statistics(texts: pa.BinaryArray) -> np.ndarray:
    """Return one row of finite length, character, word and repetition statistics per text."""
    words = TokenizedTexts.of(texts)
    n_words, n_chars, n_symbols, n_dup_lines, n_repeated = _rule_counts(texts, words)
    n_distinct, max_word_freq = _lexical_diversity(words)
    n_lines = 1 + ragged.row_sums(
        ragged.flat_bytes(texts) == ord("\n"), ragged.offsets(texts)
    )

    def count_chars(characters: str) -> np.ndarray:
        return words.total(words.bytes_among(characters.encode()))

    char_counts = [
        n_symbols,
        count_chars(string.ascii_uppercase),
        count_chars(string.digits),
        count_chars(string.punctuation),
        count_chars("!?"),
    ]
    word_counts = [
        n_words - n_distinct,
        max_word_freq,
        n_repeated,
        words.total(words.bytes_among(_CODE_POINT_LEAD_BYTES) <= 3),
        words.total(words.bytes_among(_LETTER_LEAD_BYTES) == 0),
    ]
    # Smoothing constants prevent extreme ratios for very short texts.
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log((n_chars + 25) / (n_words + 5)),
            n_dup_lines / (n_lines + 1),
            *(count / (n_chars + 25) for count in char_counts),
            *(count / (n_words + 5) for count in word_counts),
        ]
    )
