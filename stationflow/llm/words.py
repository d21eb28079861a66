"""Dictionary-encoded words for a batch of texts, so each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationflow.llm import ragged


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray) -> TokenizedTexts:
        """Tokenize on ASCII whitespace: space and the characters from tab to carriage return."""
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = word_lists.flatten().view(pa.binary())
        non_empty = np.diff(ragged.offsets(words)) > 0
        encoded = (
            words if non_empty.all() else words.filter(non_empty)
        ).dictionary_encode()
        offsets = ragged.lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return ragged.offsets_to_row_indices(self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, vocab_counts: np.ndarray) -> np.ndarray:
        """Sum ``vocab_counts`` (one count per vocabulary entry) over the words of each text."""
        return ragged.row_sums(vocab_counts[self.codes], self.offsets)

    def bytes_among(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each vocabulary entry that are in ``byte_set``."""
        is_member = np.zeros(256, bool)
        is_member[list(byte_set)] = True
        matches = is_member[ragged.flat_bytes(self.vocabulary)]
        return ragged.row_sums(matches, ragged.offsets(self.vocabulary))


def factorize_keys(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Encode a composite key as dense zero-based codes, one per distinct combination of values."""

    def factorize(codes: np.ndarray) -> np.ndarray:
        return pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)

    composite_key = first.astype(np.int64)
    for codes in others:
        base = int(codes.max(initial=0)) + 1
        if (int(composite_key.max(initial=0)) + 1) * base >= 2**63:
            composite_key = factorize(composite_key)
        composite_key = composite_key * base + codes
    return factorize(composite_key)
