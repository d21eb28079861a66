"""Lempel-Ziv phrase fingerprints.

Two texts compress well together when their phrase dictionaries overlap. The Jaccard similarity of
the dictionaries measures this without running a compressor (Raff and Nicholas, KDD 2017), and
MinHash estimates it from a fixed-size fingerprint. Nothing in this module triggers a shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    length,
    lit,
    sequence,
    size,
    to_binary,
    transform,
)

from stationflow.llm import ragged
from stationflow.llm.batches import make_arrow_udf, slice_by_bytes, utf8
from stationflow.llm.minhash import hash_items, minhash_signatures

N_PERMUTATIONS = 128
_HEX_DIGITS_PER_HASH = 4


def lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by repeatedly consuming the shortest prefix not yet seen."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _compute_fingerprints(texts: pa.BinaryArray, n_minima: int) -> list[str]:
    decoded = (text.decode(errors="replace") for text in texts.to_pylist())
    phrase_hashes = [hash_items(lz78_phrases(text)) for text in decoded]
    offsets = ragged.lengths_to_offsets([len(hashes) for hashes in phrase_hashes])
    signatures = minhash_signatures(
        np.concatenate(phrase_hashes), offsets, n_minima
    ).astype(">u2")
    return [signature.tobytes().hex() for signature in signatures]


def _fingerprint_lists(rows: pa.ListArray, n_minima: int) -> pa.ListArray:
    texts = rows.flatten().dictionary_encode()
    fingerprints = [
        fp
        for batch in slice_by_bytes(texts.dictionary)
        for fp in _compute_fingerprints(batch, n_minima)
    ]
    offsets = ragged.lengths_to_offsets(rows.value_lengths().to_numpy())
    return ragged.to_list_array(
        pa.array(fingerprints, pa.string()).take(texts.indices), offsets
    )


def with_fingerprints(
    rows: DataFrame, n_minima: int = N_PERMUTATIONS, **text_cols: str
) -> DataFrame:
    """Add a ``fingerprint`` column for ``text``, or one column per ``output_col="input_col"``.

    A fingerprint has four hex digits per MinHash value and depends only on the text, so identical
    texts and duplicate rows get the same one. Null and empty texts share a fingerprint that differs
    from that of any other text. Duplicate texts within a batch are parsed only once.
    """
    text_cols = text_cols or {"fingerprint": "text"}
    fingerprint_udf = make_arrow_udf(
        partial(_fingerprint_lists, n_minima=n_minima), "array<string>"
    )
    fingerprints = fingerprint_udf(array(*map(utf8, text_cols.values())))
    return rows.withColumns(
        {name: fingerprints[position] for position, name in enumerate(text_cols)}
    )


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Return the fraction of matching MinHash values (0 to 1), or null if either input is null."""
    width = lit(_HEX_DIGITS_PER_HASH)

    def compute_match_ratio(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        starts = sequence(lit(1), length(left), width)
        matches = transform(
            starts, lambda pos: left.substr(pos, width) == right.substr(pos, width)
        )
        return aggregate(
            matches, lit(0), lambda acc, is_match: acc + is_match.cast("int")
        ) / size(starts)

    # Wrap the pair in an array so it is converted to binary once rather than per MinHash value.
    binary_pair = array(
        *[to_binary(column, lit("utf-8")) for column in (left_col, right_col)]
    )
    return transform(array(binary_pair), compute_match_ratio)[0]
