from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stationflow.llm import queries
from stationflow.llm.cached_tokenizer import CachedTokenizer
from stationflow.llm.corpus import tokenizer_file
from stationflow.llm.packing import (
    OpenSequences,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    corpus,
    id_list,
    get_executed_plan,
    make_prose,
)


@pytest.fixture(scope="module")
def tokenizer():
    return CachedTokenizer(tokenizer_file(queries.WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def plain_ids():
    reference_tokenizer = Tokenizer.from_file(
        tokenizer_file(queries.WORD_TOKENIZER_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def reference_pieces(documents, encode, window: int) -> Counter:
    chunks = Counter()
    for doc_id, text in documents:
        token_ids = np.array([*encode(text), 1], "<u4")
        for start in range(0, len(token_ids), window):
            chunk = token_ids[start : start + window]
            chunks[doc_id, start, len(chunk), len(token_ids), zlib.crc32(chunk)] += 1
    return chunks


def check_sequence_lengths(rows) -> Counter:
    """Assert that each sequence's chunks are contiguous and return the token count per sequence."""
    token_counts = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    return token_counts


@given(
    st.integers(1, 20).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_place_selects_best_fit_sequence(case):
    window, lengths = case
    sequences, remaining = OpenSequences(window), {}
    for length in lengths:
        best_fit = min(
            (capacity for capacity in remaining.values() if capacity >= length),
            default=window,
        )
        sequence_id, offset = sequences.place(length)
        assert remaining.get(sequence_id, window) == best_fit == window - offset
        remaining[sequence_id] = best_fit - length


def test_rejects_chunk_longer_than_window():
    with pytest.raises(ValueError, match="does not fit"):
        OpenSequences(8).place(9)


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aΣé́'s1. \n\x1c\x85 "), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, plain_ids, texts):
    texts = [*texts, "a<|endoftext|>b <|startoftext|>"]
    encoded = tokenizer.encode(make_text_batch(texts)).to_pylist()
    assert list(map(id_list, encoded)) == list(map(plain_ids, texts))


def test_whitespace_preserving_tokenizer_encodes_full_texts(tiktoken_ids):
    encoded = CachedTokenizer(tokenizer_file("byte_bpe_50k.json")).encode(
        make_text_batch(EDGE_CASE_TEXTS[:-1])
    )
    assert list(map(id_list, encoded.to_pylist())) == list(
        map(tiktoken_ids, EDGE_CASE_TEXTS[:-1])
    )


def test_query_packs_sample_with_high_utilization(
    spark, sample_dir, sample_texts, plain_ids
):
    layout = queries.packing_layout(spark, sample_dir)
    assert get_executed_plan(layout).count("ArrowEvalPython") == 1
    rows = layout.collect()
    actual = [
        (row.doc_id, row.start, row.length, row.doc_tokens, row.ids_crc32)
        for row in rows
    ]
    assert Counter(actual) == reference_pieces(sample_texts.items(), plain_ids, 2048)
    token_counts = check_sequence_lengths(rows)
    assert max(token_counts.values()) <= 2048
    assert token_counts.total() > 0.99 * 2048 * len(token_counts)


def test_each_token_of_edge_case_rows_is_packed_exactly_once(
    odd_docs, tokenizer, plain_ids
):
    chunks = chunk_documents(odd_docs, tokenizer, 100)
    chunks = chunks.withColumns({"lane": lit("x"), "offset": lit("x")})
    rows = pack_chunks(chunks, 3, 100).collect()
    expected = reference_pieces(
        odd_docs.select("doc_id", "text").collect(), plain_ids, 100
    )
    assert Counter((*row[:4], zlib.crc32(row.ids)) for row in rows) == expected
    assert max(check_sequence_lengths(rows).values()) == 100
    assert {row.lane for row in rows} == {"x"}


def test_layout_is_independent_of_partitioning_with_tied_lengths(spark, tokenizer):
    docs = corpus(spark, ["word " * (i % 7) for i in range(200)])
    chunks = chunk_documents(docs, tokenizer, 16)
    single_partition, multi_partition = (
        pack_chunks(chunks.repartition(n), 4, 16) for n in (1, 5)
    )
    assert sorted(single_partition.collect()) == sorted(multi_partition.collect())


def test_sequences_contain_chunks_followed_by_padding(spark, vocabulary):
    docs = corpus(spark, [make_prose(3 + seed, seed) for seed in range(30)])
    packed = pack_chunks(chunk_documents(docs, vocabulary, 64, end_id=50256), 2, 64)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 64, pad_id=9).collect()
    }
    chunks = packed.collect()
    for chunk in chunks:
        token_ids = id_list(sequences[chunk.sequence_id].ids)
        assert token_ids[chunk.offset : chunk.offset + chunk.length] == id_list(
            chunk.ids
        )
    for sequence_id, n_tokens in check_sequence_lengths(chunks).items():
        assert sum(sequences[sequence_id].lengths) == n_tokens
        assert id_list(sequences[sequence_id].ids)[n_tokens:] == [9] * (64 - n_tokens)


def test_empty_input_returns_no_rows(no_docs, tokenizer):
    assert (
        assemble_sequences(
            pack_chunks(chunk_documents(no_docs, tokenizer), 1)
        ).collect()
        == []
    )
