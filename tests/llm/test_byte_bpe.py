from __future__ import annotations

import random
import sys
import unicodedata
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stationflow.llm import queries
from stationflow.llm.byte_bpe import ByteBpe, with_decoded, with_token_ids
from stationflow.llm.split_pattern import SPLIT_PATTERN
from tests.llm.corpora import make_text_batch, id_list, get_executed_plan

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_TEXT = st.text("aé's1.“あ \n\t\x1c\x85   　")
EUROPEAN_TEXT = st.text(st.characters(max_codepoint=0x52F))


def encode_texts(vocabulary: ByteBpe, texts) -> list[list[int]]:
    return list(map(id_list, vocabulary.encode(make_text_batch(texts)).to_pylist()))


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT | EUROPEAN_TEXT | st.text(), min_size=1, max_size=5))
def test_token_ids_match_tiktoken(vocabulary, tiktoken_ids, texts):
    assert encode_texts(vocabulary, texts) == list(map(tiktoken_ids, texts))


def test_splitting_matches_tiktoken_for_every_code_point(vocabulary, tiktoken_ids):
    characters = map(chr, range(sys.maxunicode + 1))
    texts = [f"{c}'s {c}" for c in characters if unicodedata.category(c) != "Cs"]
    encoded = zip(texts, encode_texts(vocabulary, texts))
    assert [text for text, ids in encoded if ids != tiktoken_ids(text)] == []


def test_encodes_pieces_within_and_above_max_matrix_width(vocabulary, tiktoken_ids):
    rng = random.Random(0)
    lengths = [*range(1, 70), 127, 128, 129, 256, 257, 511, 512, 513, 20_000]
    alphabets = ["a", "ab", "-=", "thens"]
    texts = [
        "".join(rng.choices(letters, k=n)) for n in lengths for letters in alphabets
    ]
    assert encode_texts(vocabulary, texts) == list(map(tiktoken_ids, texts))


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, max_size=12),
    st.text("ab ", max_size=40),
)
def test_merges_leftmost_first_for_arbitrary_ranks(merged_tokens, text):
    tokens = [*map(str.encode, merged_tokens), *SINGLE_BYTES]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "ab", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [text, text.replace(" ", "") * 40]
    assert encode_texts(ByteBpe(tokens), texts) == list(
        map(reference.encode_ordinary, texts)
    )


@settings(deadline=None)
@given(st.lists(st.binary(), min_size=1, max_size=4))
def test_round_trip_preserves_arbitrary_bytes(vocabulary, texts):
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(texts, pa.binary()))).to_pylist()
        == texts
    )


def test_round_trip_query_on_sample_data(spark, sample_dir, sample_texts, tiktoken_ids):
    def make_expected_row(doc_id: int, text: str) -> tuple:
        ids = np.array(tiktoken_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = queries.encoding_round_trip(spark, sample_dir).collect()
    assert sorted(actual) == sorted(
        make_expected_row(*document) for document in sample_texts.items()
    )


def test_edge_case_rows_preserve_columns_without_shuffle(
    odd_docs, vocabulary, tiktoken_ids
):
    docs = odd_docs.withColumn("ids", lit(1))
    result = with_decoded(with_token_ids(docs, vocabulary), vocabulary)
    rows = result.collect()
    assert result.columns == [*odd_docs.columns, "ids", "decoded"]
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert id_list(row.ids) == tiktoken_ids(row.text)
        assert row.decoded == (row.text or "").encode()
    assert "Exchange" not in get_executed_plan(result)


def test_empty_corpus_returns_no_rows(no_docs, vocabulary):
    assert with_decoded(with_token_ids(no_docs, vocabulary), vocabulary).collect() == []


def test_rejects_invalid_vocabularies_and_token_ids(vocabulary, tmp_path):
    with pytest.raises(ValueError, match="no token for the bytes"):
        ByteBpe(SINGLE_BYTES[1:])
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="without gaps"):
        ByteBpe.from_rank_file(str(tmp_path / "ranks"))
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([np.uint32(60_000).tobytes()]))
