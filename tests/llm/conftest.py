from __future__ import annotations

import base64
from pathlib import Path

import pytest
import tiktoken

from stationflow.llm.byte_bpe import ByteBpe
from stationflow.llm.corpus import read_documents, tokenizer_file
from stationflow.llm.queries import BYTE_RANKS_FILE
from stationflow.llm.split_pattern import SPLIT_PATTERN
from tests.llm.corpora import corpus, make_edge_case_corpus


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    make_edge_case_corpus(spark).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus(spark, [])


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def vocabulary() -> ByteBpe:
    return ByteBpe.from_rank_file(tokenizer_file(BYTE_RANKS_FILE))


@pytest.fixture(scope="session")
def tiktoken_ids():
    lines = map(
        bytes.split, Path(tokenizer_file(BYTE_RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
