"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]

# Names that the operators use for intermediate columns.
_INTERNAL_COLUMN_NAMES = """given salt n_salts count block carried lane rank root node label host failed
    n_docs n_rows n_parts sketch cut position component partner fold statistics""".split()


def make_prose(n_words: int, seed: int) -> str:
    """Generate random words split into sentences and lines, with minimal repetition."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at ``positions`` with placeholders unique to ``tag``."""
    words = text.split()
    for position in positions:
        words[position] = f"new{tag}at{position}"
    return " ".join(words)


LONG_TEXT = make_prose(200_000, seed=-1)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "ends with a space ",
    "  Ünï çødé İ ß no break 漢字 😀 é \x00\x1c\x85 it's  12,5\n\n",
    "again and again and again\nagain and again and again\n",
    make_prose(80, seed=-2),
    make_prose(80, seed=-2),
    LONG_TEXT,
]


def corpus(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources or [None] * len(texts), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus of edge-case texts with duplicate rows, a null ID and colliding column names."""
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[7],
        EDGE_CASE_TEXTS[7],
        make_prose(70, seed=-3),
    ]
    docs = corpus(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 7, 7, None])
    return docs.withColumns(
        {name: lit("mine") for name in [*_INTERNAL_COLUMN_NAMES, "dotted.name"]}
    )


def make_labels(spark: SparkSession, labels: Sequence[int | None]) -> DataFrame:
    ids = pa.array(range(len(labels)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "label": pa.array(labels, pa.int32())})
    )


def make_text_batch(texts: Iterable[str | None]) -> pa.BinaryArray:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def id_list(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def is_determined_by_text(rows: Sequence[Row], column: str) -> bool:
    """Return whether rows with the same text agree on ``column``, treating null text as empty."""
    by_text = {row.text or "": row[column] for row in rows}
    return all(row[column] == by_text[row.text or ""] for row in rows)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
