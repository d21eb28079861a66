from __future__ import annotations

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stationflow.llm import near_duplicates, queries
from stationflow.llm.bbit_minhash import BbitMinHash
from stationflow.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    LONG_TEXT,
    make_text_batch,
    corpus,
    make_prose,
    replace_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} - {()}


def similarity(one: str, other: str) -> float:
    first = plain_shingles(one)
    second = plain_shingles(other)
    return len(first & second) / len(first | second)


def reference_groups(texts: list[str]) -> list[tuple]:
    sets = list(map(plain_shingles, texts))
    lowest = np.arange(len(texts))
    for (i, first), (j, second) in combinations(enumerate(sets), 2):
        if (
            lowest[i] != lowest[j]
            and 100 * len(first & second) >= 75 * len(first | second) > 0
        ):
            lowest[lowest == max(lowest[[i, j]])] = min(lowest[[i, j]])
    return [(i, len(sets[i]), lowest[i], lowest[i] == i) for i in range(len(texts))]


def make_numbered_words(first: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(first, end))


def compute_sketch_field(texts: list[str], field: str, bits: int = 2) -> list:
    return (
        BbitMinHash(bits=bits).sketch(make_text_batch(texts)).field(field).to_pylist()
    )


@pytest.fixture
def texts_read(monkeypatch) -> Counter:
    """Collects for how many pairs or suspects each step fetches texts."""
    counts = Counter()

    def counted(step):
        def counting(search, rows):
            counts[step.__name__] += rows.count()
            return step(search, rows)

        return counting

    search = near_duplicates._LinkSearch
    for step in (search._confirmed, search._merging_links):
        monkeypatch.setattr(search, step.__name__, counted(step))
    return counts


@settings(deadline=None)
@given(st.text("aAÉé \n", max_size=30), st.text("aAÉé \n", max_size=30))
def test_sketches_and_links_follow_the_plain_sets(one, other):
    first = plain_shingles(one)
    second = plain_shingles(other)
    sketches = BbitMinHash().sketch(make_text_batch([one, other])).to_pylist()
    assert [sketch["n_shingles"] for sketch in sketches] == [len(first), len(second)]
    assert (sketches[0] == sketches[1]) == (first == second)
    linked = bool(first) and similarity(one, other) >= 0.75
    assert BbitMinHash().are_linked(
        make_text_batch([one]), make_text_batch([other])
    ).to_pylist() == [linked]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_estimates_are_unbiased_for_any_number_of_bits(spark, bits):
    minhash = BbitMinHash(bits=bits)
    shifts = np.repeat([0, 10, 40, 200], 50)
    ones = [make_numbered_words(1000 * k, 1000 * k + 104) for k in range(len(shifts))]
    others = [
        make_numbered_words(1000 * k + by, 1000 * k + by + 104)
        for k, by in enumerate(shifts)
    ]
    signatures = (
        compute_sketch_field(texts, "signature", bits) for texts in (ones, others)
    )
    pairs = spark.createDataFrame(
        zip(*signatures), "one array<long>, other array<long>"
    )
    estimates = np.ravel(
        pairs.select(minhash.estimate(pairs.one, pairs.other)).collect()
    )
    errors = estimates - list(map(similarity, ones, others))
    np.testing.assert_allclose(errors.reshape(4, -1).mean(axis=1), 0, atol=0.025)


def test_pairs_right_at_the_limit_share_bands_as_theory_says():
    ones = [make_numbered_words(100 * k, 100 * k + 11) for k in range(3000)]
    others = [make_numbered_words(100 * k + 1, 100 * k + 12) for k in range(3000)]
    assert similarity(ones[0], others[0]) == 0.75
    n_shared = np.equal(
        compute_sketch_field(ones, "bands"), compute_sketch_field(others, "bands")
    ).sum(axis=1)
    assert n_shared.min() >= 1
    assert n_shared.mean() == pytest.approx(51 * 0.75**5, rel=0.02)
    assert n_shared.var() == pytest.approx(51 * 0.75**5 * (1 - 0.75**5), rel=0.1)


def test_query_equals_its_sql(spark, sample_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize("block", [4, 256])
def test_chains_limits_and_crowds_near_the_limit_equal_brute_force(spark, block):
    draw = random.Random(0)
    base = make_prose(150, 1)
    passage = make_prose(90, 2)
    texts = [
        *(make_numbered_words(10 * step, 10 * step + 100) for step in range(30)),
        *(make_numbered_words(1000 + by, 1074 + by) for by in (0, 10, 21)),
        *(
            replace_words(base, draw.sample(range(150), draw.randint(2, 5)), k)
            for k in range(150)
        ),
        *(f"{passage} {make_prose(draw.randint(10, 40), 100 + k)}" for k in range(80)),
        *["Two words", "two\tWORDS", "two words more", "É", "é"],
    ]
    draw.shuffle(texts)
    found = find_near_duplicates(corpus(spark, texts), block=block)
    assert sorted(found.collect()) == reference_groups(texts)


def test_large_groups_and_a_common_passage_cost_little(spark, texts_read):
    base = make_prose(200, 1)
    passage = make_prose(120, 2)
    near = [replace_words(base, [k % 200], k) for k in range(1500)]
    quoting = [
        f"{passage} {make_numbered_words(100 * k, 100 * k + 30)}" for k in range(600)
    ]
    docs = corpus(spark, [*near, *[make_prose(60, 3)] * 1500, *quoting])
    sizes = (
        find_near_duplicates(docs, block=8).groupBy("component_id").count().collect()
    )
    assert dict(sizes) == {0: 1500, 1500: 1500} | dict.fromkeys(range(3000, 3600), 1)
    assert texts_read.total() < 4 * docs.count()
    assert texts_read["_merging_links"] < 100


def test_odd_rows(spark, odd_docs):
    more = corpus(
        spark,
        [replace_words(LONG_TEXT, [5], 0), "x", "y", "y", "y"],
        [20, 21, 21, 22, None],
    )
    rows = find_near_duplicates(
        odd_docs.unionByName(more, allowMissingColumns=True)
    ).collect()
    assert len(rows) == odd_docs.count() + 5
    dropped = {row.doc_id: row.component_id for row in rows if not row.kept}
    assert dropped == {8: 7, 20: 9, 21: 3, 22: 3}
    assert all(row.component_id == row.doc_id for row in rows if row.kept)
    assert {row.doc_id for row in rows if row.n_shingles == 0} == {0, 1, 2}


def test_dropping_leaves_one_row_of_each_group_with_its_columns(odd_docs):
    docs = odd_docs.withColumn("kept", lit("mine"))
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(left.collect()) == {
        row: 1 for row in docs.collect() if row.doc_id != 8
    }


def test_no_documents(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_the_search_leaves_only_its_result_in_the_shared_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stationflow.scratch.shared_folder", lambda _: str(tmp_path))
    text = make_prose(100, 0)
    found = find_near_duplicates(corpus(spark, [text, replace_words(text, [50], 0)]))
    assert len(list(tmp_path.glob("*/"))) == 1
    assert [row.component_id for row in found.collect()] == [0, 0]
