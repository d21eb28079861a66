from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from stationflow.llm import queries
from stationflow.llm.host_rules import (
    drop_failing,
    fit_beta_prior,
    extract_host,
    with_host_verdicts,
    with_rule_counts,
)
from stationflow.llm.text_statistics import RULE_COUNT_COLUMNS, rule_counts
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import make_text_batch, corpus, get_executed_plan, make_prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> dict[str, int]:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def apply_host_rules(docs):
    return with_host_verdicts(with_rule_counts(docs))


@given(st.lists(st.text("aé# \n\r ", max_size=40), min_size=1, max_size=5))
def test_rule_counts_match_reference(texts):
    assert rule_counts(make_text_batch(texts)).to_pylist() == list(
        map(plain_counts, texts)
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.HOST_RULE_VERDICTS_SQL, sample_dir)
    assert_same_rows(queries.host_rule_verdicts(spark, sample_dir), expected)


def test_base_rules_at_thresholds(spark):
    def make_words(count: int, prefix: str) -> list[str]:
        return [f"{prefix}{k}" for k in range(count)]

    repeated = [*make_words(15, "r"), "between", *make_words(15, "r")]
    texts = [
        make_words(49, "w"),
        make_words(50, "w"),
        repeated + make_words(29, "w"),
        repeated + make_words(28, "w"),
    ]
    rows = (
        apply_host_rules(corpus(spark, [" ".join(text) for text in texts]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in rows] == [True, False, False, True]
    assert [row.kept for row in rows] == [False, True, True, False]


def test_drops_entire_failing_host_unless_it_has_few_documents(spark):
    failures_and_sizes = {f"site{k}.example": (1 + k % 4, 20) for k in range(30)}
    failures_and_sizes |= {"spam.example": (32, 40), "new.example": (2, 3)}
    pages = [
        (
            f"https://www.{host}/{page}",
            "too short" if page < n_failed else make_prose(60, page),
        )
        for host, (n_failed, n_pages) in failures_and_sizes.items()
        for page in range(n_pages)
    ]
    sources, texts = zip(*pages)
    passing_rows = (
        apply_host_rules(corpus(spark, texts, sources=sources))
        .filter("NOT base_failed")
        .collect()
    )

    assert {row.host for row in passing_rows if not row.kept} == {"spam.example"}
    assert not any(row.kept for row in passing_rows if row.host == "spam.example")
    rates = {row.host: row.host_rate for row in passing_rows}
    assert 0.17 < rates["new.example"] < 0.5 < rates["spam.example"] < 32 / 40


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts = spark.createDataFrame(
        zip(sizes.tolist(), failures.tolist()), ["n_docs", "n_failed"]
    )
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.08)


def test_extracts_host_from_urls_and_plain_names(spark):
    sources = ["HTTPS://WWW.Site.example:8080/a?b", " Crawl 7 ", "", None]
    hosts = (
        corpus(spark, [""] * 4, sources=sources)
        .select(extract_host("source"))
        .collect()
    )
    assert [host for (host,) in hosts] == ["site.example", "crawl 7", None, None]


def test_edge_case_rows_are_evaluated_on_text_only(odd_docs):
    rows = apply_host_rules(
        odd_docs.withColumns({"kept": lit("x"), "n_words": lit("x")})
    ).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert {name: row[name] for name in RULE_COUNT_COLUMNS} == plain_counts(
            row.text
        )
        assert (row.host, row.host_rate, row.kept) == (None, None, row.n_words >= 50)
        assert row.salt == row.given == row.failed == row["dotted.name"] == "mine"


@pytest.fixture(scope="module")
def mixed_hosts(spark):
    failures_and_sizes = {f"site{k}": (k % 3, 10) for k in range(20)}
    failures_and_sizes |= {
        "hub": (30, 600),
        "farm": (250, 300),
        "stubs": (18, 20),
        None: (5, 300),
    }
    pages = [
        (host, "too short" if page < n_failed else make_prose(60, page))
        for host, (n_failed, n_pages) in failures_and_sizes.items()
        for page in range(n_pages)
    ]
    sources, texts = zip(*pages)
    return corpus(spark, texts, sources=sources)


@pytest.mark.parametrize("max_broadcast", [1, 10, 1000])
def test_drop_failing_matches_host_verdicts(mixed_hosts, max_broadcast):
    filtered = drop_failing(mixed_hosts, max_broadcast=max_broadcast)
    expected = (
        apply_host_rules(mixed_hosts)
        .filter("kept")
        .select(mixed_hosts.columns)
        .collect()
    )
    assert sorted(filtered.collect()) == sorted(expected)
    assert {"hub", "farm", "stubs", None} & {row.source for row in expected} == {
        "hub",
        None,
    }
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered)


def test_drop_failing_avoids_host_skew_in_shuffle_join(spark, mixed_hosts):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        filtered = drop_failing(mixed_hosts, max_broadcast=10)
        partition_sizes = Counter(filtered.select(spark_partition_id()).collect())
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert len(partition_sizes) == 8
    assert max(partition_sizes.values()) < partition_sizes.total() / 5


def test_empty_corpus_returns_no_rows(no_docs):
    assert apply_host_rules(no_docs).collect() == drop_failing(no_docs).collect() == []
