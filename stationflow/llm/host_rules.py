"""Document quality rules and host-level quality filtering.

If most of a host's documents fail the rules, the whole host is rejected, including the documents
that pass. Failure rates are shrunk towards a beta prior fitted across all hosts, so one or two bad
pages do not cause a host with a small sample size to be rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    try_parse_url,
    when,
)

from stationflow.llm.batches import map_texts
from stationflow.llm.carried import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    unpack_passthrough,
)
from stationflow.llm.lookup import salted_lookup
from stationflow.llm.text_statistics import RULE_COUNT_COLUMNS, rule_counts
from stationflow.scratch import materialize

# Bounds on the prior's effective sample size in documents, regardless of between-host variance.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1_000.0
MAX_BROADCAST_HOSTS = 100_000


@dataclass(frozen=True)
class Rules:
    """Document quality thresholds and the maximum smoothed failure rate allowed for a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_host_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return whether a document is too short or too repetitive, regardless of its host."""
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def counts_against_host(self) -> Column:
        is_symbol_heavy = 100 * col("n_symbols") > self.max_symbol_percent * col(
            "word_chars"
        )
        return self.base_failed() | is_symbol_heavy


def extract_host(source: Column | str) -> Column:
    """Return the URL host, or else the source, lowercased and without ``www.``; null if blank."""
    host = coalesce(try_parse_url(trim(source), lit("HOST")), trim(source))
    return nullif(regexp_replace(lower(host), r"^www\.", ""), lit(""))


def with_rule_counts(docs: DataFrame) -> DataFrame:
    """Add the exact counts used by the quality rules. All are 0 for null, empty or blank text.

    - ``n_words``: runs of characters other than ASCII whitespace.
    - ``word_chars``: code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words in a trigram that occurs at least twice in the text.
    """
    counts = map_texts(
        rule_counts, ", ".join(f"{name} long" for name in RULE_COUNT_COLUMNS), "text"
    )
    return docs.withColumns({name: counts[name] for name in RULE_COUNT_COLUMNS})


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit ``(alpha, beta)`` to per-host ``n_failed`` and ``n_docs`` by the method of moments.

    Overdispersion relative to the binomial gives the within-host correlation,
    ``1 / (alpha + beta + 1)``. Without overdispersion (e.g. a single host), the prior has maximum
    strength.
    """
    n = col("n_docs").cast("double")
    failed = col("n_failed").cast("double")
    agg_exprs = (
        count("*"),
        F.sum(n),
        F.sum(n * n),
        F.sum(failed),
        F.sum(failed * failed / n),
    )
    n_hosts, n_docs, n_squared, n_failed, weighted_squares = host_counts.agg(
        *agg_exprs
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failed / n_docs
    strength = _STRONGEST_PRIOR
    dispersion_scale = n_docs - n_squared / n_docs - (n_hosts - 1)
    if 0 < mean < 1 and dispersion_scale > 0:
        chi_squared = (weighted_squares - n_docs * mean**2) / (mean * (1 - mean))
        if (correlation := (chi_squared - (n_hosts - 1)) / dispersion_scale) > 0:
            strength = min(max(1 / correlation - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(rule_results: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Compute ``n_docs``, ``n_failed``, smoothed ``host_rate`` and ``host_rejected`` per ``host``.

    ``rule_results`` has ``host`` and ``failed`` for each document. A rate equal to the threshold
    passes.
    """
    host_counts = materialize(
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (host_counts.n_failed + alpha) / (host_counts.n_docs + alpha + beta)
    return host_counts.withColumns(
        {"host_rate": rate, "host_rejected": rate > rules.max_host_rate}
    )


def with_host_verdicts(
    docs_with_counts: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``host``, ``host_rate`` and ``host_rejected``.

    ``docs_with_counts`` is the output of ``with_rule_counts``. It is materialized once, so drop the
    text column first if the result does not need it. A document is kept unless it fails the base
    rules or its host is rejected. Documents without a source have a null host and rate, and only
    the base rules apply. All rows are counted, including duplicates and rows with a null id.
    """
    rule_results = materialize(
        pack_passthrough(
            docs_with_counts,
            "doc_id",
            extract_host("source").alias("host"),
            rules.base_failed().alias("base_failed"),
            rules.counts_against_host().alias("failed"),
        )
    )
    host_stats = evaluate_hosts(rule_results, rules)
    joined = salted_lookup(
        rule_results, host_stats, "host", n_rows="n_docs", deal_by="doc_id"
    )
    is_rejected = coalesce("host_rejected", lit(False))
    is_kept = ~joined.base_failed & ~is_rejected
    joined = joined.withColumns({"host_rejected": is_rejected, "kept": is_kept})
    return unpack_passthrough(
        joined, "base_failed", "kept", "host", "host_rate", "host_rejected"
    )


def _filter_accepted_hosts(
    df: DataFrame, host_stats: DataFrame, max_broadcast: int
) -> DataFrame:
    """Drop rows from rejected hosts, using at most one shuffle and avoiding hot keys.

    Fewer than ``max_broadcast`` hosts can each hold more than ``1 / max_broadcast`` of the rows.
    Their rejection flags are broadcast, and their rows are then salted by id in the anti join
    against the remaining rejected hosts.
    """
    n_docs, n_rejected = host_stats.agg(
        F.sum("n_docs"), count_if("host_rejected")
    ).first()
    if not n_rejected:
        return df
    is_large = host_stats.n_docs > n_docs / max_broadcast
    large_hosts = host_stats.filter(is_large).select("host", "host_rejected")
    rejected_hosts = host_stats.filter(~is_large & host_stats.host_rejected).selectExpr(
        "host", "0 AS salt"
    )
    is_resolved = isnull("host") | isnotnull("host_rejected")
    return (
        df.join(broadcast(large_hosts), "host", "left")
        .filter("host_rejected IS NOT TRUE")
        .withColumn("salt", when(is_resolved, F.hash("doc_id")).otherwise(0))
        .join(materialize(rejected_hosts), ["host", "salt"], "left_anti")
    )


def drop_failing(
    docs: DataFrame, rules: Rules = Rules(), max_broadcast: int = MAX_BROADCAST_HOSTS
) -> DataFrame:
    """Return the rows that ``with_host_verdicts`` marks as kept, with only the input columns.

    The text is scanned twice, once to score hosts and once to filter, and is never materialized.
    It is shuffled only if there are too many rejected hosts to broadcast. ``max_broadcast`` affects
    only the query plan.
    """
    docs_with_counts = with_rule_counts(
        pack_passthrough(docs, "doc_id", extract_host("source").alias("host"), "text")
    )
    rule_results = docs_with_counts.select(
        "host", rules.counts_against_host().alias("failed")
    )
    valid_docs = docs_with_counts.filter(~rules.base_failed()).select(
        PASSTHROUGH_COLUMN, "doc_id", "host"
    )
    return unpack_passthrough(
        _filter_accepted_hosts(
            valid_docs, evaluate_hosts(rule_results, rules), max_broadcast
        )
    )
