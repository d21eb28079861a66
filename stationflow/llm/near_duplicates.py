"""Near-duplicate document clustering using b-bit MinHash with full-text verification.

Documents with identical shingle sets are deduplicated first. Those that share a band are then
assigned to the same LSH *bucket*. The full list of pairs in a bucket is never materialized:

1. Each member is paired with the bucket's most central member. This resolves a bucket of near
   duplicates of any size with one pair per member.
2. If a bucket still spans several components, members that could link to another component are
   compared block by block. This covers all remaining pairs and emits only edges that merge
   components.

In both steps, the packed signatures select candidates and the full texts verify each edge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stationflow.llm.batches import make_arrow_udf, map_texts, utf8
from stationflow.llm.bbit_minhash import SKETCH_SCHEMA, BbitMinHash
from stationflow.llm.carried import pack_passthrough, unpack_passthrough
from stationflow.llm.lookup import salted_lookup
from stationflow.operators.components import connected_components
from stationflow.operators.ordered import keep_first_per_key
from stationflow.operators.skew import salted_join
from stationflow.scratch import Scratch, materialize

# Approximate number of documents on each side of a comparison task; fewer for long documents.
BLOCK_SIZE = 256
_SHINGLES_PER_BLOCK = 500_000
# Above this many blocks, comparing a member's signatures costs more than counting its shingles.
_LARGE_BUCKET_BLOCKS = 4


def _as_partner(df: DataFrame, column: str) -> DataFrame:
    return df.select(df.doc_id.alias("partner"), df[column].alias(f"partner_{column}"))


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _join_groups(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    count_col: str,
    scratch: Scratch,
    how: str = "inner",
) -> DataFrame:
    """Materialize ``groups`` and join them to their documents with a salted lookup."""
    return salted_lookup(
        df, scratch.keep(groups), key, count_col, "doc_id", how, scratch.keep
    )


def _replicate_blocks(
    left: DataFrame, n_left: Column, right: DataFrame, n_right: Column
) -> tuple[DataFrame, DataFrame]:
    """Hash both sides into blocks and replicate so each pair shares one ``row, column`` tile."""

    def replicate(
        df: DataFrame, axis: str, n_blocks: Column, other_axis: str, n_replicas: Column
    ) -> DataFrame:
        blocked = df.withColumn(axis, pmod(xxhash64("doc_id"), n_blocks))
        return blocked.withColumn(other_axis, explode(sequence(lit(0), n_replicas - 1)))

    return (
        replicate(left, "row", n_left, "column", n_right),
        replicate(right, "column", n_right, "row", n_left),
    )


@dataclass(frozen=True)
class _LinkSearch:
    """Similarity search over distinct shingle ``sets``; ``texts`` covers those sharing a bucket."""

    minhash: BbitMinHash
    block: int
    scratch: Scratch
    sets: DataFrame
    texts: DataFrame

    def roots(self, members: DataFrame, known_edges: DataFrame) -> DataFrame:
        """Map each linked ``node`` to its ``root``, the minimum id in its connected component."""
        materializer = self.scratch.keep
        centre_pairs = self._promising(members.select("doc_id", "partner").distinct())
        roots = connected_components(
            self._confirmed(centre_pairs).union(known_edges), materializer
        )

        members_to_recheck = members.filter("n_members > 2").select("bucket", "doc_id")
        unresolved = self._with_shared_count(
            self._in_mixed_buckets(members_to_recheck, roots)
        )
        candidates = materializer(self._suspects(unresolved))
        if candidates.isEmpty():
            return roots
        edges = materializer(self._merging_links(candidates))
        return (
            roots
            if edges.isEmpty()
            else connected_components(edges.union(roots), materializer)
        )

    def _promising(self, pairs: DataFrame) -> DataFrame:
        materializer = self.scratch.keep
        signatures = self.sets.select("doc_id", "signature")
        estimate = self.minhash.estimate(col("signature"), col("partner_signature"))
        return materializer(
            salted_join(
                materializer(pairs),
                _as_partner(signatures, "signature"),
                "partner",
                keep=materializer,
            )
            .join(signatures, "doc_id")
            .filter(estimate >= self.minhash.least_estimate)
            .select("doc_id", "partner")
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        partner_texts = _as_partner(self.texts, "text")
        return (
            salted_join(
                pairs, partner_texts, "partner", self.block, keep=self.scratch.keep
            )
            .join(self.texts, "doc_id")
            .filter(
                make_arrow_udf(self.minhash.are_linked, "boolean")(
                    "text", "partner_text"
                )
            )
            .select("doc_id", "partner")
        )

    def _in_mixed_buckets(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Return members of buckets that span several components, with the largest as ``main``."""
        members = self.scratch.keep(_with_component(members, roots))
        mixed_buckets = (
            members.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                max_by("component", struct("count", "component")).alias("main"),
                F.sum("count").alias("n_members"),
                (F.sum("count") - F.max("count")).alias("n_others"),
            )
            .filter("n_others > 0")
        )
        joined = _join_groups(
            members, mixed_buckets, "bucket", "n_members", self.scratch
        )
        sketches = self.sets.select("doc_id", "n_shingles", "signature")
        return self.scratch.keep(joined.join(sketches, "doc_id"))

    def _with_shared_count(self, members: DataFrame) -> DataFrame:
        """Add ``n_shared``, an upper bound on the shingles a member shares with another component.

        A passage quoted by many unrelated texts fills buckets with false-positive pairs. For these
        large buckets, shared shingles are counted in linear time, and members with too few to meet
        the similarity threshold are pruned before any pairwise comparison.
        """
        is_large_bucket = col("n_others") > _LARGE_BUCKET_BLOCKS * self.block
        n_shingles = col("n_shingles")
        if members.filter(is_large_bucket).isEmpty():
            return members.withColumn("n_shared", n_shingles)
        hashes = map_texts(self.minhash.shingle_hashes, "array<long>", "text")
        shingles = self.scratch.keep(
            members.filter(is_large_bucket)
            .select("doc_id", "component")
            .distinct()
            .join(self.texts, "doc_id")
            .select("doc_id", "component", explode_outer(hashes).alias("shingle"))
        )
        spans_components = (F.min("component") < F.max("component")).alias(
            "spans_groups"
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            spans_components, count("*").alias("n_uses")
        )
        shared_shingles = _join_groups(
            shingles,
            shingle_stats.filter("spans_groups"),
            "shingle",
            "n_uses",
            self.scratch,
        )
        shared_counts = shared_shingles.groupBy("doc_id").count()
        n_shared = when(is_large_bucket, zeroifnull("count")).otherwise(n_shingles)
        return self.scratch.keep(
            members.join(shared_counts, "doc_id", "left")
            .withColumn("n_shared", n_shared)
            .filter(100 * n_shared >= self.minhash.min_percent * n_shingles)
        )

    def _suspects(self, members: DataFrame) -> DataFrame:
        """Return members whose size and signature could match another component in their bucket.

        Members of the largest component are never compared with each other, and the semi join stops
        at a member's first candidate match in each tile.
        """
        doc = col("own")
        other_doc = col("other")
        min_percent = self.minhash.min_percent
        max_overlap = least(doc.n_shared, other_doc.n_shared)
        is_candidate = (
            (doc.component != other_doc.component)
            & (
                (100 + min_percent) * max_overlap
                >= min_percent * (doc.n_shingles + other_doc.n_shingles)
            )
            & (
                self.minhash.estimate(doc.signature, other_doc.signature)
                >= self.minhash.least_estimate
            )
        )
        member = struct(
            "main", "doc_id", "component", "n_shingles", "n_shared", "signature"
        )
        tile_keys = ["bucket", "row", "column"]

        def find_candidates(
            left_df: DataFrame,
            left_count_col: str,
            right_df: DataFrame,
            right_count_col: str,
        ) -> DataFrame:
            n_left, n_right = (
                ceil(col(name) / self.block)
                for name in (left_count_col, right_count_col)
            )
            left, right = (
                side.select(*tile_keys, member.alias(alias)).repartition(*tile_keys)
                for side, alias in zip(
                    _replicate_blocks(left_df, n_left, right_df, n_right),
                    ("own", "other"),
                )
            )
            same_tile = [expr(f"l.{name} = r.{name}") for name in tile_keys]
            return left.alias("l").join(
                right.alias("r"), [*same_tile, is_candidate], "left_semi"
            )

        other_members = members.filter("component <> main")
        main_members = members.filter("component = main")
        return (
            find_candidates(other_members, "n_others", members, "n_members")
            .union(
                find_candidates(main_members, "n_members", other_members, "n_others")
            )
            .select("own.main", "own.doc_id", "own.component", "own.n_shingles")
            .distinct()
        )

    def _merging_links(self, candidates: DataFrame) -> DataFrame:
        """Compare candidate texts once per ``main`` component, across all of its buckets."""

        def count_blocks(condition: Column) -> Column:
            n_shingles = F.sum(when(condition, col("n_shingles")))
            n_docs = count_if(condition)
            target_blocks = greatest(
                n_docs / self.block, n_shingles / _SHINGLES_PER_BLOCK
            )
            return least(ceil(target_blocks), n_docs)

        is_non_main = col("component") != col("main")
        sizes = candidates.groupBy("main").agg(
            count("*").alias("n_suspects"),
            count_blocks(is_non_main).alias("n_left"),
            count_blocks(lit(True)).alias("n_right"),
        )
        joined = salted_lookup(
            candidates, self.scratch.keep(sizes), "main", "n_suspects", "doc_id"
        )
        docs = joined.join(self.texts, "doc_id")
        left, right = _replicate_blocks(
            docs.filter(is_non_main), col("n_left"), docs, col("n_right")
        )
        minhash = self.minhash
        return (
            left.withColumn("is_left", lit(True))
            .unionByName(right.withColumn("is_left", lit(False)))
            .select("main", "row", "column", "is_left", "component", "text")
            .groupBy("main", "row", "column")
            .applyInArrow(
                lambda tile: minhash.merging_links(tile), "doc_id long, partner long"
            )
        )


def _compute_sketches(docs: DataFrame, minhash: BbitMinHash) -> DataFrame:
    """Return each ``doc_id`` with its sketch. ``set_key`` is null for a null id or no shingles."""
    sketch = map_texts(minhash.sketch, SKETCH_SCHEMA, "text").alias("sketch")
    sketches = docs.select("doc_id", sketch).select("doc_id", "sketch.*")
    can_link = sketches.doc_id.isNotNull() & (sketches.n_shingles > 0)
    return sketches.withColumn("set_key", when(can_link, sketches.set_key))


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "bands", "signature")
    ]
    return (
        sketches.filter("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"), *sketch_aggs
        )
    )


def _bucket_members(shingle_sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``n_members`` for buckets with more than one member."""
    banded = shingle_sets.select("doc_id", explode("bands").alias("bucket"))
    bucket_sizes = banded.groupBy("bucket").agg(count("*").alias("n_members"))
    shared_buckets = bucket_sizes.filter("n_members > 1")
    return scratch.keep(
        _join_groups(banded, shared_buckets, "bucket", "n_members", scratch)
    )


def _pair_with_centre(
    members: DataFrame, centrality: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each bucket's non-centre members, with the centre as their ``partner``.

    The centre is the member with the highest ``company``, the total size of all its buckets. Among
    edited copies this is the least edited one, which the others are most similar to.
    """
    centre = max_by("doc_id", struct("company", "doc_id")).alias("partner")
    buckets = (
        members.join(centrality, "doc_id").groupBy("bucket", "n_members").agg(centre)
    )
    pairs = _join_groups(
        members.select("bucket", "doc_id"), buckets, "bucket", "n_members", scratch
    )
    return scratch.keep(pairs.filter("doc_id <> partner"))


def _duplicate_id_edges(sketches: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return edges from each duplicated id to the representatives of its rows' shingle sets."""
    duplicate_ids = sketches.groupBy("doc_id").count().filter("count > 1")
    representatives = shingle_sets.select(
        "set_key", shingle_sets.doc_id.alias("partner")
    )
    duplicate_id_rows = sketches.join(duplicate_ids, "doc_id", "left_semi")
    edges = duplicate_id_rows.join(representatives, "set_key").select(
        "doc_id", "partner"
    )
    return edges.limit(0) if duplicate_ids.isEmpty() else edges


def find_near_duplicates(
    docs: DataFrame, minhash: BbitMinHash = BbitMinHash(), block: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the connected component, and that document is kept. Words
    are split on ASCII whitespace, with A to Z lowercased. Null, empty or blank texts have no
    shingles and no edges. Rows with a null id also have no edges and are kept with a null
    component. Rows with the same id are treated as one document that can match on any of its texts.
    Other columns are ignored, and ``block`` affects only the query plan.
    """
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.keep(_compute_sketches(docs, minhash))
        shingle_sets = scratch.keep(_deduplicate_sketches(sketches))
        members = _bucket_members(shingle_sets, scratch)
        centrality = scratch.keep(
            members.groupBy("doc_id").agg(F.sum("n_members").alias("company"))
        )
        texts = docs.select("doc_id", utf8("text").alias("text"))
        texts = scratch.keep(texts.join(centrality, "doc_id", "left_semi").distinct())

        search = _LinkSearch(minhash, block, scratch, shingle_sets, texts)
        roots = search.roots(
            _pair_with_centre(members, centrality, scratch),
            _duplicate_id_edges(sketches, shingle_sets),
        )
        set_components = _with_component(shingle_sets, roots).select(
            "set_key", "n_copies", "component"
        )
        joined = _join_groups(
            sketches, set_components, "set_key", "n_copies", scratch, "left"
        )
        component = coalesce("component", "doc_id")
        is_kept = component.eqNullSafe(col("doc_id"))
        return materialize(
            joined.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, minhash: BbitMinHash = BbitMinHash()
) -> DataFrame:
    """Return one document per near-duplicate cluster, with all input columns.

    If several rows share the retained id, the one whose text sorts last is kept. All rows with a
    null id are kept.
    """
    results_by_id = find_near_duplicates(docs, minhash).groupBy("doc_id")
    id_stats = results_by_id.agg(
        every("kept").alias("kept"), count("*").alias("n_rows")
    )
    # Most documents are kept and have one row, so dropped or duplicated ids make the smaller join.
    flagged_ids = materialize(
        id_stats.filter("doc_id IS NOT NULL AND (n_rows > 1 OR NOT kept)")
    )
    packed = pack_passthrough(docs, "doc_id")
    unique_docs = packed.join(flagged_ids.select("doc_id"), "doc_id", "left_anti")
    duplicate_ids = flagged_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unpack_passthrough(unique_docs)
    duplicate_id_rows = pack_passthrough(docs, "doc_id", "text").join(
        duplicate_ids, "doc_id", "left_semi"
    )
    deduplicated = keep_first_per_key(
        duplicate_id_rows, ["doc_id"], [desc("text")]
    ).drop("text")
    return unpack_passthrough(unique_docs.unionByName(deduplicated))
