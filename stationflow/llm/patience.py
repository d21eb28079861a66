"""Sequence alignment using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import pairwise, takewhile

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest subsequence with strictly increasing second elements by patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = [()]
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        chains[pile_idx + 1 : pile_idx + 2] = [(pair, chains[pile_idx])]
    reversed_pairs, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]


def lcs_length(left: Iterable[Hashable], right: Sequence[Hashable]) -> int:
    """Return the longest common subsequence length, an upper bound on any alignment's length.

    Uses the bit-parallel algorithm of Hyyrö (2004).
    """
    position_masks: dict[Hashable, int] = defaultdict(int)
    for position, item in enumerate(right):
        position_masks[item] |= 1 << position
    unmatched = full_mask = (1 << len(right)) - 1
    for item in left:
        matches = unmatched & position_masks[item]
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - unmatched.bit_count()


def _index_positions(
    items: Sequence[Hashable], span: range
) -> dict[Hashable, list[int]]:
    positions_by_item = defaultdict(list)
    for position in span:
        positions_by_item[items[position]].append(position)
    return positions_by_item


def _find_anchors(
    left: dict[Hashable, list[int]], right: dict[Hashable, list[int]]
) -> list[Pair]:
    """Return the longest ordered chain of matches between items that occur once on each side.

    Falls back to the least frequent shared items if none are unique.
    """
    pair_counts = {
        item: len(left[item]) * len(right[item]) for item in left.keys() & right.keys()
    }
    min_count = min(pair_counts.values(), default=0)
    rarest_items = (item for item, count in pair_counts.items() if count == min_count)
    pairs = [(i, j) for item in rarest_items for i in left[item] for j in right[item]]
    # Break ties by descending right position so that no left position is matched twice.
    return longest_increasing_subsequence(
        sorted(pairs, key=lambda pair: (pair[0], -pair[1]))
    )


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching items, strictly increasing on both sides.

    Finds anchors first and extends them while adjacent items match, then repeats the process on
    the remaining gaps.
    """

    def match_prefix(left_span: Iterable[int], right_span: Iterable[int]) -> list[Pair]:
        return sorted(
            takewhile(
                lambda pair: left[pair[0]] == right[pair[1]], zip(left_span, right_span)
            )
        )

    aligned: list[Pair] = []
    start, end = (-1, -1), (len(left), len(right))
    gaps = [(start, end)]
    while gaps:
        gap_start, gap_end = gaps.pop()
        left_span, right_span = (
            range(lower + 1, upper) for lower, upper in zip(gap_start, gap_end)
        )
        if left_span and right_span:
            matches = (
                (gap_start != start and match_prefix(left_span, right_span))
                or (
                    gap_end != end
                    and match_prefix(reversed(left_span), reversed(right_span))
                )
                or _find_anchors(
                    _index_positions(left, left_span),
                    _index_positions(right, right_span),
                )
            )
            aligned += matches
            gaps += pairwise([gap_start, *matches, gap_end]) if matches else ()
    return sorted(aligned)
