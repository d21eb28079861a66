"""License detection by patience alignment of texts against license templates.

The number of words shared by a text and a template is an upper bound on the alignment length. This
bound is checked first per text in NumPy, then per sliding window, and finally with word order taken
into account, so only passages that could reach the required coverage are aligned. No shuffle is
required.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, zeroifnull

from stationflow.llm import ragged
from stationflow.llm.batches import map_texts
from stationflow.llm.license_templates import TEMPLATES
from stationflow.llm.patience import align, lcs_length
from stationflow.llm.words import TokenizedTexts

_WORD = re.compile("[A-Za-z0-9]+")
# Lowercases ASCII alphanumeric bytes and maps all other bytes to spaces.
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
# Shorter templates require full coverage, since a single word can distinguish license versions.
_MIN_FUZZY_MATCH_WORDS = 16

_MATCHES_SCHEMA = "array<struct<license string, coverage double, start long, end long>>"
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class Template(NamedTuple):
    """A license text encoded as word codes. A passage must match at least ``needed`` in order."""

    license: str
    codes: list[int]
    needed: int

    @property
    def window(self) -> int:
        """The maximum passage length in words, allowing for insertions."""
        return len(self.codes) + max(4, len(self.codes) // 2)


class Passage(NamedTuple):
    """A span of words from ``first`` to ``last``, of which ``n_aligned`` match ``template``."""

    template: Template
    n_aligned: int
    first: int
    last: int

    def rank(self) -> tuple:
        """Return a sort key that orders passages by aligned minus missing words, highest first."""
        return (
            len(self.template.codes) - 2 * self.n_aligned,
            self.template.license,
            self.first,
        )


def _window_bounds(codes: np.ndarray, template: Template) -> Iterator[tuple[int, int]]:
    """Yield the upper bound on aligned words and the start of each window that could match."""
    unmatched = Counter(template.codes)
    positions = np.flatnonzero(np.isin(codes, template.codes)).tolist()
    hits = codes[positions].tolist()
    n_common = 0
    right = 0
    skip_until = 0
    valid_until = -1
    for left, (start, code) in enumerate(zip(positions, hits)):
        while right < len(positions) and positions[right] < start + template.window:
            n_common += unmatched[hits[right]] > 0
            unmatched[hits[right]] -= 1
            right += 1
        # Each word entering or leaving the window changes the LCS length by at most one, so
        # recompute it only when it may have crossed the threshold.
        if n_common >= template.needed and right >= skip_until:
            if left > valid_until:
                margin = lcs_length(hits[left:right], template.codes) - template.needed
                skip_until = right - margin
                valid_until = left + margin
            if left <= valid_until:
                yield n_common, start
        unmatched[code] += 1
        n_common -= unmatched[code] > 0


def _find_passages(codes: np.ndarray, template: Template) -> Iterator[Passage]:
    """Yield non-overlapping passages that match the template, best first.

    Windows enter a priority queue keyed by their upper bound and are requeued with their exact
    count after alignment, so a window is aligned only if it could still beat the best passage.
    """
    heap = [
        (-n_common, True, -start, 0)
        for n_common, start in _window_bounds(codes, template)
    ]
    heapq.heapify(heap)
    matched_mask = bytearray(len(codes))
    while heap:
        negated_count, is_upper_bound, negated_first, last = heapq.heappop(heap)
        first = -negated_first
        overlap_start = matched_mask.find(1, first, first + template.window)
        window_end = first + template.window if overlap_start < 0 else overlap_start
        if is_upper_bound and window_end - first >= template.needed:
            aligned = [
                first + offset
                for offset, _ in align(codes[first:window_end].tolist(), template.codes)
            ]
            if len(aligned) >= template.needed:
                heapq.heappush(heap, (-len(aligned), False, -aligned[0], aligned[-1]))
        elif not is_upper_bound and last < window_end:
            matched_mask[first : last + 1] = b"\1" * (last + 1 - first)
            yield Passage(template, -negated_count, first, last)


def _resolve_matches(text: bytes, passages: list[Passage]) -> list[dict]:
    """Resolve overlapping passages by rank and return the matches with character offsets."""
    spans = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
    matched_mask = np.zeros(len(spans), bool)
    matches = []
    for template, n_aligned, first, last in sorted(passages, key=Passage.rank):
        if not matched_mask[first : last + 1].any():
            matched_mask[first : last + 1] = True
            coverage = n_aligned / len(template.codes)
            values = template.license, coverage, spans[first][0], spans[last][1]
            matches.append(dict(zip(_MATCH_TYPE.names, values)))
    return matches


class LicenseScanner:
    """Scan batches of texts against templates given as ``(license, text)`` pairs."""

    def __init__(self, templates: Iterable[tuple[str, str]], min_coverage: float):
        word_to_code: dict[bytes, int] = {}
        self._templates = []
        for name, template_text in templates:
            words = template_text.encode().translate(_NORMALISATION_TABLE).split()
            if not words:
                raise ValueError(f"a template of {name} has no words")
            threshold = min_coverage if len(words) >= _MIN_FUZZY_MATCH_WORDS else 1
            codes = [word_to_code.setdefault(word, len(word_to_code)) for word in words]
            self._templates.append(
                Template(name, codes, max(1, math.ceil(threshold * len(words))))
            )
        self._vocabulary = pa.array(list(word_to_code), pa.binary())

    def license_matches(self, texts: pa.BinaryArray) -> pa.ListArray:
        normalised = np.frombuffer(
            ragged.flat_bytes(texts).tobytes().translate(_NORMALISATION_TABLE), np.uint8
        )
        words = TokenizedTexts.of(
            ragged.to_binary_array(normalised, ragged.offsets(texts))
        )
        code_lookup = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        codes = code_lookup[words.codes]
        counts = np.zeros((len(self._vocabulary), len(texts)), np.int32)
        np.add.at(counts, (codes[codes >= 0], words.rows[codes >= 0]), np.int32(1))

        passages_by_row: list[list[Passage]] = [[] for _ in range(len(texts))]
        for template in self._templates:
            template_codes, template_counts = np.unique(
                template.codes, return_counts=True
            )
            n_common = np.minimum(counts[template_codes], template_counts[:, None]).sum(
                axis=0
            )
            for row in np.flatnonzero(n_common >= template.needed):
                start, end = words.offsets[row : row + 2]
                passages_by_row[row] += _find_passages(codes[start:end], template)
        matches = [
            passages and _resolve_matches(text.as_py(), passages)
            for text, passages in zip(texts, passages_by_row)
        ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))


def with_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``license_matches``, best first, and the top match's ``license`` and ``coverage``.

    Each match has a license, the fraction of template words matched in order, and zero-based
    ``start`` and ``end`` character offsets (end exclusive). Words are case-insensitive runs of
    ASCII letters and digits, so line breaks and comment markers are ignored. Templates under 16
    words require full coverage. Matches do not overlap, and ties go to the license that sorts
    first. Texts with no match, including null or empty ones, get a null license and a coverage of
    0. Every row is scanned independently, including duplicates.
    """
    matches = map_texts(
        LicenseScanner(templates, min_coverage).license_matches, _MATCHES_SCHEMA, "text"
    )
    best_match = get(matches, 0)
    return docs.withColumns(
        {
            "license": best_match["license"],
            "coverage": zeroifnull(best_match["coverage"]),
            "license_matches": matches,
        }
    )
