"""Pre-tokenization regex that splits text into the segments byte-level BPE encodes separately."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex
import tiktoken

# Split pattern used by the byte-level rank files. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _mismatched_code_points(category: str) -> np.ndarray:
    """Return the code points on which ``regex`` and tiktoken disagree for a Unicode category."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    # With a single-byte vocabulary, encoding returns exactly the bytes that the pattern matches.
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=category, mergeable_ranks=ranks, special_tokens={}
    )
    matched_chars = (
        bytes(encoding.encode_ordinary(all_chars)).decode(),
        "".join(regex.findall(f"{category}+", all_chars)),
    )
    return np.setxor1d(
        *(np.frombuffer(chars.encode("utf-32-le"), "<u4") for chars in matched_chars)
    )


@cache
def compatible_pattern() -> str:
    """Adapt ``SPLIT_PATTERN`` so that ``regex`` uses tiktoken's letter and number categories.

    The two libraries use different Unicode versions. Without this, a recently added character
    would get different token IDs in training than in a model served with tiktoken.
    """
    pattern = f"(?V1){SPLIT_PATTERN}"
    for category in (r"\p{L}", r"\p{N}"):
        if len(mismatched := _mismatched_code_points(category)):
            runs = np.split(mismatched, np.flatnonzero(np.diff(mismatched) > 1) + 1)
            ranges = "".join(rf"\U{run[0]:08X}-\U{run[-1]:08X}" for run in runs)
            # Check the overall bounds first so that common characters skip the per-range search.
            exceptions = rf"[\U{mismatched[0]:08X}-\U{mismatched[-1]:08X}&&[{ranges}]]"
            pattern = pattern.replace(category, f"[{category}~~{exceptions}]")
    return pattern
