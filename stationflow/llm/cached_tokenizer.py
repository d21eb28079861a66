"""A Hugging Face ``tokenizers`` wrapper that caches ids, so most words are encoded only once."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stationflow.llm import ragged
from stationflow.llm.words import TokenizedTexts

# Size limit for each Python worker's cache of words and token ids. Entries are never evicted.
_MAX_CACHE_BYTES = 24 << 20
_ENCODE_BATCH_SIZE = 1_000
_PROBE_TEXT = " It's 12  o'clock,\tisn't it?\r\n\nCafé (open)\v- yes\f. "


class _WorkerState:
    """Per-worker tokenizer and word cache, reused across tasks."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: list[tuple[pa.BinaryArray, pa.BinaryArray]] = []
        self._room = _MAX_CACHE_BYTES

    def encode_texts(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        ids, offsets = array("I"), array("q", [0])
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            decoded = [text.decode(errors="replace") for text in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return ragged.to_binary_array(np.asarray(ids, "<u4"), offsets)

    def encode_distinct_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        cached_words = pa.chunked_array(
            [chunk for chunk, _ in self._remembered], pa.binary()
        )
        word_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[word_indices[word_indices >= 0]] = False

        hit_masks = np.split(
            word_indices >= 0, np.cumsum([len(ids) for _, ids in self._remembered])
        )
        cached_ids = [
            ids.filter(mask) for (_, ids), mask in zip(self._remembered, hit_masks)
        ]
        new_words = words.filter(is_new)
        new_ids = self.encode_texts(new_words)
        self._remember(new_words, new_ids)
        positions = np.concatenate(
            [word_indices[word_indices >= 0], np.flatnonzero(is_new)]
        )
        return pa.concat_arrays([*cached_ids, new_ids]).take(np.argsort(positions))

    def _remember(self, words: pa.BinaryArray, ids: pa.BinaryArray) -> None:
        # Count a minimum size per chunk to limit the number of cached chunks.
        n_bytes = max(words.nbytes + ids.nbytes, _MAX_CACHE_BYTES // 256)
        if len(words) and n_bytes <= self._room:
            self._remembered.append((words, ids))
            self._room -= n_bytes


_worker_state = lru_cache(maxsize=1)(_WorkerState)


class CachedTokenizer:
    """Encodes texts with a tokenizer loaded from a JSON file, without adding special tokens.

    If the tokenizer treats whitespace only as a separator, words are encoded individually and
    cached. Otherwise, whole texts are encoded. Executors need no access to the file.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        probes = pa.array([_PROBE_TEXT.encode(), *_PROBE_TEXT.encode().split()])
        text_ids, *word_ids = (
            _WorkerState(self._definition).encode_texts(probes).to_pylist()
        )
        self._by_word = text_ids == b"".join(word_ids)

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each text as little-endian unsigned 32-bit integers."""
        state = _worker_state(self._definition)
        if not self._by_word:
            return state.encode_texts(texts)
        words = TokenizedTexts.of(texts)
        encoded_words = state.encode_distinct_words(words.vocabulary)
        return ragged.concat_parts(encoded_words.take(words.codes), words.offsets)
