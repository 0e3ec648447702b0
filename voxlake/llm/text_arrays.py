"""Whole-batch word and token arrays for tasks that receive Arrow batches of texts.

A word is a run of characters other than ASCII white space. Words are kept as
one flat array per batch with document offsets, so hashing, shingling and
tokenizing work on arrays instead of on one text at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
MIX = np.uint64(0x9E3779B97F4A7C15)


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text",
                  max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` at most (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes of all words in order, document offsets into them, and the distinct words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = lists.flatten()
    offsets -= offsets[0]
    full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not full.all():
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        words = words.filter(pa.array(full))
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), offsets, coded.dictionary


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are usable as hashes."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each distinct word, the same in every process."""
    if not len(vocabulary):
        return np.zeros(0, np.uint64)
    raw = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(np.asarray(raw, dtype=object), categorize=False)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words of each document; a shorter document gives one run of all its words."""
    lengths = np.diff(offsets)
    counts = np.where(lengths == 0, 0, np.maximum(1, lengths - size + 1))
    out = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    total = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        part = padded[starts + k]
        if k:
            part = np.where(starts + k < ends, part, np.uint64(0))
        total = mixed(total * MIX + part)
    return total, out


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder``, by default the folder in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Token ids of whole texts from a vocabulary whose tokens never cross white space.

    Each distinct word is tokenized once and remembered, so a batch costs one
    look-up per word. Memory is bounded: after ``remember`` words the store
    starts anew.
    """

    MARK = "|"  # a single token of its own when white space surrounds it

    def __init__(self, path: str, remember: int = 1_500_000):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.mark = self._ids(self.MARK)[0]
        self.end_marks = {c: int(self._ids(c)[0]) for c in ".,;:!?"}
        self.remember = remember
        self._forget()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.flat = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Tokenize new words: ASCII letters with at most one end mark straight by the model, the rest as texts."""
        sizes, simple, plain, rest = [], [], [], []
        ids: list[int] = []
        for word in words:
            end = self.end_marks.get(word[-1])
            core = word if end is None else word[:-1]
            if core.isascii() and core.isalpha():
                before = len(ids)
                ids.extend([t.id for t in self.model.tokenize(core.lower())])
                if end is not None:
                    ids.append(end)
                simple.append(word)
                sizes.append(len(ids) - before)
            else:
                (rest if self.MARK in word else plain).append(word)
        parts, sizes = [np.array(ids, np.uint32)], [np.array(sizes, np.int64)]
        for a in range(0, len(plain), 50_000):
            ids = self._ids(f" {self.MARK} ".join(plain[a:a + 50_000]) + f" {self.MARK}")
            marks = np.flatnonzero(ids == self.mark)
            parts.append(ids[ids != self.mark])
            sizes.append(np.diff(marks, prepend=-1) - 1)
        for word in rest:
            parts.append(self._ids(word))
            sizes.append(np.array([len(parts[-1])]))
        self.place.update(zip(simple + plain + rest, range(len(self.place), len(self.place) + len(words))))
        self.flat = np.concatenate([self.flat, *parts])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def places(self, vocabulary: pa.Array) -> np.ndarray:
        """Where each distinct word's ids lie in ``flat``: numbers into ``ends``."""
        words = vocabulary.to_pylist()
        if len(self.place) > self.remember:
            self._forget()
        new = [w for w in words if w not in self.place]
        if new:
            self._learn(new)
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def counts(self, vocabulary: pa.Array) -> np.ndarray:
        """The number of tokens of each distinct word."""
        at = self.places(vocabulary)
        return self.ends[at + 1] - self.ends[at]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a batch in order, and document offsets into them."""
        codes, offsets, vocabulary = split_words(texts)
        at = self.places(vocabulary)
        counts = (self.ends[at + 1] - self.ends[at])[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        index = np.arange(ends[-1]) + np.repeat(self.ends[at][codes] - ends[:-1], counts)
        return self.flat[index], ends[offsets]
