"""Shingle sets, bottom-k sketches and near-duplicate matching within a bounded block of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidetable.llm.batches import (
    TokenizedTexts,
    byte_slices,
    expand_segments,
    lengths_to_offsets,
    split_words,
)

# Fibonacci hashing constant: an odd number near 2**64 / golden ratio, which mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: the shingle sets' Jaccard similarity is at least ``threshold``.

    Shingles are n-grams of ``shingle_words`` words, with ASCII letters lowercased. A shorter text
    has one shingle, and a text without words has none. A sketch holds the ``sketch_size`` smallest
    hashes of a shingle set. Sketches are only used to prune pairs, with a false negative
    probability of at most ``miss_rate`` for a pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-8

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and miss_rate must be shares, and shingles need a word."
            )
        if self.min_matches < 1:
            raise ValueError("This threshold and miss_rate need a larger sketch_size.")

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def min_matches(self) -> int:
        """The minimum number of their union's bottom-k hashes that a candidate pair must share."""
        k, p = self.sketch_size, self.ratio
        binomial_pmf = (comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def matches_needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return ``min_matches``, or fewer for small sets that fit entirely in their sketches."""
        min_overlap = -(-sizes * self.ratio.numerator // self.ratio.denominator)
        return np.minimum(self.min_matches, min_overlap)

    def hashed_sets(
        self, texts: pa.Array, max_hashes: int | None = None
    ) -> tuple[list, pa.Array]:
        """Return each text's shingle set size and ascending hashes, up to ``max_hashes`` if set."""
        shingle_sets = _ShingledTexts(texts, self.shingle_words).hashed_sets()
        truncated = [hashes[:max_hashes] for hashes in shingle_sets]
        hash_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, truncated))), np.concatenate(truncated)
        )
        return list(map(len, shingle_sets)), hash_lists

    def sketches(self, texts: pa.Array) -> tuple[list, pa.Array]:
        """Return each text's shingle set size and bottom-k sketch."""
        return self.hashed_sets(texts, self.sketch_size)

    def merge_linked(
        self, texts: pa.Array, labels: np.ndarray, probe_mask: np.ndarray
    ) -> np.ndarray:
        """Return ``labels`` with the clusters of near duplicates merged under their smallest label.

        Texts in ``probe_mask`` are compared with the other texts, or with each other if every text
        is a probe. Pairs that already share a label are skipped, since merging them is a no-op.
        """
        shingled = _ShingledTexts(texts, self.shingle_words)
        index = _SketchIndex(
            [hashes[: self.sketch_size] for hashes in shingled.hashed_sets()]
        )
        shingle_sets = shingled.exact_sets()
        in_probe = np.zeros(shingled.offsets[-1], bool)
        labels = labels.copy()
        is_target = np.ones(len(texts), bool) if probe_mask.all() else ~probe_mask
        for probe in np.flatnonzero(probe_mask):
            is_target[probe] = False
            eligible_mask = is_target & (labels != labels[probe])
            if not eligible_mask.any():
                continue
            in_probe[shingle_sets[probe]] = True
            for candidate in self._likely_partners(
                index, probe, eligible_mask
            ).tolist():
                if labels[candidate] == labels[probe]:
                    continue
                intersection_size = int(
                    np.count_nonzero(in_probe[shingle_sets[candidate]])
                )
                union_size = (
                    len(shingle_sets[probe])
                    + len(shingle_sets[candidate])
                    - intersection_size
                )
                if (
                    intersection_size * self.ratio.denominator
                    >= union_size * self.ratio.numerator
                ):
                    min_label, max_label = sorted((labels[probe], labels[candidate]))
                    labels[labels == max_label] = min_label
            in_probe[shingle_sets[probe]] = False
        return labels

    def _likely_partners(
        self, index: _SketchIndex, probe: int, eligible_mask: np.ndarray
    ) -> np.ndarray:
        overlaps = index.overlaps(probe)
        candidates = np.flatnonzero(
            eligible_mask & (overlaps >= self.matches_needed(index.sizes[probe]))
        )
        union_sizes = (
            index.sizes[probe] + index.sizes[candidates] - overlaps[candidates]
        )
        matches = index.union_matches(probe, candidates, self.sketch_size)
        return candidates[
            matches >= self.matches_needed(np.minimum(union_sizes, self.sketch_size))
        ]


class _ShingledTexts:
    """Shingles for a batch of texts, including duplicates. Text ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array, width: int):
        self.words: TokenizedTexts = split_words(pc.ascii_lower(texts))
        self.width = width
        lengths = np.diff(self.words.offsets)
        # Pad short texts to one full shingle with an out-of-vocabulary code.
        pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        pad_positions = np.repeat(self.words.offsets[1:], pad_lengths)
        self.codes = np.insert(
            self.words.codes, pad_positions, len(self.words.distinct)
        )
        self.offsets = lengths_to_offsets(lengths + pad_lengths)

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, stable across batches."""
        vocabulary = self.words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*vocabulary.tolist(), b""]), np.uint64
        )
        hashes = np.zeros(max(len(self.codes) - self.width + 1, 0), np.uint64)
        for column in self._columns(word_hashes[self.codes]):
            hashes += column
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return self._sets(hashes.view(np.int64))

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as collision-free, dictionary-encoded IDs."""
        ngrams = np.stack(list(self._columns(self.codes)), axis=1)
        shingles = byte_slices(
            ngrams.ravel(), np.arange(len(ngrams) + 1) * self.width * ngrams.itemsize
        )
        return self._sets(
            shingles.dictionary_encode().indices.to_numpy().astype(np.intp)
        )

    def _columns(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the first word of every n-gram, then the second word, and so on."""
        num_ngrams = max(len(values) - self.width + 1, 0)
        return (values[offset : offset + num_ngrams] for offset in range(self.width))

    def _sets(self, shingles: np.ndarray) -> list[np.ndarray]:
        shingle_sets = []
        for start, end in pairwise(self.offsets.tolist()):
            text_shingles = np.sort(shingles[start : max(end - self.width + 1, start)])
            is_duplicate = text_shingles[1:] == text_shingles[:-1]
            shingle_sets.append(
                text_shingles[np.append(True, ~is_duplicate)]
                if is_duplicate.any()
                else text_shingles
            )
        return shingle_sets


class _SketchIndex:
    """Inverted index from each hash to the posting list of sketches that contain it."""

    def __init__(self, sketches: list[np.ndarray]):
        self.sizes = np.array([len(sketch) for sketch in sketches])
        sketch_ids, positions = expand_segments(self.sizes)
        _, hash_ids, self.lengths = np.unique(
            np.concatenate(sketches), return_inverse=True, return_counts=True
        )
        self.members = sketch_ids[np.argsort(hash_ids, kind="stable")]
        self.starts = lengths_to_offsets(self.lengths)
        # Store each sketch as a row of hash IDs, which sort in the same order as the hashes.
        self.rows = np.full((len(sketches), self.sizes.max()), -1)
        self.rows[sketch_ids, positions] = hash_ids

    def overlaps(self, probe: int) -> np.ndarray:
        """Count the hashes that each sketch shares with the ``probe`` sketch."""
        hash_ids = self.rows[probe, : self.sizes[probe]]
        list_indices, positions = expand_segments(self.lengths[hash_ids])
        return np.bincount(
            self.members[self.starts[hash_ids][list_indices] + positions],
            minlength=len(self.rows),
        )

    def union_matches(self, probe: int, candidates: np.ndarray, k: int) -> np.ndarray:
        """Count shared hashes among the ``k`` smallest in each candidate's union with ``probe``."""
        rank_in_probe = np.zeros(len(self.lengths) + 1, np.int32)
        rank_in_probe[self.rows[probe, : self.sizes[probe]]] = (
            np.arange(self.sizes[probe]) + 1
        )
        ranks = rank_in_probe[self.rows[candidates]]
        in_both = ranks > 0
        rank_in_union = np.arange(ranks.shape[1]) + ranks - in_both.cumsum(axis=1)
        return (in_both & (rank_in_union < k)).sum(axis=1)
