"""Batched computation of shingle sets and their MinHash signatures."""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from planlabel.llm.batches import (
    GOLDEN_GAMMA,
    hash_words,
    mix64,
    counts_to_offsets,
    expand_ranges,
    run_start_mask,
)


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings for near-duplicate detection.

    Each text is represented by its set of ASCII-lowercased word n-grams (shingles) of length ``shingle_words``. A
    shorter text has a single shingle containing all its words. Two texts are near duplicates if the Jaccard similarity
    of their sets is at least ``threshold``. A signature has enough bands of ``band_width`` MinHash values to keep the
    false negative rate at or below ``miss_rate`` for pairs exactly at the threshold. The rate is much lower for more
    similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_width: int = 6
    miss_rate: float = 1e-6
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_width) > 0
        ):
            raise ValueError(f"Impossible settings: {self}")

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands per signature."""
        band_mismatch_prob = 1 - self.threshold**self.band_width
        return next(
            count
            for count in itertools.count(1)
            if band_mismatch_prob**count <= self.miss_rate / 2
        )

    @property
    def size(self) -> int:
        """The number of MinHash values per signature."""
        return self.bands * self.band_width

    @cached_property
    def least_agreement(self) -> int:
        """A high-probability lower bound on the number of matching signature positions for a pair at the threshold."""
        size = self.size
        match_prob = Fraction(self.threshold).limit_denominator()
        binomial_pmf = (
            math.comb(size, count)
            * match_prob**count
            * (1 - match_prob) ** (size - count)
            for count in range(size + 1)
        )
        return next(
            count
            for count, cdf in enumerate(itertools.accumulate(binomial_pmf))
            if cdf > self.miss_rate / 2
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct 64-bit shingle hashes, and the per-text offsets into it."""
        word_hashes, offsets = hash_words(texts)
        word_counts = np.diff(offsets)
        pad_width = self.shingle_words - 1
        # Zero-pad each text so that a short text still produces one full shingle.
        padded_hashes = np.insert(word_hashes, offsets[1:].repeat(pad_width), 0)
        shingle_counts = np.maximum(word_counts - pad_width, word_counts > 0)
        text_indices, starts = expand_ranges(
            counts_to_offsets(word_counts + pad_width)[:-1], shingle_counts
        )
        hashes = np.zeros(len(starts), np.uint64)
        for word_offset in range(self.shingle_words):
            hashes = hashes * GOLDEN_GAMMA + padded_hashes[starts + word_offset]
        hashes = mix64(hashes)
        for start, stop in itertools.pairwise(counts_to_offsets(shingle_counts)):
            hashes[start:stop].sort()
        distinct_mask = run_start_mask(text_indices, hashes)
        return hashes[distinct_mask], counts_to_offsets(
            np.bincount(text_indices[distinct_mask], minlength=len(texts))
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of each shingle set as a row of bytes.

        The hash functions are Dietzfelbinger's universal multiply-add-shift family on 32-bit keys. Each minimum is
        rehashed and truncated to one byte (b-bit MinHash): equal minima still match, and unequal ones rarely collide.
        """
        multipliers, addends = np.random.default_rng(self.seed).integers(
            1 << 64, size=(2, self.size), dtype=np.uint64
        )
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        keys = hashes >> 32
        starts = offsets[nonempty_indices]
        values = np.empty_like(keys)
        min_hashes = np.zeros((self.size, len(offsets) - 1), np.uint64)
        for row, multiplier, addend in zip(
            min_hashes, multipliers, addends, strict=True
        ):
            np.multiply(keys, multiplier, out=values)
            values += addend
            row[nonempty_indices] = np.minimum.reduceat(values, starts) >> 32
        return mix64(min_hashes).astype(np.uint8).T
