"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Sets are grouped into bands by size. Each band splits the shingle hash space into partitions, and
each partition into `parts` parts. A signature hashes a set's shingles in all but `tolerated` parts
of one partition, so two sets share a signature for that partition unless more than `tolerated`
parts differ. Each set emits signatures for enough partitions that its differences from a similar
set cannot cause all of them to mismatch.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import combinations

import numpy as np
from xxhash import xxh3_64_intdigest

from rotorlake.llm import arrays


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the word n-grams in `text`, lower-casing A-Z.

    A text with fewer than `shingle_size` words has one shingle, and a text with no words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_size, len(hashes))
    shingles = hashes[: len(hashes) - width + 1]
    for offset in range(1, width):
        shingles = (shingles ^ (shingles >> 29)) * arrays.GOLDEN_GAMMA
        shingles += hashes[offset : offset + len(shingles)]
    shingles.sort()
    return shingles[arrays.run_starts(shingles)]


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme in which sets with Jaccard similarity >= `threshold` always collide."""

    threshold: Fraction
    parts: int = 3
    tolerated: int = 1
    _layouts: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.tolerated < self.parts):
            raise ValueError("threshold must be in (0, 1], and tolerated below parts")

    def _distance(self, size: int) -> int:
        """Return the maximum Hamming distance between a set of this size and a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def _spare(self, size: int) -> int:
        return self._distance(size) * 3 // 10 + 1

    def _partitions(self, size: int) -> int:
        return (self._distance(size) + self._spare(size)) // (self.tolerated + 1) + 1

    def _layout(self, band_end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a band's part lower bounds, part subset masks and per-signature salts (cached)."""
        if band_end not in self._layouts:
            n_partitions = self._partitions(band_end)
            n_parts = n_partitions * self.parts
            bounds = np.arange(n_parts, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // n_parts
            )
            exclusions = combinations(range(self.parts), self.tolerated)
            masks = [
                [part not in excluded for part in range(self.parts)]
                for excluded in exclusions
            ]
            salts = arrays.hash64(
                (band_end << 32) + np.arange(n_partitions * len(masks))
            )
            self._layouts[band_end] = bounds, np.array(masks, np.uint64).T, salts
        return self._layouts[band_end]

    def sign(self, shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield `(band, spare, signatures)` for each size band that the set participates in.

        Two similar sets share more than `spare` signatures in the smaller set's band.
        """
        size = len(shingles)
        numerator, denominator = self.threshold.as_integer_ratio()
        min_match_size = -(-size * numerator // denominator)
        prefix_sums = np.zeros(size + 1, np.uint64)
        shingles.cumsum(out=prefix_sums[1:])
        band = 1
        while band <= size:
            band_end = band * 3 // 2 + 1
            if band_end > min_match_size:
                bounds, masks, salts = self._layout(band_end)
                boundary_sums = prefix_sums[
                    np.append(shingles.searchsorted(bounds), size)
                ]
                part_sums = (boundary_sums[1:] - boundary_sums[:-1]).reshape(
                    -1, self.parts
                )[: self._partitions(size)]
                signatures = (part_sums @ masks).ravel()
                signatures += salts[: len(signatures)]
                yield band, self._spare(max(band, min_match_size)), signatures.view(
                    np.int64
                )
            band = band_end
