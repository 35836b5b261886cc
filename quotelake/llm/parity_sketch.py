"""Parity sketches of the word shingles of a text.

A sketch is an array of 64-bit blocks. Each shingle is hashed to one block and XORed into it: it flips
one of the block's parity bits, and XORs its hash into the remaining bits. Shingles that two sets share
cancel out, so the Hamming distance of the parity bits, counting at least 1 for every block that
differs, never exceeds the size of the symmetric difference. By the pigeonhole principle, two sets that
differ in `d` shingles differ in at most `d` blocks.

Sets of similar size form a **band** and share a sketch length, which is somewhat larger than the maximum
symmetric difference between two similar sets in the band.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from quotelake.llm.hashing import ngram_hashes, mix64, run_starts, word_hashes

_PARITY_BITS = np.uint64(24)
_PARITY_MASK = np.uint64((1 << 24) - 1)
_HALF_BITS = np.uint64(32)
_BAND_GROWTH = 1.5
_BLOCKS_PER_DIFFERENCE = 1.25
_EXTRA_BLOCKS = 3


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if their sets of `words`-word shingles have a Jaccard index of `percent` or more."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word at least, and percent must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle size
        yields one shingle, and a text without words yields none.
        """
        words = text.lower().split()
        hashes = np.sort(
            ngram_hashes(word_hashes(words), max(1, min(self.words, len(words))))
        )
        return hashes[run_starts(hashes)]

    def allows(self, total_size, difference):
        """Return whether two sets with this combined size and symmetric `difference` meet the threshold."""
        return 100 * (total_size - difference) >= self.percent * (
            total_size + difference
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty sets from `shingles` meet the threshold."""
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return self.allows(
            len(left) + len(right), len(left) + len(right) - 2 * intersection_size
        )

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield each band in which a set of this size can have a match, with the maximum symmetric difference.

        A band is identified by its largest set size, and two sets are compared in the smaller set's band.
        """
        min_match_size = math.ceil(size * self.percent / 100)
        prev_band = 0
        while prev_band < size:
            band = max(prev_band + 1, int(prev_band * _BAND_GROWTH))
            if band >= min_match_size:
                yield band, self._max_difference(min(size, band))
            prev_band = band

    def sketch(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Build the sketch of a non-empty set. Each block has a unique seed, so its value also identifies its position."""
        num_blocks = (
            math.ceil(_BLOCKS_PER_DIFFERENCE * self._max_difference(band))
            + _EXTRA_BLOCKS
        )
        blocks = mix64(
            np.arange(num_blocks, dtype=np.uint64) | np.uint64(band) << _HALF_BITS
        )
        block_indices = ((shingles >> _HALF_BITS) * np.uint64(num_blocks)) >> _HALF_BITS
        xor_masks = (shingles << _PARITY_BITS) | (
            np.uint64(1) << (mix64(shingles) >> _HALF_BITS) % _PARITY_BITS
        )
        block_starts = run_starts(block_indices)
        blocks[block_indices[block_starts]] ^= np.bitwise_xor.reduceat(
            xor_masks, block_starts
        )
        return blocks

    def _max_difference(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent


def symmetric_difference_lower_bounds(
    sketch: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the size of the symmetric set difference between `sketch` and each row of `others`."""
    diff_bits = others ^ sketch
    return np.maximum(np.bitwise_count(diff_bits & _PARITY_MASK), diff_bits != 0).sum(
        axis=1, dtype=np.int64
    )
