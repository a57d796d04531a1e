"""Word shingling and circulant MinHash signatures for a single text (Li and Li, 2022)."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loanlens.llm.texts import hash_windows, hash_words

# Signatures are computed in batches of this many shingles to limit memory use on long texts.
_SHINGLE_BATCH_SIZE = 256


@lru_cache(maxsize=1)
def _build_random_tables(
    seed: int, universe: int, coordinates: int
) -> tuple[np.ndarray, ...]:
    """Build the initial permutation, circular shifts of the second, and the band hash weights."""
    rng = np.random.default_rng(seed)
    initial_perm = rng.permutation(np.arange(universe, dtype=np.int32))
    circulant_perm = rng.permutation(np.arange(universe, dtype=np.int32))
    shifts = sliding_window_view(
        np.append(circulant_perm, circulant_perm[: coordinates - 1]), coordinates
    )
    return initial_perm, shifts, rng.integers(2**64, size=coordinates, dtype=np.uint64)


@dataclass(frozen=True)
class CirculantMinHash:
    """Near-duplicate detection using circulant MinHash and LSH banding.

    Text is split on ASCII whitespace, and only A to Z are lowercased. With the defaults, a pair
    exactly at the threshold has a 2 in a million probability of sharing no band.

    Attributes:
        shingle_words: Words per shingle. A shorter text with at least one word is one shingle.
        min_percent: Minimum Jaccard similarity of the shingle sets, in percent.
        bands: Number of LSH bands.
        band_rows: Number of signature coordinates per band.
        universe_bits: Shingles are hashed to ``2**universe_bits`` positions before permutation.
        seed: Random seed for both permutations.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_rows: int = 5
    universe_bits: int = 21
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be 1 to 100")

    def _words(self, text: str) -> tuple[list[bytes], int]:
        words = text.encode().lower().split()
        return words, max(1, min(len(words), self.shingle_words))

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the distinct word shingles of the text."""
        words, width = self._words(text)
        return set(zip(*(words[offset:] for offset in range(width))))

    def shingle_hashes(self, text: str) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes."""
        words, width = self._words(text)
        hashes = np.sort(hash_windows(hash_words(words), "1" * width))
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def are_similar(self, left: set, right: set) -> bool:
        """Check two non-empty shingle sets against the Jaccard threshold in exact arithmetic."""
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.min_percent * (
            len(left) + len(right) - intersection_size
        )

    def _tables(self) -> tuple[np.ndarray, ...]:
        return _build_random_tables(
            self.seed, 2**self.universe_bits, self.bands * self.band_rows
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the signature; coordinate k is the minimum permuted position under shift k."""
        initial_perm, shifts, _ = self._tables()
        positions = initial_perm[hashes >> np.uint64(64 - self.universe_bits)]
        batch_starts = range(0, len(positions), _SHINGLE_BATCH_SIZE)
        batch_minima = [
            shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0)
            for start in batch_starts
        ]
        return np.minimum.reduce(batch_minima)

    def sketch(self, text: str) -> tuple[int, np.ndarray]:
        """Return the shingle count and each band's LSH bucket (none if the text has no words)."""
        hashes = self.shingle_hashes(text)
        if not len(hashes):
            return 0, hashes.view(np.int64)
        weighted = (self.signature(hashes) + 1).astype(np.uint64) * self._tables()[2]
        return len(hashes), weighted.reshape(self.bands, -1).sum(axis=1).view(np.int64)
