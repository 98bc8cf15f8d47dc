"""Wu-Manber multi-pattern search for equal-length patterns over integer-encoded words."""

from dataclasses import dataclass

import numpy as np

from rowtide.llm.words import hash_windows

# The text is searched in segments of this many words, with all cursors advanced in one vectorized step.
SEGMENT_LENGTH = 256
SLOTS_PER_PATTERN = 16


@dataclass(frozen=True)
class WuManber:
    """A matcher whose patterns are the ``length``-word windows of ``source`` beginning at ``starts``."""

    source: np.ndarray
    length: int
    # Sorted by ``buckets``, so patterns with the same suffix hash are contiguous.
    starts: np.ndarray
    buckets: np.ndarray
    # Shift table, indexed by the hash of a window's last block: how far to advance without missing a match.
    shifts: np.ndarray

    @classmethod
    def build(cls, source: np.ndarray, starts: np.ndarray, length: int) -> "WuManber":
        block_size = _block(length)
        num_slots = 1 << (SLOTS_PER_PATTERN * len(starts)).bit_length()
        shifts = np.full(num_slots, min(length - block_size + 1, 255), np.uint8)
        for distance in reversed(range(min(length - block_size + 1, 255))):
            shifts[
                hash_windows(
                    source, starts + length - block_size - distance, block_size
                )
                & (num_slots - 1)
            ] = distance
        buckets = _bucket_hash(source, starts, length)
        order = np.argsort(buckets)
        return cls(source, length, starts[order], buckets[order], shifts)

    def _candidates(self, words: np.ndarray) -> np.ndarray:
        """Return the start positions of windows whose last block may match a pattern suffix."""
        block_size = _block(self.length)
        num_windows = len(words) - self.length + 1
        cursors = np.arange(0, num_windows, SEGMENT_LENGTH)
        segment_ends = np.minimum(cursors + SEGMENT_LENGTH, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            suffix_hashes = hash_windows(
                words, cursors + self.length - block_size, block_size
            )
            shift = self.shifts[suffix_hashes & (len(self.shifts) - 1)]
            candidates.append(cursors[shift == 0])
            cursors = cursors + np.maximum(shift, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]
        return np.concatenate(candidates)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each match in ``words`` and the start of its pattern in ``source``."""
        positions = self._candidates(words)
        bucket_hashes = _bucket_hash(words, positions, self.length)
        bucket_starts, bucket_ends = (
            np.searchsorted(self.buckets, bucket_hashes, side)
            for side in ("left", "right")
        )
        positions = np.repeat(positions, bucket_ends - bucket_starts)
        pattern_starts = self.starts[concat_ranges(bucket_starts, bucket_ends)]
        for offset in range(self.length):
            is_match = words[positions + offset] == self.source[pattern_starts + offset]
            positions = positions[is_match]
            pattern_starts = pattern_starts[is_match]
        return positions, pattern_starts


def _block(length: int) -> int:
    return min(3, (length + 1) // 2)


def _bucket_hash(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash each window's last block into the high 32 bits and its prefix into the low 32 to keep buckets small."""
    prefix_length = length - _block(length)
    return (
        hash_windows(words, starts + prefix_length, length - prefix_length) << 32
        | hash_windows(words, starts, prefix_length) >> 32
    )


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[starts[i], ends[i])`` into one array."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
