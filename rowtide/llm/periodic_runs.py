"""Detect and collapse periodic runs (consecutively repeated word sequences) in degenerate text.

By the runs theorem (Bannai et al.), every run contains a period that is the longest Lyndon word
starting at its position, under either the symbol order or its reverse. Two candidates per position
are therefore enough. Each is extended in constant time, to the right using a suffix tree of the words
and to the left using one of the reversed words. Periods of any length are found, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.corpus import prevent_recomputation, with_struct_fields
from rowtide.llm.suffix_tree import SuffixTree
from rowtide.llm.words import (
    SPAN_FIELDS,
    Words,
    extend_hash,
    hash_windows,
    apply_text_udf,
)
from rowtide.llm.wu_manber import concat_ranges

MIN_WORDS = 6
MIN_REPEATS = 4
# Short passages are batched into suffix trees of about this many words. Longer passages are never split.
SUFFIX_TREE_WORDS = 1 << 14


def _next_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller value for each position, or ``len(values)`` if there is none."""
    values, next_smaller, stack = values.tolist(), [len(values)] * len(values), []
    for index, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            next_smaller[stack.pop()] = index
        stack.append(index)
    return np.array(next_smaller)


def find_maximal_repetitions(symbols: np.ndarray) -> np.ndarray:
    """Return sorted (start, smallest period, end) rows for all maximal repetitions, i.e. ranges that span
    at least two periods and cannot be extended. The first and last symbols must be unique sentinels.
    """
    size = len(symbols)
    forward_tree = SuffixTree.build(symbols)
    reverse_tree = SuffixTree.build(symbols[::-1])
    # The longest Lyndon word at a position ends where the next smaller suffix begins.
    root_end = np.concatenate(
        [
            _next_smaller_indices(rank)
            for rank in (forward_tree.rank, -forward_tree.rank)
        ]
    )
    root_start = np.tile(np.arange(size), 2)
    is_interior = (root_start > 0) & (root_end < size)
    root_start = root_start[is_interior]
    root_end = root_end[is_interior]
    left = reverse_tree.common_length(size - root_start, size - root_end)
    right = forward_tree.common_length(root_start, root_end)
    candidates = np.column_stack(
        [root_start - left, root_end - root_start, root_end + right]
    )
    return np.unique(candidates[left + right >= root_end - root_start], axis=0)


@dataclass(frozen=True)
class _RunFinder:
    min_words: int
    min_repeats: int
    screen: bool

    def _passages(self, words: Words, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of candidate word ranges, such that every run is contained in one.

        Within a run, any window of at most ``run_length - 2 * period + 1`` words occurs at least
        twice, so no run can contain a window that is unique within its text. Windows are compared
        by hash; collisions only add false positive candidates.
        """
        if not self.screen:
            return words.bounds[:-1], words.bounds[1:]
        width = min(
            max(self.min_words, self.min_repeats * period) - 2 * period + 1
            for period in range(1, self.min_words + 1)
        )
        starts = words.window_starts(width)
        hashes = extend_hash(hash_windows(ids, starts, width), words.owner[starts])
        sorted_hashes = np.sort(hashes)
        duplicate_hashes = pa.array(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        repeated_starts = starts[
            pc.is_in(hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
        ]
        # Offset by the text index so that consecutive windows are not merged across text boundaries.
        positions = repeated_starts + words.owner[repeated_starts]
        is_first = np.diff(positions, prepend=-2) > 1
        is_last = np.diff(positions, append=positions[-1:] + 2) > 1
        return repeated_starts[is_first], repeated_starts[is_last] + width

    def _runs(self, words: Words) -> np.ndarray:
        """Return sorted (start, period, end) rows, measured in words, for the runs in all texts."""
        ids = words.encode()[0]
        starts, ends = self._passages(words, ids)
        starts, ends = (
            offsets[ends - starts >= self.min_words] for offsets in (starts, ends)
        )
        tree_ids = (np.cumsum(ends - starts) - (ends - starts)) // SUFFIX_TREE_WORDS
        run_batches = [np.empty((0, 3), np.int64)]
        for tree_mask in (tree_ids == tree_id for tree_id in np.unique(tree_ids)):
            lengths = (ends - starts)[tree_mask]
            word_indices = np.insert(
                concat_ranges(starts[tree_mask], ends[tree_mask]),
                np.append(0, np.cumsum(lengths)),
                -1,
            )
            # Surround each passage with unique sentinels so that runs cannot cross passage boundaries.
            start, period, end = find_maximal_repetitions(
                np.where(
                    word_indices < 0, ~np.arange(len(word_indices)), ids[word_indices]
                )
            ).T
            runs = np.column_stack(
                [word_indices[start], period, word_indices[end - 1] + 1]
            )
            run_batches.append(
                runs[
                    end - start >= np.maximum(self.min_words, self.min_repeats * period)
                ]
            )
        return np.unique(np.concatenate(run_batches), axis=0)

    def describe(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's ``runs`` and its ``collapsed`` text with repeats removed (null if it has no runs)."""
        words = Words.split(texts)
        start, period, end = self._runs(words).T
        run_bounds = np.searchsorted(start, words.bounds)
        collapsed = [None] * len(texts)
        cut_ranges = np.column_stack(
            [words.ends[start + period - 1], words.ends[end - 1]]
        )
        for text_index in np.flatnonzero(np.diff(run_bounds)).tolist():
            segments = []
            cursor = words.text_starts[text_index]
            for cut_start, cut_end in sorted(
                cut_ranges[run_bounds[text_index] : run_bounds[text_index + 1]].tolist()
            ):
                segments.append(words.data[cursor:cut_start])
                cursor = max(cursor, cut_end)
            collapsed[text_index] = b"".join(
                [*segments, words.data[cursor : words.text_starts[text_index + 1] - 1]]
            )
        return {
            "runs": words.spans(start, end - 1, period=period),
            "collapsed": pa.array(collapsed, pa.string()),
        }


def find_periodic_runs(
    docs: DataFrame,
    *,
    text: str = "text",
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
    screen: bool = True,
) -> DataFrame:
    """Add ``runs`` and ``collapsed`` columns, replacing any existing columns with those names.

    Words are split on ASCII whitespace and compared exactly. A run is a sequence of at least
    ``min_words`` words that repeats its smallest ``period`` at least ``min_repeats`` times and
    cannot be extended in either direction. ``runs`` lists all of them, including nested and
    overlapping ones, ordered by start and then period, with word and code point offsets.
    ``collapsed`` is the text with every word after a run's first period removed, along with its
    preceding whitespace.

    With ``screen``, a prefilter excludes words that provably belong to no run (most of ordinary
    text) from the suffix trees. Without it, whole texts are indexed; the result is the same.

    Null or empty text has no runs and is returned unchanged. Rows are processed independently,
    including duplicates, and empty input gives empty output. Texts are never split across tasks; the
    longest repetitive passage uses about 0.5 KB of task memory per word.
    """
    if min_repeats < 2 or min_words < 1:
        raise ValueError("min_repeats must be at least 2, and min_words at least 1")
    fields = f"runs: array<struct<{SPAN_FIELDS}, period: bigint>>, collapsed: string"
    result = apply_text_udf(
        _RunFinder(min_words, min_repeats, screen).describe, fields, text
    )
    return with_struct_fields(
        docs,
        prevent_recomputation(
            result.withField("collapsed", F.coalesce(result["collapsed"], F.col(text)))
        ),
    )
