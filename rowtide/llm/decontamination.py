"""Finding passages of benchmark items in a corpus, with Wu-Manber search over words.

The benchmark goes to the documents, which are read once and never shuffled. One too large for that
is cut into blocks of a bounded size, and the documents are read once for each, so that no task
ever holds more than one. In between only the hits are stored, under a digest of their text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.corpus import unpack_row
from rowtide.llm.words import (
    NON_ALPHANUMERIC,
    ROW_OVERHEAD_BYTES,
    SPAN_FIELDS,
    Words,
    apply_text_udf,
    sanitize_utf8,
)
from rowtide.llm.wu_manber import WuManber, concat_ranges
from rowtide.operators.rows import union_all
from rowtide.operators.skew import join_sparse
from rowtide.sources.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words is hit.
WORDS_PER_HIT = 20
BLOCK_BYTES = 8 << 20
MATCH_COLUMNS = ("spans", "item_ids")


@dataclass(frozen=True)
class _Block:
    """The windows of some benchmark items, ready to be searched for."""

    item_ids: pa.Array
    vocabulary: pa.Array
    # One search for each length, so that a short item does not shorten the shifts of all others.
    searches: tuple[WuManber, ...]
    # Sorted pairs of a window, known by its first start, and an item that has it.
    windows: np.ndarray
    items: np.ndarray

    @classmethod
    def build(
        cls, item_ids: list[str | None], texts: list[str], window_words: int
    ) -> "_Block":
        words = Words.split(
            pa.array(texts or [""], pa.string()), NON_ALPHANUMERIC, lower=True
        )
        ids, vocabulary = words.encode()
        source = ids.astype(np.int32)
        lengths = np.minimum(words.counts, window_words)
        searches, pairs = [], [np.empty((0, 2), np.int64)]
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = words.window_starts(length)
            starts = starts[lengths[words.owner[starts]] == length]
            contents = np.lib.stride_tricks.sliding_window_view(source, length)[starts]
            as_bytes = contents.view(f"V{source.itemsize * length}").ravel()
            _, first, same_as = np.unique(
                as_bytes, return_index=True, return_inverse=True
            )
            searches.append(WuManber.build(source, starts[first], length))
            pairs.append(np.column_stack([starts[first][same_as], words.owner[starts]]))
        windows, items = np.unique(np.concatenate(pairs), axis=0).T
        return cls(
            pa.array(item_ids, pa.string()), vocabulary, tuple(searches), windows, items
        )

    def _search(self, texts: pa.Array) -> dict[str, pa.Array]:
        words = Words.split(texts, NON_ALPHANUMERIC, lower=True)
        ids = pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        depth = np.zeros(len(ids) + 1, np.int64)
        seen = [np.empty((0, 2), np.int64)]
        for search in self.searches:
            at, window = search.find(ids)
            inside = words.owner[at] == words.owner[at + search.length - 1]
            at, window = at[inside], window[inside]
            depth[at] += 1
            depth[at + search.length] -= 1
            seen.append(np.column_stack([words.owner[at], window]))
        hit = np.flatnonzero(np.cumsum(depth))
        # Adding the text's number breaks a run of hits where one text ends and the next begins.
        place = hit + words.owner[hit]
        first = hit[np.diff(place, prepend=-2) > 1]
        last = hit[np.diff(place, append=place[-1:] + 2) > 1]

        owner, window = np.unique(np.concatenate(seen), axis=0).T
        begin, end = (
            np.searchsorted(self.windows, window, side) for side in ("left", "right")
        )
        listed = np.column_stack(
            [np.repeat(owner, end - begin), self.items[concat_ranges(begin, end)]]
        )
        owner, item = np.unique(listed, axis=0).T
        item_ids = words.lists(owner, self.item_ids.take(item))
        return {
            "n_words": words.counts,
            "spans": words.spans(first, last),
            "item_ids": item_ids,
        }

    def search(self, text: Column) -> Column:
        fields = f"n_words: bigint, spans: array<struct<{SPAN_FIELDS}>>, item_ids: array<string>"
        return apply_text_udf(self._search, fields, text)


def _split_into_blocks(
    items: DataFrame, window_words: int, block_bytes: int
) -> Iterator[_Block]:
    """The items in blocks of ``block_bytes`` and one item at most; always at least one block."""
    item_ids, texts, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        if size >= block_bytes:
            yield _Block.build(item_ids, texts, window_words)
            item_ids, texts, size = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        size += len(text.encode()) + ROW_OVERHEAD_BYTES
    yield _Block.build(item_ids, texts, window_words)


def _count_covered_words(spans: Column) -> Column:
    """How many words lie in the sorted ``spans``, which overlap if they come from several blocks."""

    def add(so_far: Column, span: Column) -> Column:
        reach = F.greatest(so_far["reach"], span["end_word"])
        new = reach - F.greatest(so_far["reach"], span["start_word"])
        return F.struct((so_far["words"] + new).alias("words"), reach.alias("reach"))

    nothing = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(nothing.alias("words"), nothing.alias("reach")), add
    )["words"]


def _with_block_matches(rows: DataFrame, block: _Block) -> DataFrame:
    # Without the explode, a filter on the result would be given a search of its own.
    return rows.select("*", F.inline(F.array(block.search(F.col("text")))))


def _join_previous_matches(rows: DataFrame, earlier: list[DataFrame]) -> DataFrame:
    """Each row with what the ``earlier`` blocks found in its text, or with nulls."""
    lists = (
        F.flatten(F.collect_list(name)).alias(f"earlier_{name}")
        for name in MATCH_COLUMNS
    )
    found, seen = materialize_with_metrics(
        union_all(earlier).groupBy("digest").agg(*lists)
    )
    return join_sparse(rows, found, ["digest"], "left", count=seen["rows"])


def _flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str,
    window_words: int,
    words_per_hit: int,
    block_bytes: int,
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_utf8("text").alias("text")
    )
    digest = F.unhex(F.sha2(F.col(text).cast("string"), 256))
    rows = docs.select(
        F.struct("*").alias("row"), F.col(text).alias("text"), digest.alias("digest")
    )
    blocks = _split_into_blocks(items.dropna(subset="text"), window_words, block_bytes)
    earlier = []
    block = next(blocks)
    for following in blocks:
        hits = _with_block_matches(rows, block).filter(F.size("spans") > 0)
        earlier.append(materialize(hits.select("digest", *MATCH_COLUMNS).distinct()))
        block = following
    rows = _with_block_matches(
        _join_previous_matches(rows, earlier) if earlier else rows, block
    )
    if earlier:
        rows = rows.withColumns(
            {
                name: F.coalesce(F.concat(f"earlier_{name}", name), name)
                for name in MATCH_COLUMNS
            }
        )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    rows = rows.withColumns({"spans": F.sort_array("spans"), "item_ids": item_ids})
    rows = rows.withColumn("n_hit", _count_covered_words(F.col("spans")))
    hits = F.col("n_hit")
    return rows.withColumn(
        "contaminated", (hits > 0) & (words_per_hit * hits >= F.col("n_words"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Every row with the passages that it shares with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters and digits and of all other scripts, with A to Z lower-cased. A
    window is ``window_words`` consecutive words of an item, or all words of a shorter one. A word
    inside any occurrence of a window is hit. Added, in place of any columns so named:

    - ``n_words`` and ``n_hit``;
    - ``spans``, the runs of hit words, in words and in code points;
    - ``item_ids``, the items with a window that occurs, each once, as sorted strings;
    - ``contaminated``, whether any word is hit, and at least one in ``words_per_hit``.

    A null or empty text has no words and is clean, as is every text if the benchmark is empty. An
    item without words is ignored, and one without an id hits words but is not listed. Repeated
    rows each get their result, and repeated items change nothing. No rows give no rows. A text is
    never cut, so the longest must fit in a task's memory.
    """
    rows = _flag_contamination(
        docs, benchmark, text, window_words, words_per_hit, block_bytes
    )
    return unpack_row(rows, "n_words", "n_hit", "spans", "item_ids", "contaminated")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """The rows, unchanged, that ``find_contamination`` does not call contaminated."""
    rows = _flag_contamination(
        docs, benchmark, text, window_words, words_per_hit, BLOCK_BYTES
    )
    return unpack_row(rows.filter(~F.col("contaminated")))
