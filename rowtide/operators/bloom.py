"""A Bloom filter for key sets too large to broadcast, built and probed with DataFrame operations.

It uses at most two bytes per key, regardless of key size. All bits for a key fall in one 64-bit word, so
the filter is built with a ``bit_or`` aggregate, and a probe is one lookup in the same stage as the scan.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.names import quoted
from rowtide.sources.scratch import materialize

BITS_PER_KEY = 16
# Cap on the filter size. Larger key sets get fewer bits per key, until the filter is no longer useful.
MAX_FILTER_BYTES = 128 << 20
MIN_BITS_PER_KEY = 2
WORDS_PER_PAGE = 512
# Additional bits per key needed to halve the false positive rate.
BITS_PER_HALVING = 1.6
# Target false positives per key. A more precise filter would barely reduce the downstream shuffle.
MISTAKES_PER_KEY = 0.25


@dataclass(frozen=True)
class BloomKeyFilter:
    """A Bloom filter's materialized ``pages`` and the ``may_match`` join condition that probes them."""

    pages: DataFrame
    may_match: Column

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows plus false positives (1 in 200 at ``BITS_PER_KEY``). Null counts as a key."""
        return rows.join(F.broadcast(self.pages), self.may_match, "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match any key."""
        return rows.join(F.broadcast(self.pages), self.may_match, "left_anti")


def _bits_per_key(count: int, among: int | None) -> float:
    """Return the bits per key for ``count`` keys probed by ``among`` rows, or 0 if over half the rows may match."""
    if among is None or not count:
        return BITS_PER_KEY
    if among < 2 * count:
        return 0
    return min(
        BITS_PER_HALVING * math.log2(among / (MISTAKES_PER_KEY * count)), BITS_PER_KEY
    )


def key_filter(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    count: int,
    among: int | None = None,
) -> BloomKeyFilter | None:
    """Build a Bloom filter for ``rows`` from at most ``count`` ``keys``. Return None if no filter within the
    size limit would help, or if equal keys could hash differently (collated strings, or a string and another type).

    ``among`` is the row count of ``rows``, if known. The filter passes through the driver, so this count
    is used to size it no larger than is worthwhile, which is at most a third of a byte per row.
    """
    probe_keys_df, build_keys_df = (df.select(*map(quoted, on)) for df in (rows, keys))
    key_types = [
        {probe_type, build_type}
        for (_, probe_type), (_, build_type) in zip(
            probe_keys_df.dtypes, build_keys_df.dtypes, strict=True
        )
    ]
    has_unsafe_types = any(
        "collate" in str(dtypes) or {"string"} < dtypes for dtypes in key_types
    )
    num_words = min(
        math.ceil(count * _bits_per_key(count, among) / 64), MAX_FILTER_BYTES // 8
    )
    if not count or 64 * num_words < MIN_BITS_PER_KEY * count or has_unsafe_types:
        return None
    key_hash = F.xxhash64(
        *(
            F.col(quoted(column.name)).cast(column.dataType)
            for column in probe_keys_df.union(build_keys_df).schema
        )
    )
    word_index = F.pmod(key_hash, F.lit(num_words))
    num_hashes = min(math.ceil(24 * num_words / count), 5)
    bit_positions = (
        F.shiftright(F.hash(key_hash), 6 * i).bitwiseAND(63) for i in range(num_hashes)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )

    def to_page_index(index: Column) -> Column:
        return F.call_function("div", index, F.lit(WORDS_PER_PAGE))

    zero_words_df = rows.sparkSession.range(num_words).withColumn(
        "bits", F.lit(0).cast("long")
    )
    words_df = (
        zero_words_df.union(keys.select(word_index, mask))
        .groupBy("id")
        .agg(F.bit_or("bits").alias("bits"))
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
    pages_df = words_df.groupBy(to_page_index(F.col("id")).alias("_bloom_page")).agg(
        ordered_words.alias("_bloom_words")
    )
    stored_word = F.get("_bloom_words", (word_index % WORDS_PER_PAGE).cast("int"))
    has_all_bits = mask.bitwiseAND(F.bitwise_not(stored_word)) == 0
    return BloomKeyFilter(
        materialize(pages_df),
        (to_page_index(word_index) == F.col("_bloom_page")) & has_all_bits,
    )
