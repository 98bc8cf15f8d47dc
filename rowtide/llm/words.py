"""Vectorized tokenization of text batches within a task, without creating a Python object per word."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Texts are processed in chunks of about this size to bound memory. A text is never split across chunks.
CHUNK_BYTES = 2 << 20
ROW_OVERHEAD_BYTES = 256
# The multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass
class Words:
    """A tokenized batch of texts, with words stored as byte ranges in one concatenated UTF-8 buffer."""

    data: np.ndarray
    # Start offset of each text in ``data``, followed by the end offset of the last text.
    text_starts: np.ndarray
    # Interleaved start and end offsets of the words.
    edges: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> "Words":
        """Tokenize on the ASCII ``separators``, which must include the line feed. Null texts have no words.

        If ``lower`` is set, only ASCII letters are lowercased.
        """
        empty, line_feed = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
        lines = pc.binary_join_element_wise(
            texts.cast(empty.type).fill_null(empty), empty, line_feed
        )
        text_starts = np.append(0, np.cumsum(pc.binary_length(lines).to_numpy()))
        data = lines.buffers()[2].to_pybytes()[: text_starts[-1]]
        is_word_byte = np.frombuffer(
            data.translate(bytes(b not in separators for b in range(256))), bool
        )
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return cls(
            np.frombuffer(data.lower() if lower else data, np.uint8), text_starts, edges
        )

    @cached_property
    def starts(self) -> np.ndarray:
        return self.edges[0::2].copy()

    @cached_property
    def ends(self) -> np.ndarray:
        return self.edges[1::2].copy()

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.append(self.edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self.edges), buffers
        )
        return words_and_gaps.take(np.arange(0, len(self.edges), 2))

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the vocabulary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(
            np.append(0, np.cumsum(word_values, dtype=np.int64))[self.bounds]
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that lies within a single text."""
        return np.flatnonzero(
            np.arange(len(self.owner)) + length <= self.bounds[1:][self.owner]
        )

    def spans(
        self, first: np.ndarray, last: np.ndarray, **extra_fields: np.ndarray
    ) -> pa.Array:
        """Build a list of spans per text from the ascending word indices ``first`` and ``last``.

        Each span has word and code point offsets, which are zero-based and end-exclusive.
        """
        text_indices = self.owner[first]
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_code_point_offset(byte_offset: np.ndarray) -> np.ndarray:
            return byte_offset - np.searchsorted(continuation_bytes, byte_offset)

        text_start = to_code_point_offset(self.text_starts[text_indices])
        fields = {
            "start_word": first - self.bounds[text_indices],
            "end_word": last + 1 - self.bounds[text_indices],
            "start_char": to_code_point_offset(self.starts[first]) - text_start,
            "end_char": to_code_point_offset(self.ends[last]) - text_start,
            **extra_fields,
        }
        return self.lists(text_indices, to_struct_array(fields))

    def lists(self, text_indices: np.ndarray, values: pa.Array) -> pa.Array:
        """Group ``values`` into one list per text. ``text_indices`` must be sorted in ascending order."""
        offsets = np.searchsorted(text_indices, np.arange(len(self.bounds))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, values)


SPAN_FIELDS = (
    "start_word: bigint, end_word: bigint, start_char: bigint, end_char: bigint"
)


def to_struct_array(fields: Mapping[str, Any]) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a batch into evenly sized chunks of whole texts, each up to roughly ``chunk_bytes`` bytes."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    total_bytes = int(sizes.sum())
    num_chunks = -(-total_bytes // chunk_bytes)
    chunk_ids = (np.cumsum(sizes) - sizes) * num_chunks // max(total_bytes, 1)
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def sanitize_utf8(text: str | Column) -> Column:
    """Replace invalid UTF-8 byte sequences with the Unicode replacement character."""
    return F.make_valid_utf8(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def apply_text_udf(
    func: Callable[[pa.Array], Mapping[str, Any]], fields: str, text: str | Column
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF and return a struct column of ``fields``.

    Only the text column is sent to Python. The other columns stay in the JVM.
    """

    def describe_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(func(texts[chunk])) for chunk in iter_chunk_slices(texts)]
        )

    return F.arrow_udf(describe_texts, f"struct<{fields}>")(sanitize_utf8(text))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(encoded))


def extend_hash(prefix_hash: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Combine a sequence's 64-bit hash with the next item to get the hash of the extended sequence."""
    mixed = prefix_hash * HASH_MULTIPLIERS[0] + item.astype(np.uint64, copy=False)
    mixed = (mixed ^ (mixed >> 30)) * HASH_MULTIPLIERS[1]
    mixed = (mixed ^ (mixed >> 27)) * HASH_MULTIPLIERS[2]
    return mixed ^ (mixed >> 31)


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit ``hashes`` and each input hash's index into them.

    Sorting values is several times faster than argsort, so each hash's index is packed into its low
    bits. If hashes that share their high bits end up out of order, a second sort corrects them.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_new = np.ones(len(hashes), bool)
    inverse = np.empty(len(hashes), np.int32)
    is_new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return sorted_hashes[is_new], inverse


def hash_windows(items: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` items beginning at each index in ``starts``."""
    hashes = np.full(len(starts), length, np.uint64)
    for offset in range(length):
        hashes = extend_hash(hashes, items[starts + offset])
    return hashes
