"""Language identification with bit-sliced Bloom filters of character n-grams.

Spark counts n-grams per language and keeps the characteristic ones. Each language's Bloom filter
is one bit column of a shared table, so three row lookups test an n-gram against every language.
The prediction is the language that matches the most n-grams, after correcting for false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.corpus import with_struct_fields
from rowtide.llm.words import (
    Words,
    iter_chunk_slices,
    extend_hash,
    apply_text_udf,
    sanitize_utf8,
)
from rowtide.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
# The inner characters of an n-gram are letters; the first and last may be letters or word boundaries.
NGRAM_SIZES = (3, 4)
NUM_HASHES = 3
MIN_TABLE_ROWS, ROWS_PER_GRAM = 1 << 19, 10
# These defaults limit a profile to 50,000 n-grams and the model to 33 MiB.
MIN_RATE = 2e-5
MAX_LANGUAGES = 512
# An n-gram over this many times as frequent in another language is treated as a quotation or label noise.
MAX_RATE_RATIO = 4
EXAMPLES_PER_LANGUAGE = 10_000
MIN_SCORE = 0.25
# Corrected match counts that differ by less than this fraction of an n-gram are treated as a tie.
TIE_TOLERANCE = 0.01


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram in the vocabulary and the index of the word it came from."""
    word_list = pa.LargeListArray.from_arrays([0, len(vocabulary)], vocabulary)
    joined_text = pc.binary_join(word_list, pa.scalar(" ", vocabulary.type))[0].as_py()
    code_points = np.frombuffer(f" {joined_text.lower()} ".encode("utf-32-le"), "<u4")
    word_ids = np.cumsum(code_points == ord(" ")) - 1
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    symbols = np.where(is_letter, code_points, 0).astype(np.uint64)
    hashes = extend_hash(symbols[:-1] + 1, symbols[1:])
    is_valid = np.ones(len(code_points) - 1, bool)
    ngram_hashes, ngram_word_ids = [], []
    for size in range(3, max(NGRAM_SIZES) + 1):
        hashes = extend_hash(hashes[:-1], symbols[size - 1 :])
        is_valid = is_valid[:-1] & is_letter[size - 2 : -1]
        if size in NGRAM_SIZES:
            ngram_hashes.append(hashes[is_valid])
            ngram_word_ids.append(word_ids[: len(hashes)][is_valid])
    return np.concatenate(ngram_hashes), np.concatenate(ngram_word_ids)


def _bloom_indices(ngram_hashes: np.ndarray, num_rows: int) -> Iterator[np.ndarray]:
    """Yield the n-grams' Bloom filter row indices for each probe. ``num_rows`` must be a power of two."""
    stride = ngram_hashes >> 32 | 1
    for probe in range(NUM_HASHES):
        yield ((ngram_hashes + probe * stride) & num_rows - 1).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """One Bloom filter per language: bit i of each ``table`` row belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    table: np.ndarray
    # The probability that each filter matches an n-gram it does not contain.
    false_positive_rates: np.ndarray
    # The fraction of its own language's n-gram occurrences that each filter covers.
    usual_coverage: np.ndarray

    def _identify(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.split(texts)
        token_ids, vocabulary = words.encode()
        ngram_hashes, ngram_word_ids = _hash_ngrams(vocabulary)

        def count_ngrams_per_text(word_ids: np.ndarray) -> np.ndarray:
            return words.total(
                np.bincount(word_ids, minlength=len(vocabulary))[token_ids]
            )

        ngram_counts = count_ngrams_per_text(ngram_word_ids)
        masks = np.bitwise_and.reduce(
            [
                self.table[indices]
                for indices in _bloom_indices(ngram_hashes, len(self.table))
            ]
        )
        predictions = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        best_hits = np.full(len(texts), -np.inf)
        score = np.zeros(len(texts))
        for bit, (language, false_positive_rate) in enumerate(
            zip(self.languages, self.false_positive_rates)
        ):
            raw_hits = count_ngrams_per_text(
                ngram_word_ids[masks[:, bit >> 3] & (1 << bit % 8) != 0]
            )
            corrected_hits = (raw_hits - false_positive_rate * ngram_counts) / (
                1 - false_positive_rate
            )
            is_better = (corrected_hits > best_hits + TIE_TOLERANCE) & (
                ngram_counts > 0
            )
            predictions[is_better], best_hits[is_better] = (
                language,
                corrected_hits[is_better],
            )
            score[is_better] = (
                corrected_hits[is_better]
                / ngram_counts[is_better]
                / self.usual_coverage[bit]
            )
        return {
            "lang_pred": predictions,
            "score": score.clip(0, 1),
            "n_grams": ngram_counts,
        }

    def identify(self, text: str | Column = "text") -> Column:
        """Return a struct column with ``lang_pred``, ``score`` and ``n_grams``, computed over the full text."""
        return apply_text_udf(
            self._identify, "lang_pred: string, score: double, n_grams: bigint", text
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in iter_chunk_slices(texts):
                token_ids, vocabulary = Words.split(texts[chunk]).encode()
                ngram_hashes, ngram_word_ids = _hash_ngrams(vocabulary)
                counts = pa.table(
                    {
                        "gram": ngram_hashes.view(np.int64),
                        "uses": np.bincount(token_ids)[ngram_word_ids],
                    }
                )
                aggregated = counts.group_by("gram", use_threads=False).aggregate(
                    [("uses", "sum")]
                )
                with_language = aggregated.append_column(
                    "language", pa.repeat(language, len(aggregated))
                )
                yield from with_language.rename_columns(
                    {"uses_sum": "uses"}
                ).to_batches()


def _lookup_by_language(values: dict[str, float]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(values.items())))[
        F.col("language")
    ]


def _build_language_profiles(
    examples_df: DataFrame,
    per_language: int,
    min_rate: float,
    max_languages: int | None,
) -> list:
    """Return each language's characteristic ``grams`` and their ``coverage`` of its texts."""
    doc_counts_df = examples_df.groupBy("language").count()
    doc_counts = dict(
        doc_counts_df.collect()
        if max_languages is None
        else doc_counts_df.take(max_languages + 1)
    )
    if max_languages is not None and len(doc_counts) > max_languages:
        raise ValueError(
            f"the labels name more than max_languages={max_languages} languages"
        )
    if not doc_counts:
        return []
    hash_fraction = F.pmod(F.xxhash64("id"), F.lit(1 << 32)) / (1 << 32)
    sample_df = examples_df.filter(
        hash_fraction * _lookup_by_language(doc_counts) < per_language
    ).drop("id")
    partial_counts_df = sample_df.mapInArrow(
        _count_ngrams, "gram bigint, uses bigint, language string"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = dict(counts_df.groupBy("language").sum("uses").collect())
    if not totals:
        return []
    frequent_df = counts_df.withColumn(
        "rate", F.col("uses") / _lookup_by_language(totals)
    ).filter(F.col("rate") >= min_rate)
    with_top_rate_df = frequent_df.withColumn(
        "top_rate", F.max("rate").over(Window.partitionBy("gram"))
    )
    characteristic_df = with_top_rate_df.filter(
        F.col("rate") * MAX_RATE_RATIO >= F.col("top_rate")
    )
    coverage = (F.sum("uses") / _lookup_by_language(totals)).alias("coverage")
    profiles_df = characteristic_df.groupBy("language").agg(
        F.collect_list("gram").alias("grams"), coverage
    )
    return sorted(
        profiles_df.toArrow().to_struct_array(), key=lambda row: row["language"].as_py()
    )


def fit_language_model(
    docs: DataFrame,
    *,
    label: str = "lang",
    id_column: str = "doc_id",
    text: str = "text",
    per_language: int = EXAMPLES_PER_LANGUAGE,
    min_rate: float = MIN_RATE,
    max_languages: int | None = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a language identification model on the rows with a non-null ``label``.

    A language with more than ``per_language`` rows is downsampled to about that many. Sampling uses
    a hash of the id, so a large group of duplicate texts is not over-represented. Languages whose
    texts contain no letters are skipped.

    An n-gram must account for at least ``min_rate`` of a language's n-grams to enter its profile; 0
    disables this threshold, and the filters grow to fit. More than ``max_languages`` distinct labels
    suggests a wrong label column and raises ``ValueError``; pass None to disable the limit.
    """
    examples_df = docs.select(id_column, label, sanitize_utf8(text)).toDF(
        "id", "language", "text"
    )
    profiles = _build_language_profiles(
        examples_df.filter(F.col("language").isNotNull()),
        per_language,
        min_rate,
        max_languages,
    )
    required_rows = max(
        [
            MIN_TABLE_ROWS,
            *(ROWS_PER_GRAM * len(profile["grams"]) for profile in profiles),
        ]
    )
    table = np.zeros(
        (1 << (required_rows - 1).bit_length(), len(profiles) // 8 + 1), np.uint8
    )
    false_positive_rates = np.zeros(len(profiles))
    for bit, profile in enumerate(profiles):
        ngram_hashes = profile["grams"].values.to_numpy().view(np.uint64)
        indices = np.unique(np.concatenate([*_bloom_indices(ngram_hashes, len(table))]))
        table[indices, bit >> 3] |= 1 << bit % 8
        false_positive_rates[bit] = (len(indices) / len(table)) ** NUM_HASHES
    languages, coverage = (
        [profile[field].as_py() for profile in profiles]
        for field in ("language", "coverage")
    )
    return LanguageModel(
        tuple(languages), table, false_positive_rates, np.array(coverage)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``n_grams`` columns, replacing any existing columns with those names.

    ``score`` is the fraction of the text's n-grams in the predicted language's filter, normalized by
    that language's usual coverage: near 1 for ordinary text and near 0 for an unknown script. Ties are
    broken by language name. Null texts and texts without letters get ``und`` and 0, as does every text
    if the model has no languages. Rows are scored independently, including duplicates, and an empty
    input gives an empty output. Texts are never truncated, so the longest must fit in a task's memory.
    """
    return with_struct_fields(docs, model.identify(text))


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows, unchanged, whose text contains letters and matches one of the model's languages.

    If the model has no languages, every text that contains a letter is kept.
    """
    prediction = model.identify(text)
    return docs.filter(
        (prediction["n_grams"] > 0)
        & (prediction["score"] >= (min_score if model.languages else 0))
    )
