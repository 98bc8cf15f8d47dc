"""Detect toxic passages with a maximum-scoring segment search over learned word log-odds.

Spark counts the toxic and non-toxic examples that contain each word and stem. Terms significantly
associated with the toxic class score their log-odds; all other words get a small negative score.
A single scan finds all maximal segments of a text. Segments that are unlikely in non-toxic text of
the same length are reported as passages, and their summed surprise determines the label probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.corpus import sample_labelled_docs, with_struct_fields
from rowtide.llm.segments import ChanceSegments, find_maximal_segments
from rowtide.llm.words import (
    NON_ALPHANUMERIC,
    SPAN_FIELDS,
    Words,
    iter_chunk_slices,
    extend_hash,
    hash_strings,
    hash_windows,
    apply_text_udf,
    sanitize_utf8,
)
from rowtide.operators.skew import join_lookup
from rowtide.sources.scratch import materialize, materialize_with_metrics

TOXICITY_THRESHOLD = 0.7
MAX_EXAMPLES = 30_000
# Dirichlet prior strength as a pseudo-count of examples, split in proportion to the class sizes.
PRIOR = 2.0
MIN_LOG_ODDS = 2.0
SIGNIFICANCE_LEVEL = 0.05
# Calibration scans each example with a lexicon learned from the other folds.
NUM_FOLDS = 4
CELL_COLUMNS = tuple(f"cell{number}" for number in range(2 * NUM_FOLDS))
SHINGLE_WORDS = 5
SIGNATURE_COLUMNS = tuple(f"signature{salt}" for salt in range(6))
STEM_LENGTH = 5
# Non-ASCII punctuation to trim from both ends of a word.
OUTER_PUNCTUATION = "¡¿«»‘’‚“”„…–—"
# Sentinel term for the total counts over all words. It cannot collide, as no word contains a space.
ALL_WORDS_TERM = " "


def _normalize_and_stem(vocabulary: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the normalized words and their stems, which let rare forms share counts with related words."""
    words = pc.utf8_trim(pc.utf8_lower(vocabulary), OUTER_PUNCTUATION).cast(pa.string())
    return words, pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), "*", ""
    )


def _compute_term_rates(
    counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's smoothed non-toxic and toxic rates, and a mask of significantly toxic terms.

    ``counts`` has one row per term: the number of non-toxic and toxic examples that contain it.
    """
    class_priors = (totals + 1) / (totals.sum() + 2)
    rates = (counts + PRIOR * class_priors) / (totals + 1)
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_priors
    likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    # Correct for multiple testing: by Heaps' law there are about words ** 0.75 terms, each one a test.
    is_significant = likelihood_ratio >= 0.75 * np.log(totals.sum() + 2)
    return rates, is_significant & (np.log(rates[:, 1] / rates[:, 0]) >= MIN_LOG_ODDS)


@dataclass(frozen=True)
class Lexicon:
    """Toxic ``terms`` with their log-odds, plus the ``background`` score for all other words."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float

    @classmethod
    def learn(
        cls, terms: list[str], counts: np.ndarray, totals: np.ndarray
    ) -> "Lexicon":
        """Build a lexicon from the ``terms`` that ``_compute_term_rates`` marks as significant."""
        rates, is_significant = _compute_term_rates(counts, totals)
        log_odds = np.log(rates[:, 1] / rates[:, 0])
        is_word = np.array([not term.endswith("*") for term in terms], bool)
        non_toxic_rate, toxic_rate = np.maximum(
            *(rates[is_significant & mask].sum(axis=0) for mask in (is_word, ~is_word))
        )
        background = np.log(
            (1 - min(toxic_rate, 0.5)) / (1 - min(non_toxic_rate, 0.25))
        )
        return cls(
            pa.array(terms, pa.string()).filter(is_significant),
            log_odds[is_significant],
            float(background),
        )

    def segments(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, last word index and score of each maximal segment in each text."""
        ids, vocabulary = words.encode()
        scores = np.append(self.log_odds, self.background)
        term_indices = (
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            for terms in _normalize_and_stem(vocabulary)
        )
        word_scores = np.maximum(*(scores[indices] for indices in term_indices))[ids]
        hits = np.flatnonzero(word_scores > 0)
        segments = []
        for text_hits in np.split(hits, np.flatnonzero(np.diff(words.owner[hits])) + 1):
            gaps = np.diff(text_hits, prepend=text_hits[:1] - 1) - 1
            cumulative = np.cumsum(word_scores[text_hits] + gaps * self.background)
            prefix_sums = zip(
                (cumulative - word_scores[text_hits]).tolist(),
                cumulative.tolist(),
                strict=True,
            )
            segments += [
                (text_hits[first], text_hits[last], score)
                for first, last, score in find_maximal_segments(prefix_sums)
            ]
        first, last, score = np.array(segments, float).reshape(-1, 3).T
        return first.astype(np.int64), last.astype(np.int64), score


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: ChanceSegments
    # The log-odds of the label are ``slope * evidence + intercept``.
    slope: float = 2.0
    intercept: float = -4.0

    def weigh(
        self, scores: np.ndarray, text_indices: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's p-value and each text's total evidence from significant segments."""
        surprise = self.chance.surprise(scores, lengths[text_indices])
        p_values = self.chance.p_value(surprise)
        return p_values, np.log1p(
            np.bincount(
                text_indices, surprise * (p_values <= SIGNIFICANCE_LEVEL), len(lengths)
            )
        )

    def _judge(self, texts: pa.Array) -> dict[str, pa.Array]:
        words = Words.split(texts, NON_ALPHANUMERIC)
        first, last, scores = self.lexicon.segments(words)
        p_values, evidence = self.weigh(scores, words.owner[first], words.counts)
        is_significant = p_values <= SIGNIFICANCE_LEVEL
        passages = words.spans(
            first[is_significant],
            last[is_significant],
            log_odds=scores[is_significant],
            p_value=p_values[is_significant],
        )
        return {
            "score": _sigmoid(self.slope * evidence + self.intercept),
            "passages": passages,
        }

    def judge(self, text: str | Column = "text") -> Column:
        """Score the full text and return a struct column of ``score`` and ``passages``."""
        passage_schema = f"struct<{SPAN_FIELDS}, log_odds: double, p_value: double>"
        return apply_text_udf(
            self._judge, f"score: double, passages: array<{passage_schema}>", text
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_minhash_signatures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute one MinHash signature per salt for each text. Near-duplicates share most signatures."""
    words = Words.split(texts, NON_ALPHANUMERIC, lower=True)
    ids, vocabulary = words.encode()
    starts = words.window_starts(SHINGLE_WORDS)
    shingles = hash_windows(hash_strings(vocabulary)[ids], starts, SHINGLE_WORDS)
    signatures = np.tile(hash_strings(texts.fill_null("")), (len(SIGNATURE_COLUMNS), 1))
    for salt, min_hashes in enumerate(signatures):
        np.minimum.at(
            min_hashes, words.owner[starts], extend_hash(shingles, np.array([salt]))
        )
    return dict(zip(SIGNATURE_COLUMNS, signatures.view(np.int64), strict=True))


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Remove exact and near-duplicates within each label, returning ``text``, ``label`` and ``digest``.

    An example is kept if it has the smallest digest in every one of its signature buckets. A single
    signature is not enough: out of a thousand edited copies, dozens would differ on it and make
    every rare word in their text look toxic.
    """
    key_cols = ["digest", "label"]
    distinct_df = sample_df.groupBy(F.xxhash64("text").alias("digest"), "label").agg(
        F.min("text").alias("text")
    )
    fields = ", ".join(f"{name}: bigint" for name in SIGNATURE_COLUMNS)
    signatures_df = materialize(
        with_struct_fields(
            distinct_df, apply_text_udf(_compute_minhash_signatures, fields, "text")
        )
    )
    buckets_df = signatures_df.select(
        *key_cols, F.posexplode(F.array(*SIGNATURE_COLUMNS)).alias("salt", "signature")
    )
    min_digests_df = buckets_df.groupBy("label", "salt", "signature").agg(
        F.min("digest").alias("digest")
    )
    canonical_df, metrics = materialize_with_metrics(
        min_digests_df.groupBy(*key_cols)
        .count()
        .filter(F.col("count") == len(SIGNATURE_COLUMNS))
    )
    return join_lookup(
        signatures_df.select("text", *key_cols),
        canonical_df,
        key_cols,
        "left_semi",
        count=metrics["rows"],
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per ``cell``, a (fold, label) combination."""
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        words = Words.split(rows["text"], NON_ALPHANUMERIC)
        ids, vocabulary = words.encode()
        for is_stem, terms in enumerate(
            map(pc.dictionary_encode, _normalize_and_stem(vocabulary))
        ):
            pair_keys = np.sort(
                terms.indices.to_numpy()[ids].astype(np.int64) * len(rows) + words.owner
            )
            term_ids, example_ids = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(rows)
            )
            names, num_cells = terms.dictionary, 2 * NUM_FOLDS
            counts = np.bincount(
                term_ids * num_cells + rows["cell"].to_numpy()[example_ids],
                minlength=len(names) * num_cells,
            )
            counts = counts.reshape(-1, num_cells)
            if not is_stem:
                names = pa.concat_arrays([names, pa.array([ALL_WORDS_TERM])])
                counts = np.vstack([counts, counts.sum(axis=0)])
            yield pa.record_batch(
                {
                    "term": names,
                    **{
                        f"cell{n}": counts[:, n].astype(np.int32)
                        for n in range(num_cells)
                    },
                }
            )


def _counts_per_lexicon(cell_counts: np.ndarray) -> list[np.ndarray]:
    """Return per-label counts over all folds, followed by the counts with each fold held out."""
    counts = cell_counts.reshape(*cell_counts.shape[:-1], NUM_FOLDS, 2)
    overall = counts.sum(axis=-2)
    return [overall, *(overall - counts[..., fold, :] for fold in range(NUM_FOLDS))]


def _zip_counts_with_totals(
    terms: pa.Table | pa.RecordBatch, totals: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return zip(
        _counts_per_lexicon(np.column_stack([terms[cell] for cell in CELL_COLUMNS])),
        _counts_per_lexicon(totals),
        strict=True,
    )


def _filter_significant_terms(
    batches: Iterator[pa.RecordBatch], totals: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(
            np.any(
                [
                    _compute_term_rates(*stats)[1]
                    for stats in _zip_counts_with_totals(batch, totals)
                ],
                axis=0,
            )
        )


def _build_lexicons(examples_df: DataFrame) -> tuple[Lexicon, list[Lexicon]]:
    """Build the full lexicon and one per held-out fold, collecting only significant terms to the driver."""
    partial_counts_df = examples_df.mapInArrow(
        _count_terms,
        ", ".join(["term string", *(f"{cell} int" for cell in CELL_COLUMNS)]),
    )
    term_counts_df = partial_counts_df.groupBy("term").agg(
        *(F.sum(cell).alias(cell) for cell in CELL_COLUMNS)
    )
    is_total = F.col("term") == ALL_WORDS_TERM
    # A term that occurs in only one toxic example is never significant.
    candidates_df = term_counts_df.filter(
        is_total | (sum(map(F.col, CELL_COLUMNS[1::2])) > 1)
    )
    candidates_df, metrics = materialize_with_metrics(
        candidates_df,
        **{cell: F.max(F.when(is_total, F.col(cell))) for cell in CELL_COLUMNS},
    )
    totals = np.array([metrics[cell] or 0 for cell in CELL_COLUMNS])
    table = (
        candidates_df.filter(~is_total)
        .mapInArrow(
            partial(_filter_significant_terms, totals=totals), candidates_df.schema
        )
        .toArrow()
    )
    full_lexicon, *fold_lexicons = (
        Lexicon.learn(table["term"].to_pylist(), *stats)
        for stats in _zip_counts_with_totals(table, totals)
    )
    return full_lexicon, fold_lexicons


def _scan_out_of_fold(
    batches: Iterator[pa.RecordBatch], lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            held_out = batch.filter(batch["cell"].to_numpy() // 2 == fold)
            for rows in (
                held_out[chunk] for chunk in iter_chunk_slices(held_out["text"])
            ):
                words = Words.split(rows["text"], NON_ALPHANUMERIC)
                first, _, scores = lexicon.segments(words)
                score_lists = words.lists(words.owner[first], pa.array(scores))
                yield pa.record_batch(
                    {
                        "label": rows["label"],
                        "n_words": words.counts,
                        "scores": score_lists,
                    }
                )


def _calibrate(lexicon: Lexicon, out_of_fold_scores: pa.Table) -> ToxicityModel:
    """Fit the null distribution of segment scores on non-toxic examples, then the label's log-odds on all examples."""
    is_toxic = out_of_fold_scores["label"].to_numpy()
    lengths = out_of_fold_scores["n_words"].to_numpy()
    score_lists = out_of_fold_scores["scores"].combine_chunks()
    scores = score_lists.flatten().to_numpy()
    text_indices = score_lists.value_parent_indices().to_numpy()
    model = ToxicityModel(
        lexicon,
        ChanceSegments.fit(
            scores[~is_toxic[text_indices]], int(lengths[~is_toxic].sum()), MIN_LOG_ODDS
        ),
    )
    features = np.column_stack(
        [model.weigh(scores, text_indices, lengths)[1], np.ones(len(is_toxic))]
    )
    # Logistic regression, L2-regularized towards the defaults to stay stable on small or separable data.
    # The logistic loss has curvature at most 1/4, so each step descends without a line search.
    default_weights = weights = np.array([model.slope, model.intercept])
    hessian_bound = features.T @ features / 4 + np.eye(2)
    for _ in range(500):
        gradient = (
            features.T @ (_sigmoid(features @ weights) - is_toxic)
            + weights
            - default_weights
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return replace(
        model, slope=max(float(weights[0]), 0.0), intercept=float(weights[1])
    )


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a model on the ``text`` of ``docs_df``, joined on ``doc_id`` to the 0/1 labels in ``labels_df``.

    At most ``max_examples`` labels are used, and near-duplicates with the same label count once.
    Every term found in two or more toxic examples is tested, and all significant terms are kept.
    Null labels are ignored. With no toxic examples, the lexicon is empty and every score is low.
    """
    sample_df = sample_labelled_docs(
        docs_df, labels_df, label, max_examples
    ).withColumn("text", sanitize_utf8("text"))
    cell = F.pmod("digest", F.lit(NUM_FOLDS)) * 2 + F.col("label").cast("int")
    examples_df = _deduplicate_examples(sample_df).select(
        "text", "label", cell.alias("cell")
    )
    lexicon, fold_lexicons = _build_lexicons(examples_df)
    scan = partial(_scan_out_of_fold, lexicons=fold_lexicons)
    out_of_fold_df = examples_df.mapInArrow(
        scan, "label boolean, n_words bigint, scores array<double>"
    )
    return _calibrate(lexicon, out_of_fold_df.toArrow())


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` and ``passages`` columns, replacing any existing columns with those names.

    ``score`` is the probability that an annotator would label the text toxic. ``passages`` lists each
    significant segment with its word and code point offsets, log-odds and p-value. A text with no
    passages, such as a null or empty text, gets the model's lowest score. Two segments are not merged
    if the gain would be exactly zero. Rows are scored independently, including duplicates, and empty
    input gives empty output. Texts are never split, so the longest must fit in a task's memory.
    """
    return with_struct_fields(docs_df, model.judge(text))


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs_df.filter(model.judge(text)["score"] < threshold)
