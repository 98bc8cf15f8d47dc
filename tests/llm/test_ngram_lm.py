import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm import ngram_lm, queries
from rowtide.llm.automaton import (
    END,
    Automaton,
    NGramCounts,
    count_continuations,
    extract_all_ngrams,
)
from rowtide.llm.corpus import DOCUMENTS
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    tokenize_words,
)


def reference_scores(rows, is_training_doc, order=ngram_lm.ORDER) -> list[tuple]:
    """Score texts by applying the smoothing formula to in-memory counts. The empty string is the BOS/EOS token."""
    tokenized_docs = [
        (doc_id, ["", *tokenize_words(text, lower=True), ""])
        for doc_id, text, *_ in rows
    ]
    counts = Counter(
        tuple(tokens[start : end + 1])
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for end in range(1, len(tokens))
        for start in range(max(0, end - order + 1), end + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + len(unigram_counts) + 1
    continuations = Counter(ngram[:-1] for ngram in counts)
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / smoothed_total
        context_count = counts[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        n1 = count_of_counts[len(ngram), 1]
        n2 = count_of_counts[len(ngram), 2]
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        return (
            (
                max(counts[ngram] - discount, 0)
                + discount * continuations[ngram[:-1]] * backoff_prob
            )
            / context_count
            if context_count
            else backoff_prob
        )

    def score_document(doc_id, tokens) -> tuple:
        ngrams = [
            tuple(tokens[max(0, end - order + 1) : end + 1])
            for end in range(1, len(tokens))
        ]
        base_score, score = (
            sum(math.log10(probability(ngram[-length:])) for ngram in ngrams)
            for length in (1, order)
        )
        return (
            doc_id,
            is_training_doc(doc_id),
            len(ngrams),
            sum(counts[g[-1:]] > 0 for g in ngrams),
            sum(unigram_counts),
            base_score,
            score,
        )

    return [score_document(*doc) for doc in tokenized_docs]


def assert_same_scores(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: str(row[:5]))
        for rows in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-9
    )


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_out"),
    [(1, 1 << 20, 64), (3, 2000, 64), (3, 2000, 3), (4, 1 << 20, 64)],
)
def test_scores_match_reference_for_any_block_size_and_fan_out(
    spark, monkeypatch, order, block_bytes, fan_out
):
    monkeypatch.setattr(ngram_lm, "SHARD_TOKENS", 50_000)
    rng = random.Random(order)
    shared_suffix = random_text(rng, 30)
    rows = [
        *edge_case_rows(),
        *((20 + n, f"{random_text(rng, n * 9)} {shared_suffix}") for n in range(30)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scores_df = ngram_lm.score_texts(
        docs,
        F.col("doc_id") % 4 != 0,
        order=order,
        block_bytes=block_bytes,
        fan_out=fan_out,
    )
    assert_same_scores(
        scores_df.collect(),
        reference_scores(rows, lambda n: n is not None and n % 4 != 0, order),
    )


@pytest.mark.parametrize("context", [[], [1], [1, 2], [2, 2], [4, 1], [1, 4]])
def test_next_token_probabilities_sum_to_one(context):
    training_tokens = [1, 2, 3, END, 1, 2, 2, 1, END, END, 3, 1, 2, END]
    # Token 4 is absent from the training data, so it represents the out-of-vocabulary token.
    tokens = np.array(
        [
            *training_tokens,
            *(
                token
                for next_token in range(5)
                for token in (*context, next_token, END)
            ),
        ]
    )
    ngrams = extract_all_ngrams(tokens, np.arange(5, dtype=np.uint64) + 7, 3)
    training_ids = [level.at[: len(training_tokens)] for level in ngrams]
    frequencies = [
        np.bincount(ids[ids >= 0], minlength=len(level.keys))
        for ids, level in zip(training_ids, ngrams, strict=True)
    ]
    continuations = [
        *(
            count_continuations(ngrams[n], ngrams[n + 1], frequencies[n + 1] > 0)
            for n in (0, 1)
        ),
        np.empty(0),
    ]
    counts = list(map(NGramCounts, frequencies, continuations, (0.5, 0.6, 0.8)))
    log_probs = Automaton.build(
        tokens, ngrams, counts, len(training_tokens) + 4 + 1
    ).walk(tokens)
    assert (
        10 ** log_probs[len(training_tokens) + len(context) :: len(context) + 2]
    ).sum() == pytest.approx(1)


def test_duplicated_text_scores_much_higher_than_unique_texts(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(100)) for _ in range(40)]
    scores_df = ngram_lm.score_texts(
        documents(spark, list(enumerate([texts[0], *texts]))), F.lit(True)
    )
    per_token = [row.score / row.n_tokens for row in sorted(scores_df.collect())]
    assert per_token[0] == pytest.approx(per_token[1]) and per_token[0] > max(
        per_token[2:]
    ) + math.log10(5)


def test_empty_training_set_and_empty_input(spark):
    untrained_df = ngram_lm.score_texts(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert sorted(map(tuple, untrained_df.collect())) == [
        (1, False, 3, 0, 0, 0.0, 0.0),
        (2, False, 1, 0, 0, 0.0, 0.0),
    ]
    assert ngram_lm.score_texts(documents(spark, []), F.lit(True)).isEmpty()


def test_likelihood_query_matches_reference_and_beats_unigram_baseline_on_held_out_docs(
    spark, small_dir
):
    actual = queries.document_likelihoods(spark, small_dir).collect()
    expected = reference_scores(
        DOCUMENTS.load(spark, small_dir).collect(),
        lambda n: zlib.crc32(str(n).encode()) % 7 != 2,
    )
    assert_same_scores(
        actual, [(doc_id, not trained, *rest) for doc_id, trained, *rest in expected]
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
