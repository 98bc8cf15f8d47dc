import math
import random
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.llm import queries, toxicity
from rowtide.llm.corpus import LABELS
from rowtide.llm.segments import ChanceSegments, find_maximal_segments
from rowtide.sources.literals import create_local_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

# Placeholder words used instead of real insults.
INSULTS = ["grumble", "zorkish", "blörp"]


def reference_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    """Find maximal segments by brute force: take the top-scoring one (shortest on ties), then recurse on each side."""
    candidates = [
        (-sum(scores[a:b]), b - a, a)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    if not candidates or min(candidates)[0] >= 0:
        return []
    neg_score, length, first = min(candidates)
    left = reference_segments(scores, start, first)
    right = reference_segments(scores, first + length, end)
    return [*left, (first, first + length - 1, -neg_score), *right]


@given(st.lists(st.integers(-6, 6), max_size=25))
def test_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    hits = [n for n, score in enumerate(scores) if score > 0]
    actual = find_maximal_segments((prefix_sums[n], prefix_sums[n + 1]) for n in hits)
    assert [(hits[a], hits[b], score) for a, b, score in actual] == reference_segments(
        scores, 0, len(scores)
    )


def test_same_score_is_less_significant_in_longer_text():
    null_model = ChanceSegments.fit(
        np.random.default_rng(0).exponential(2, 5000), 5_000_000
    )
    assert (null_model.rate, null_model.decay) == pytest.approx((1e-3, 0.5), rel=0.05)
    p_short, p_long = null_model.p_value(
        null_model.surprise(np.array([10, 10]), np.array([100, 1_000_000]))
    )
    assert p_short < 0.001 and p_long > 0.99


def test_null_distribution_starts_at_score_floor():
    scores = 2 + np.random.default_rng(0).exponential(1, 5000)
    null_model = ChanceSegments.fit(scores, 5_000_000, floor=2)
    thresholds = np.array([2, 3, 5])
    expected_counts = np.exp(-null_model.surprise(thresholds, np.full(3, 5_000_000)))
    assert expected_counts == pytest.approx(
        [(scores >= threshold).sum() for threshold in thresholds], rel=0.15
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)

    def make_text(toxic: bool) -> str:
        words = random_text(rng, 100).split() + rng.choices(INSULTS, k=3 * toxic)
        return " ".join(rng.sample(words, len(words)))

    duplicated_text = f"{make_text(True)} innocent bystander"
    rows = [(100 + n, make_text(n % 5 == 0)) for n in range(400)] + [
        (1000 + 5 * n, f"{duplicated_text} {n}") for n in range(100)
    ]
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    edge_case_labels = [
        (0, 1, 0),
        (1, 1, 0),
        (4, None, None),
        (None, 1, 1),
        (9, 1, 0),
        labels[0],
    ]
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows()))
    return toxicity.fit_toxicity_model(
        docs, create_local_df(spark, labels + edge_case_labels, LABELS.schema)
    )


def test_finds_toxic_passages_at_start_and_end_of_long_document(spark, model):
    rng = random.Random(2)
    first = "GRUMBLE ka «blörp» zorkish"
    second = "Zorkishness, grumble-grumble"
    text = f"é😀 {first} {random_text(rng, 50_000)} {second}!"
    row = toxicity.score_toxicity(documents(spark, [(1, text)]), model).first()
    assert [text[p.start_char : p.end_char] for p in row.passages] == [first, second]
    assert row.score >= toxicity.TOXICITY_THRESHOLD and all(
        p.p_value <= toxicity.SIGNIFICANCE_LEVEL for p in row.passages
    )


def test_duplicated_toxic_text_does_not_add_benign_words_to_lexicon(model):
    assert not {"innocent", "bystander"} & set(model.lexicon.terms.to_pylist())


def test_near_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(spark):
    rng = random.Random(3)
    rare_words = [f"rare{n}word" for n in range(150)]

    def make_near_duplicate() -> str:
        words = list(rare_words)
        for index in rng.sample(range(len(words)), 3):
            words[index] = random_text(rng, 1)
        return " ".join([*words, *INSULTS])

    texts = [
        f"{random_text(rng, 100)} {rng.choice(INSULTS) * (n % 5 == 0)}"
        for n in range(500)
    ]
    rows = list(enumerate(texts)) + [
        (1000 + 5 * n, make_near_duplicate()) for n in range(400)
    ]
    labels = create_local_df(
        spark, [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id, _ in rows], LABELS.schema
    )
    terms = set(
        toxicity.fit_toxicity_model(
            documents(spark, rows), labels
        ).lexicon.terms.to_pylist()
    )
    assert set(INSULTS) <= terms and not terms & set(rare_words)


def test_edge_case_rows_score_low_and_pass_filter_unchanged(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (77, "kalo grumble mi zorkish")])
    )
    scores = [
        row.score
        for row in toxicity.score_toxicity(docs, model)
        .filter("doc_id IS DISTINCT FROM 77")
        .collect()
    ]
    assert (
        len(scores) == len(edge_case_rows()) and 0 <= min(scores) == max(scores) < 0.1
    )
    assert to_multiset(toxicity.drop_toxic(docs, model)) == to_multiset(
        docs.filter("doc_id IS DISTINCT FROM 77")
    )


def test_handles_empty_tables(spark):
    empty_model = toxicity.fit_toxicity_model(
        documents(spark, []), create_local_df(spark, [], LABELS.schema)
    )
    assert (
        toxicity.drop_toxic(documents(spark, edge_case_rows()[:5]), empty_model).count()
        == 5
    )
    assert toxicity.score_toxicity(documents(spark, []), empty_model).isEmpty()


def test_precision_and_recall_on_held_out_sample_labels(spark, sample_dir):
    predictions_df = queries.document_toxicity(spark, sample_dir).join(
        LABELS.load(spark, sample_dir), "doc_id"
    )
    totals = map(F.sum, (F.col("toxic") * F.col("predicted"), "predicted", "toxic"))
    true_positives, n_predicted, n_toxic = (
        predictions_df.filter("held_out").agg(*totals).first()
    )
    assert true_positives >= 0.9 * n_predicted and true_positives >= 0.7 * n_toxic > 0


def test_scores_match_reference_computed_from_lexicon(spark, model):
    rng = random.Random(4)
    log_odds = dict(
        zip(model.lexicon.terms.to_pylist(), model.lexicon.log_odds, strict=True)
    )
    high_penalty_model = replace(model, lexicon=replace(model.lexicon, background=-1.7))
    texts = [
        " ".join(rng.choices([*INSULTS, "zorkiness", *["ka"] * 9], k=n % 30))
        for n in range(150)
    ]
    for row in toxicity.score_toxicity(
        documents(spark, list(enumerate(texts))), high_penalty_model
    ).collect():
        scores = [
            max(log_odds.get(term, -1.7) for term in (word, f"{word[:5]}*"))
            for word in row.text.split()
        ]
        segments, null_model = reference_segments(scores, 0, len(scores)), model.chance
        surprisals = {
            (a, b + 1): null_model.surprise(np.array(score), np.array(len(scores)))
            for a, b, score in segments
        }
        significant = {
            span: value
            for span, value in surprisals.items()
            if 1 - math.exp(-math.exp(-value)) <= 0.05
        }
        expected = 1 / (
            1
            + math.exp(
                -model.slope * math.log1p(sum(significant.values())) - model.intercept
            )
        )
        assert [
            (passage.start_word, passage.end_word) for passage in row.passages
        ] == list(significant)
        assert row.score == pytest.approx(expected)


def test_lexicon_keeps_only_significant_terms_from_250k_candidates(spark):
    def make_text(doc_id: int) -> str:
        rare_words = (
            f"rarely{pair}x{n}" for n in range(700) for pair in (doc_id, doc_id + 2)
        )
        return " ".join(["grumble" * (doc_id % 2 or doc_id % 100 == 0), *rare_words])

    labels = create_local_df(spark, [(n, 1, n % 2) for n in range(700)], LABELS.schema)
    model = toxicity.fit_toxicity_model(
        documents(spark, [(n, make_text(n)) for n in range(700)]), labels
    )
    assert set(model.lexicon.terms.to_pylist()) == {"grumble", "grumb*"}
