import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm import language, queries
from rowtide.llm.corpus import DOCUMENTS
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, 200, lang), lang) for n in range(30) for lang in SYLLABLES
    ]
    mislabelled = [
        (99, random_text(rng, 200, "aa"), "bb"),
        (98, "123", "digits"),
        (97, None, "nothing"),
    ]
    return language.fit_language_model(
        with_conflicting_columns(
            documents(spark, rows + mislabelled + edge_case_rows()[:-5])
        )
    )


def test_predicts_dominant_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    rows = [
        (n, random_text(rng, 1 + n, lang).upper(), lang)
        for n in range(2, 20)
        for lang in SYLLABLES
    ]
    rows.append(
        (50, f"{random_text(rng, 3000, 'bb')} {random_text(rng, 9000, 'cc')}", "cc")
    )
    predictions_df = language.identify_languages(documents(spark, rows), model)
    assert model.languages == ("aa", "bb", "cc")
    assert predictions_df.filter(
        "lang <> lang_pred OR score < 0.5 OR score > 1"
    ).isEmpty()


def test_edge_case_rows_get_valid_predictions(spark, model):
    predictions = language.identify_languages(
        with_conflicting_columns(documents(spark, edge_case_rows())), model
    ).collect()
    assert len(predictions) == len(edge_case_rows())
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred != "und") == has_letter
            and 0 <= row.score <= has_letter
            and row.kept == "extra"
        )


def test_drop_unidentified_removes_unknown_scripts_and_preserves_other_rows(
    spark, model
):
    rows = [
        (1, "kalo mine tusa"),
        (1, "kalo mine tusa"),
        (2, "αβγδ εζηθ"),
        (3, "42"),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert to_multiset(language.drop_unidentified(docs, model)) == to_multiset(
        docs.filter("doc_id = 1")
    )


def test_corrects_for_false_positives_in_saturated_bloom_filter(spark, model):
    noise = np.random.default_rng(0).random(len(model.table)) < 0.9
    table = model.table | (noise[:, None] << 1).astype(np.uint8)
    saturated_model = replace(
        model, table=table, false_positive_rates=np.array([0, 0.9**3, 0])
    )
    rng = random.Random(3)
    unknown_text = "".join(rng.choices("qwxyzvjh ", k=2000))
    docs = documents(spark, [(1, f"{random_text(rng, 150, 'aa')} {unknown_text}")])
    uncorrected_model = replace(saturated_model, false_positive_rates=np.zeros(3))
    assert [
        language.identify_languages(docs, m).first().lang_pred
        for m in (saturated_model, uncorrected_model)
    ] == ["aa", "bb"]


def test_supports_more_than_eight_languages(spark):
    rows = [(n, f"{chr(0x3B1 + n) * 4} " * 5, f"l{n:02d}") for n in range(11)]
    docs = documents(spark, rows)
    assert (
        language.identify_languages(docs, language.fit_language_model(docs))
        .filter("lang <> lang_pred")
        .isEmpty()
    )


def test_sampled_training_tolerates_duplicate_documents(spark):
    rng = random.Random(4)
    rows = [
        (n, random_text(rng, 50) if n % 3 else "lolo lolo", "aa") for n in range(900)
    ]
    model = language.fit_language_model(documents(spark, rows), per_language=60)
    assert language.drop_unidentified(documents(spark, rows), model).count() == len(
        rows
    )


def test_empty_model_predicts_und_and_keeps_non_empty_texts(spark):
    empty_model = language.fit_language_model(documents(spark, []))
    docs = documents(spark, [(1, "some words"), (2, "")])
    assert to_multiset(
        language.identify_languages(docs, empty_model), "lang_pred", "score"
    ) == {("und", 0.0): 2}
    assert to_multiset(language.drop_unidentified(docs, empty_model), "doc_id") == {
        (1,): 1
    }
    assert language.identify_languages(documents(spark, []), empty_model).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        DOCUMENTS.load(spark, sample_dir), "doc_id"
    )
    n_held_out, n_correct = (
        predictions_df.filter("held_out")
        .agg(F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred")))
        .first()
    )
    assert n_held_out > 200 and n_correct >= 0.98 * n_held_out


def reference_ngrams(text: str) -> list[str]:
    padded_words = (f" {word} " for word in text.split())
    return [
        word[n : n + size]
        for word in padded_words
        for size in language.NGRAM_SIZES
        for n in range(len(word) - size + 1)
    ]


@pytest.mark.parametrize("min_rate", [0, 2e-3])
def test_bloom_filters_match_exact_ngram_sets_and_break_ties_alphabetically(
    spark, min_rate
):
    rng = random.Random(5)
    alphabets = {"x": "abcde", "y": "cdefg", "z": "efgha"}

    def generate_text(letters: str, n_words: int) -> str:
        return " ".join(
            "".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n_words)
        )

    training_texts = {
        lang: generate_text(letters, 1500) for lang, letters in alphabets.items()
    }
    training_texts["twin"] = training_texts["z"]
    counts = {
        lang: Counter(reference_ngrams(text))
        for lang, text in sorted(training_texts.items())
    }
    rates = {
        lang: {
            ngram: count / lang_counts.total() for ngram, count in lang_counts.items()
        }
        for lang, lang_counts in counts.items()
    }

    def is_typical(ngram: str, rate: float) -> bool:
        return rate >= min_rate and all(
            rate * language.MAX_RATE_RATIO >= lang_rates.get(ngram, 0)
            for lang_rates in rates.values()
        )

    profiles = {
        lang: {ngram: r for ngram, r in lang_rates.items() if is_typical(ngram, r)}
        for lang, lang_rates in rates.items()
    }
    docs = documents(spark, [(0, text, lang) for lang, text in training_texts.items()])
    model = language.fit_language_model(docs, min_rate=min_rate, max_languages=None)
    unseen_docs = documents(
        spark,
        [
            (n, generate_text("".join(rng.sample("abcdefgh", 4)), 1 + n % 9))
            for n in range(200)
        ],
    )
    predictions = language.identify_languages(unseen_docs, model).collect()
    for row in predictions:
        ngrams = reference_ngrams(row.text)
        match_counts = {
            lang: sum(ngram in profile for ngram in ngrams)
            for lang, profile in profiles.items()
        }
        best_lang = max(match_counts, key=match_counts.get)
        score = min(
            1, match_counts[best_lang] / len(ngrams) / sum(profiles[best_lang].values())
        )
        assert (row.lang_pred, row.score) == (best_lang, pytest.approx(score, abs=1e-4))
    assert {row.lang_pred for row in predictions} == {"twin", "x", "y"}
    with pytest.raises(ValueError, match="max_languages"):
        language.fit_language_model(docs, max_languages=3)
