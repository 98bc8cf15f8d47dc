import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rowtide.llm import quality_rules, queries
from rowtide.llm.corpus import DOCUMENTS, LABELS, in_fold
from rowtide.llm.decision_list import Condition, first_matching_rule, learn_rules
from rowtide.sources.literals import create_local_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import to_multiset

BASE = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_reference(spark):
    rng = random.Random(1)
    random_rows = [
        (50 + n, "".join(rng.choices(["a ", "A ", "é\n", "\n", "#\r\n"], k=n)))
        for n in range(80)
    ]
    rows = edge_case_rows() + random_rows
    quality_df = quality_rules.evaluate_quality(
        with_conflicting_columns(documents(spark, rows)), []
    )
    assert to_multiset(quality_df, *BASE) == to_multiset(
        reference_statistics(*row[:2]) for row in rows
    )
    assert quality_df.where("kept = base_failed OR score <> 'extra'").isEmpty()


def test_learner_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    y_true = ((features.a > 0.7) & (features.b <= 0.4) | (features.c > 0.9)).to_numpy()
    rules = learn_rules(features, y_true ^ (rng.random(len(y_true)) < 0.03))
    y_pred = np.logical_or.reduce(
        [
            np.logical_and.reduce([cond.holds(features) for cond in rule])
            for rule in rules
        ]
    )
    assert (y_pred == y_true).mean() > 0.99 and len(rules) <= 6


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(2)
    assert (
        learn_rules(
            pd.DataFrame(rng.random((3000, 3)), columns=list("abc")),
            rng.random(3000) < 0.1,
        )
        == []
    )


def test_returns_description_of_first_matching_rule(spark):
    rules = [
        (Condition("id", True, 1.5), Condition("id", False, 2.5)),
        (Condition("id", True, 0.5),),
    ]
    matches = (
        spark.range(4).select(first_matching_rule(rules, {"id": F.col("id")})).collect()
    )
    assert [row[0] for row in matches] == [
        None,
        "id > 0.5",
        "id > 1.5 and id <= 2.5",
        "id > 0.5",
    ]


def test_handles_empty_tables_and_null_or_duplicate_labels(spark):
    labels = create_local_df(
        spark,
        [(0, 0, 0), (None, 0, 0), (9, None, 0), (9, 1, 0), (9, 1, 0)],
        LABELS.schema,
    )
    assert (
        quality_rules.fit_quality_rules(
            with_conflicting_columns(documents(spark, edge_case_rows())), labels
        )
        == []
    )
    assert quality_rules.fit_quality_rules(documents(spark, []), labels.limit(0)) == []
    assert quality_rules.evaluate_quality(documents(spark, []), []).isEmpty()


def test_rules_generalize_to_held_out_sample_labels(spark, sample_dir):
    docs = DOCUMENTS.load(spark, sample_dir)
    labels = LABELS.load(spark, sample_dir)
    rules = quality_rules.fit_quality_rules(docs, labels.where(~in_fold(3, 0)))
    held_out_df = quality_rules.evaluate_quality(docs, rules).join(
        labels.where(in_fold(3, 0)), "doc_id"
    )
    confusion = to_multiset(held_out_df.where("NOT base_failed"), "quality", "kept")
    assert (
        confusion[0, False] > 3 * confusion[0, True]
        and confusion[1, True] > 30 * confusion[1, False]
    )


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    expected = (
        reference_statistics(row.doc_id, row.text)
        for row in DOCUMENTS.load(spark, small_dir).collect()
    )
    assert to_multiset(
        queries.document_quality(spark, small_dir), *BASE
    ) == to_multiset(expected)


def reference_rules(examples: list[dict]) -> list[tuple]:
    """Learn rules by sequential covering, with a brute-force search over every feature and threshold."""

    def covered(rule, rows):
        return [row for row in rows if all(cond.holds(row) for cond in rule)]

    def count_positives(rows):
        return sum(row["bad"] for row in rows)

    def foil_gain(cond, rows):
        matched = covered([cond], rows)
        return count_positives(matched) * math.log(
            max(count_positives(matched), 1)
            / len(matched)
            / (count_positives(rows) / len(rows))
        )

    def grow_rule(rows):
        values = {name: sorted({row[name] for row in rows}) for name in "abc"}
        directions = (
            [(name, above) for name in values for above in (False, True)]
            if count_positives(rows)
            else []
        )
        splits = [
            Condition(name, above, (a + b) / 2)
            for name, above in directions
            for a, b in pairwise(values[name])
        ]
        best = max(splits, key=lambda cond: foil_gain(cond, rows), default=None)
        return (
            (best, *grow_rule(covered([best], rows)))
            if best and foil_gain(best, rows) > 0
            else ()
        )

    for fold in range(3):
        full_rule, held_out = (
            grow_rule([row for n, row in enumerate(examples) if n % 3 != fold]),
            examples[fold::3],
        )
        prefixes = (full_rule[: n + 1] for n in range(len(full_rule)))
        precision = {
            rule: (count_positives(covered(rule, held_out)) + 1)
            / (len(covered(rule, held_out)) + 2)
            for rule in prefixes
        }
        if max(precision.values(), default=0) >= 2 / 3:
            rule = max(precision, key=precision.get)
            return [
                rule,
                *reference_rules([row for row in examples if not covered(rule, [row])]),
            ]
    return []


@pytest.mark.parametrize("seed", range(5))
def test_learner_matches_brute_force_search_with_tied_values(seed):
    rng = np.random.default_rng(seed)
    features = pd.DataFrame(rng.integers(0, 6, (300, 2)), columns=list("ab")).assign(
        c=lambda df: df.a
    )
    is_bad = ((features.a + features.b) % 6 > 3).to_numpy() ^ (rng.random(300) < 0.05)
    assert (
        learn_rules(features, is_bad)
        == reference_rules(features.assign(bad=is_bad).to_dict("records"))
        != []
    )


def test_rule_and_condition_counts_are_unbounded_unless_limits_are_set():
    rng = np.random.default_rng(1)
    flags = pd.DataFrame(
        (rng.random((9000, 30)) < [*[0.02] * 24, *[0.7] * 6]).astype(int)
    ).rename(columns=str)
    is_bad = (
        flags.iloc[:, :24].any(axis=1) | flags.iloc[:, 24:].all(axis=1)
    ).to_numpy()
    unlimited = learn_rules(flags, is_bad)
    limited = learn_rules(flags, is_bad, max_rules=3, max_conditions=5)
    assert (len(unlimited), max(map(len, unlimited)), len(limited)) == (
        25,
        6,
        3,
    ) and max(map(len, limited)) <= 5
