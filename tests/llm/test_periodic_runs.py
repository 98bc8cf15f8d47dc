"""Tests for periodic run detection. The repetitive texts are synthetic."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import queries
from rowtide.llm.corpus import DOCUMENTS
from rowtide.llm.periodic_runs import find_periodic_runs, find_maximal_repetitions
from rowtide.llm.suffix_tree import SuffixTree
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import to_multiset, get_physical_plan

SEQUENCES = st.lists(st.integers(0, 2), max_size=40)


def reference_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, period, end) for each run by brute force, trying periods in ascending order."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_boundaries = np.diff(
            symbols[period:] == symbols[:-period], prepend=False, append=False
        )
        spans = np.flatnonzero(match_boundaries).reshape(-1, 2) + [0, period]
        for start, end in spans[
            np.diff(spans).ravel() >= max(min_words, min_repeats * period)
        ].tolist():
            periods.setdefault((start, end), period)
    return sorted((start, period, end) for (start, end), period in periods.items())


def remove_repeated_words(words: list[str], runs: list[tuple]) -> list[str]:
    repeated_indices = {
        index for start, period, end in runs for index in range(start + period, end)
    }
    return [word for index, word in enumerate(words) if index not in repeated_indices]


def reference_report(words: list[str]) -> tuple:
    runs = reference_runs(words)
    run_stats = [
        (start, end - start, period, 1000 * (end - start) // period)
        for start, period, end in runs
    ]
    texts = "".join("{},{},{}\n".format(*run) for run in run_stats), " ".join(
        remove_repeated_words(words, runs)
    )
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
    return (
        len(runs),
        *max(run_stats, key=lambda run: run[1], default=[None] * 4),
        *digests,
    )


def repetitive_text(rng: random.Random, depth: int = 2) -> str:
    def generate_words(level: int) -> list[str]:
        if not level:
            return rng.choices(["a", "A", "é", "😀b"], k=rng.randint(1, 3))
        unit = [
            word
            for _ in range(rng.randint(1, 2))
            for word in generate_words(rng.randrange(level))
        ]
        return (unit * 8)[: rng.randint(len(unit), 7 * len(unit))]

    return "".join(
        rng.choice([" ", " ", "\n", " \t"]) + word
        for _ in range(3)
        for word in generate_words(depth)
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(SEQUENCES)
def test_suffix_tree_ranks_suffixes_and_computes_longest_common_prefixes(symbols):
    symbols = [*symbols, -1]
    tree, (left, right) = SuffixTree.build(np.array(symbols)), np.nonzero(
        1 - np.eye(len(symbols))
    )
    assert np.argsort(tree.rank).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(left, right, strict=True)
    ]
    assert tree.common_length(left, right).tolist() == expected_lcp


@settings(max_examples=500, deadline=None, derandomize=True)
@given(SEQUENCES)
def test_lyndon_root_search_finds_all_maximal_repetitions(symbols):
    with_sentinels = [-1, *symbols, -2]
    assert list(
        map(tuple, find_maximal_repetitions(np.array(with_sentinels)).tolist())
    ) == reference_runs(with_sentinels, 2, 2)


@pytest.mark.parametrize(
    ("limits", "screen"),
    [((6, 4), True), ((6, 4), False), ((1, 2), True), ((9, 3), True), ((20, 5), True)],
)
def test_runs_match_reference_with_and_without_prefilter(unforgiving, limits, screen):
    rng = random.Random(1)
    rows = [row for row in edge_case_rows() if len(row[1] or "") < 10_000]
    rows += enumerate(
        [
            "x x x",
            "x x x",
            "x " * 5,
            "x " * 6,
            *(repetitive_text(rng) for _ in range(600)),
        ],
        100,
    )
    docs = with_conflicting_columns(documents(unforgiving, rows)).withColumnRenamed(
        "lang", "RUNS"
    )
    result_rows = find_periodic_runs(
        docs, min_words=limits[0], min_repeats=limits[1], screen=screen
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in result_rows) == to_multiset(
        row[:2] for row in rows
    )
    for row in result_rows:
        words = tokenize_words(row.text)
        runs = reference_runs(words, *limits)
        assert [(run.start_word, run.period, run.end_word) for run in row.runs] == runs
        span_words = [
            tokenize_words(row.text[run.start_char : run.end_char]) for run in row.runs
        ]
        assert span_words == [words[start:end] for start, _, end in runs]
        assert tokenize_words(row.collapsed) == remove_repeated_words(words, runs) and (
            runs or row.collapsed == row.text
        )


def test_detects_very_long_runs_and_periods_and_preserves_surrounding_whitespace(spark):
    unit = " ".join(map(str, range(30_000)))
    texts = [f"First line\n\n{' '.join([unit] * 4)} 0 1\tlast ", "ha " * 200_000]
    result_rows = (
        find_periodic_runs(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [(run.start_word, run.period, run.end_word) for run in row.runs]
        for row in result_rows
    ] == [
        [(2, 30_000, 120_004)],
        [(0, 1, 200_000)],
    ]
    assert [row.collapsed for row in result_rows] == [
        f"First line\n\n{unit}\tlast ",
        "ha ",
    ]


def test_empty_input_returns_no_rows(spark):
    assert queries.repetition_report(documents(spark, [])).collect() == []


def test_report_selects_first_longest_run_on_ties(spark):
    rng = random.Random(2)
    rows = list(
        enumerate(
            [
                None,
                "",
                " \n",
                "a " * 7 + "b " * 7,
                *(repetitive_text(rng) for _ in range(50)),
            ]
        )
    )
    expected = [
        (doc_id, *reference_report(tokenize_words(text))) for doc_id, text in rows
    ]
    assert to_multiset(
        queries.repetition_report(documents(spark, rows))
    ) == to_multiset(expected)


def test_document_repetitions_query_matches_reference_in_single_pass(spark, small_dir):
    report_df = queries.document_repetitions(spark, small_dir)
    docs = DOCUMENTS.load(spark, small_dir).collect()
    assert to_multiset(report_df) == to_multiset(
        (row.doc_id, *reference_report(tokenize_words(row.text))) for row in docs
    )
    plan = get_physical_plan(report_df.filter("n_runs > 0"))
    assert "Exchange" not in plan and plan.count("describe_texts(") == 1
