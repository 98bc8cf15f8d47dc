import hashlib
import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyarrow.parquet import read_schema
from hypothesis import given
from hypothesis import strategies as st

from rowtide.llm import decontamination, queries
from rowtide.llm.corpus import BENCHMARK, DOCUMENTS
from rowtide.llm.wu_manber import WuManber
from rowtide.sources.literals import create_local_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import to_multiset, get_physical_plan

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SMALL_VOCABULARY = st.integers(0, 2)


def reference_search(rows, items) -> Counter:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text, True, WORD)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = tokenize_words(text, True, WORD)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            sorted_ids,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        ] += 1
    return expected


@given(
    st.lists(SMALL_VOCABULARY, max_size=700),
    st.lists(SMALL_VOCABULARY, min_size=8, max_size=30),
    st.integers(1, 8),
)
def test_wu_manber_finds_all_occurrences(words, source, length):
    patterns = {
        tuple(source[n : n + length]): n for n in range(len(source) - length + 1)
    }
    matcher = WuManber.build(
        np.array(source), np.array(list(patterns.values())), length
    )
    windows = (tuple(words[n : n + length]) for n in range(len(words)))
    expected = [
        (n, patterns[window]) for n, window in enumerate(windows) if window in patterns
    ]
    assert (
        sorted(zip(*matcher.find(np.array(words, np.int64)), strict=True)) == expected
    )


@pytest.fixture(scope="module")
def planted() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    long_item_words = random_text(rng, 30, "bb").split()
    short_item = random_text(rng, 13, "cc")
    items = [
        (2, " ".join(long_item_words)),
        (10, " ".join(long_item_words[10:])),
        (7, short_item),
        (7, short_item),
    ]
    items += [(None, "Zeta, eta!"), (8, "one"), (9, "..."), (11, None)]
    rows = [
        (100, ", ".join(long_item_words).replace("b", "B")),
        (101, " ".join(long_item_words[:12])),
        (102, " ".join(long_item_words[12:18])),
        (103, f"{random_text(rng, 247)} {short_item}"),
        (104, f"{short_item} {random_text(rng, 248)}"),
        (105, f"é😀 zeta-eta {short_item} {short_item}"),
        (106, f"{random_text(rng, 70_000)} {' '.join(long_item_words[:14])}"),
    ]
    return [*rows, *edge_case_rows()], items


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 600])
def test_contamination_matches_reference_for_any_block_size(
    spark, planted, block_bytes
):
    rows, items = planted
    benchmark = create_local_df(spark, items, BENCHMARK.schema)
    result_df = decontamination.find_contamination(
        with_conflicting_columns(documents(spark, rows)),
        benchmark,
        block_bytes=block_bytes,
    )
    actual = Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in result_df.collect()
    )
    assert actual == reference_search(rows, items)


def test_spans_have_correct_word_and_char_offsets(spark, planted):
    rows, items = planted
    benchmark = create_local_df(spark, items, BENCHMARK.schema)
    result_df = decontamination.find_contamination(
        documents(spark, rows[5:6]), benchmark
    )
    text, (span,) = result_df.select("text", "spans").first()
    assert (span.start_word, span.end_word, text[span.start_char : span.end_char]) == (
        1,
        29,
        text[3:],
    )


def test_drop_contaminated_evaluates_udf_once_without_shuffle(spark, planted):
    rows, items = planted
    docs = with_conflicting_columns(
        create_local_df(spark, rows[:7], "doc_id bigint, text string")
    )
    clean_df = decontamination.drop_contaminated(
        docs, create_local_df(spark, items, BENCHMARK.schema)
    )
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    assert to_multiset(clean_df) == to_multiset(
        docs.filter("doc_id IN (101, 102, 104, 106)")
    )


def test_empty_tables(spark, planted):
    empty_benchmark, benchmark = (
        create_local_df(spark, rows, BENCHMARK.schema) for rows in ([], planted[1])
    )
    assert decontamination.drop_contaminated(
        documents(spark, edge_case_rows()), empty_benchmark
    ).count() == len(edge_case_rows())
    assert decontamination.find_contamination(documents(spark, []), benchmark).isEmpty()


def test_benchmark_contamination_query_matches_reference(spark, small_dir):
    expected = reference_search(
        *(table.load(spark, small_dir).collect() for table in (DOCUMENTS, BENCHMARK))
    )
    expected_rows = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in expected
    ]
    assert to_multiset(
        queries.benchmark_contamination(spark, small_dir)
    ) == to_multiset(expected_rows)
    assert any(row[-1] for row in expected_rows)


def test_text_is_not_persisted_between_blocks(unforgiving, planted, tmp_path):
    rows, items = planted
    docs = documents(unforgiving, rows)
    benchmark = create_local_df(unforgiving, items, BENCHMARK.schema)
    with mock.patch("rowtide.sources.scratch.scratch_root", return_value=str(tmp_path)):
        result_rows = decontamination.find_contamination(
            docs, benchmark, block_bytes=1
        ).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in result_rows
    )
    persisted_columns = {
        name.removeprefix("earlier_")
        for file in tmp_path.rglob("*.parquet")
        for name in read_schema(file).names
    }
    assert actual == reference_search(rows, items)
    assert persisted_columns == {
        "digest",
        "spans",
        "item_ids",
        "_bloom_page",
        "_bloom_words",
    }
