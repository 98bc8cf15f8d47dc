import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rowtide.llm import mixing, queries
from rowtide.sources.literals import create_local_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import to_multiset, get_physical_plan


def reference_targets(sizes: dict) -> dict:
    """Allocate the budget by weight, cap sources that exceed the epoch limit, and redistribute the remainder."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())
        uncapped_weights = {
            name: weight
            for name, weight in uncapped_weights.items()
            if name not in capped
        }


def assert_mix_matches_targets(rows: list) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(
            sum(row["size"] * row.copies for row in source_rows) - target
        ) <= max(row["size"] for row in source_rows)
        assert all(
            (
                abs(row.copies - target / sizes[source]) < 1
                if row["size"]
                else not row.copies
            )
            for row in source_rows
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "Z", "é", "😀", "￮", "", None, "tiny"],
        [30, 9, 9, 9, 9, 9, 9, 1],
        k=2000,
    )
    random_rows = [
        (100 + n, "w " * int(rng.paretovariate(1.5) * 5), None, source)
        for n, source in enumerate(sources)
    ]
    return [
        *random_rows,
        *edge_case_rows()[:9],
        *edge_case_rows()[10:],
        (50, None, None, "wordless"),
    ]


def test_each_source_approximates_its_capped_target(unforgiving, rows):
    mix_plan_df = mixing.plan_mix(
        with_conflicting_columns(documents(unforgiving, rows)), **queries.MIX
    )
    assert "Python" not in get_physical_plan(mix_plan_df)
    planned_rows = mix_plan_df.collect()
    assert to_multiset(
        (row.doc_id, row["size"]) for row in planned_rows
    ) == to_multiset((row[0], len(tokenize_words(row[1]))) for row in rows)
    assert_mix_matches_targets(planned_rows)


def test_mix_depends_on_seed_but_not_on_partitioning(spark, rows):
    def collect_mix(docs, seed):
        return to_multiset(
            mixing.mix_sources(docs, seed=seed, **queries.MIX),
            "doc_id",
            "text",
            "copy_no",
        )

    baseline = collect_mix(documents(spark, rows), 0)
    assert (
        baseline
        == collect_mix(documents(spark, rows[::-1]).repartition(7), 0)
        != collect_mix(documents(spark, rows), 1)
    )
    planned_rows = mixing.plan_mix(documents(spark, rows), **queries.MIX).collect()
    assert baseline == to_multiset(
        (row.doc_id, row.text, n + 1) for row in planned_rows for n in range(row.copies)
    )


def test_explicit_source_weights_with_very_long_text(spark):
    docs = documents(
        spark,
        [(1, "w " * 300_000, None, "a"), (2, "w", None, "b"), (3, "w w", None, None)],
    )
    mix_plan_df = mixing.plan_mix(
        docs, mixing.weights_by_source({"a": 1, "b": 1}), budget=10, max_epochs=3
    )
    assert to_multiset(mix_plan_df, "doc_id", "target", "copies") == to_multiset(
        [(1, 900_000, 3), (2, 3, 3), (3, 0, 0)]
    )


def test_computes_targets_for_many_sources_without_single_partition_shuffle(spark):
    rng = random.Random(2)
    sizes = {
        None: 7,
        **{f"host{n}": int(rng.paretovariate(0.8)) - 1 for n in range(3000)},
    }
    sources_df = create_local_df(
        spark, sizes.items(), "source string, source_size bigint"
    )
    targets_df = mixing.compute_source_targets(sources_df, **queries.MIX)
    assert "SinglePartition" not in get_physical_plan(targets_df)
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        reference_targets(sizes)
    )


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix_sources(documents(spark, []), **queries.MIX).isEmpty()


def test_source_mix_query_matches_targets(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    assert_mix_matches_targets(mix_df.collect())
    assert mix_df.filter(F.col("taken") != F.col("size") * F.col("copies")).isEmpty()
