import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rowtide.llm import queries
from rowtide.llm.corpus import EMBEDDINGS
from rowtide.llm.hard_negatives import mine_hard_negatives
from rowtide.sources.literals import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, get_physical_plan


def reference_triples(
    rows, is_anchor, positives=5, negatives=3, window=(50, 95)
) -> list[tuple]:
    valid_rows = [
        (key, [math.floor(256 * x) for x in vector], label)
        for key, vector, label in rows
        if None not in (key, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triples = []
    for anchor, anchor_vector, anchor_label in (
        row for row in valid_rows if is_anchor(row[0])
    ):
        scored = [
            (
                sum(a * b for a, b in zip(anchor_vector, vector, strict=False)),
                key,
                label,
            )
            for key, vector, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor
        ][:positives]:
            lower, upper = (percent * positive_score for percent in window)
            hard_negatives = [
                row
                for row in scored
                if row[2] != anchor_label and lower <= 100 * row[0] <= upper
            ][:negatives]
            triples += [
                (anchor, positive, rank, key, positive_score, score)
                for rank, (score, key, _) in enumerate(hard_negatives, 1)
            ]
    return triples


def mine(spark, rows, every=3, schema=EMBEDDINGS.schema, **options):
    embeddings = with_conflicting_columns(
        create_local_df(spark, rows, schema)
        .withColumnRenamed("label", "slot")
        .repartition(3)
    )
    return mine_hard_negatives(
        embeddings, F.col("vec_id") % every == 0, label="slot", **options
    )


def rows_with_ties(count: int) -> list[tuple]:
    """Generate embeddings with few distinct values, so that many scores tie or fall exactly on a window boundary."""
    rng = random.Random(1)
    return [
        (n, [rng.randint(-4, 6) / 256 for _ in range(3)], rng.choice([0, 0, 1, 2]))
        for n in range(-9, count)
    ]


@pytest.mark.parametrize(
    ("options", "block_bytes"),
    [
        ({}, 1 << 25),
        ({}, 2000),
        ({"positives": 40, "negatives": 7, "window": (0, 110)}, 5000),
    ],
)
def test_triples_match_reference_for_any_block_size(unforgiving, options, block_bytes):
    rows = rows_with_ties(300)
    rows += [
        rows[12],
        rows[13],
        (3, [0.01, 0.02, 0.0], 2),
        *((n, [0.015625] * 3, n % 3) for n in range(400, 550)),
    ]
    rows += [
        (600, None, 0),
        (603, [0.1] * 3, None),
        (None, [0.1] * 3, 0),
        (606, [], 0),
        (609, [0.02], 1),
    ]
    rows += [
        (612, [0.1, None, 0.1], 0),
        (615, [math.nan] * 3, 0),
        (618, [-math.inf] * 3, 1),
        (621, [0.02] * 500, 77),
    ]
    triples_df = mine(unforgiving, rows, block_bytes=block_bytes, **options)
    expected = reference_triples(rows, lambda key: key % 3 == 0, **options)
    assert to_multiset(triples_df) == to_multiset(expected) and len(expected) > 1000
    assert not any(
        join in get_physical_plan(triples_df)
        for join in ("Cartesian", "NestedLoop", "Broadcast")
    )


def test_scores_are_exact_beyond_double_precision_and_raise_on_int64_overflow(spark):
    rng = random.Random(2)
    rows = [
        (n, [rng.uniform(1e6, 3e6) for _ in range(4)], "ab"[n % 2]) for n in range(40)
    ]
    schema = "vec_id bigint, embedding array<double>, label string"
    expected = reference_triples(rows, lambda key: key % 3 == 0)
    assert (
        to_multiset(mine(spark, rows, schema=schema)) == to_multiset(expected)
        and expected[0][-1] > 2**55
    )
    with pytest.raises(PythonException, match="64 bits"):
        mine(spark, [(0, [1e30], 0), (1, [1e30], 0)])


@pytest.mark.parametrize("labels", [2, 60])
def test_mixed_precision_tiles_match_reference_for_few_or_many_labels(spark, labels):
    """Most tiles use single precision, while a few large-norm vectors produce window bounds beyond its range."""
    rng = random.Random(labels)
    scales = [1] * 230 + [9, 11, 13, 15, 3e4, 4e4, 5e4, 6e4]
    rng.shuffle(scales)
    rows = [
        (n, [scale * rng.random() for _ in range(3)], rng.randrange(labels))
        for n, scale in enumerate(scales)
    ]
    triples_df = mine(
        spark,
        rows,
        schema="vec_id bigint, embedding array<double>, label int",
        block_bytes=1200,
    )
    assert to_multiset(triples_df) == to_multiset(
        reference_triples(rows, lambda key: key % 3 == 0)
    )


def test_returns_no_triples_without_rows_anchors_or_negatives(spark):
    for rows in ([], [(1, [0.5], 0), (2, [0.4], 1)], [(0, [0.5], 0), (1, [0.4], 0)]):
        assert mine(spark, rows).collect() == []


def test_embedding_triples_query_matches_reference(spark, sample_dir):
    rows = EMBEDDINGS.load(spark, sample_dir).collect()
    assert to_multiset(queries.embedding_triples(spark, sample_dir)) == to_multiset(
        reference_triples(rows, lambda key: key % 50 == 0)
    )
