import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from rowtide.llm import bktree, queries, simhash
from rowtide.llm.corpus import DOCUMENTS
from rowtide.sources.literals import create_local_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import to_multiset


def reference_fingerprint(text: str | None) -> int:
    words = tokenize_words(text, lower=True)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def all_close_pairs(values, radius):
    return (
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    )


def reference_groups(rows) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    values = {value for _, value in fingerprints}
    expected = Counter()
    for component in connected_components(values, all_close_pairs(values, 2)):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update((doc_id, value, min_doc_id) for doc_id, value in members)
    return expected


def clustered_fingerprints(
    rng: random.Random, num_clusters: int, cluster_size: int
) -> list[int]:
    """Generate signed 64-bit values by random walks of 1-3 bit flips per step, so that groups form chains."""
    values = set()
    for _ in range(num_clusters):
        value = rng.getrandbits(64)
        for _ in range(cluster_size):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                value ^= 1 << bit
            values.add(value - (value >> 63 << 64))
    return sorted(values)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bktree_search_matches_brute_force(radius):
    values = clustered_fingerprints(random.Random(radius), 30, 40)
    indexed = np.array(values[::2])
    probes = np.array(values)
    batches = bktree.search(indexed, bktree.build(indexed), probes, radius)
    actual = [
        (probes[p], indexed[n])
        for batch in batches
        for p, n in zip(*batch, strict=True)
    ]
    assert sorted(actual) == sorted(
        pair for pair in all_close_pairs(values, radius) if pair[1] in set(values[::2])
    )


@pytest.mark.parametrize(
    ("session", "tree_size"), [("spark", 4096), ("unforgiving", 8)]
)
def test_connectivity_is_preserved_across_shards_and_trees(request, session, tree_size):
    # The small values share entire bands, which skews them into the same shards.
    small_values = (
        sum(1 << 3 * bit for bit in range(9) if n >> bit & 1) for n in range(0, 512, 3)
    )
    values = sorted({*clustered_fingerprints(random.Random(1), 20, 30), *small_values})
    fingerprints_df = create_local_df(
        request.getfixturevalue(session),
        [(value,) for value in values],
        "fingerprint bigint",
    )
    edges = simhash.link_similar_fingerprints(
        fingerprints_df, len(values), 2, tree_size
    ).collect()
    assert connected_components(values, edges) == connected_components(
        values, all_close_pairs(values, 2)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    original = random_text(rng, 2000)
    near_duplicates = [
        (100 + n, f"{original.upper()} {random_text(rng, n)}") for n in range(12)
    ]
    return [
        *edge_case_rows(),
        *near_duplicates,
        (None, original),
        *((200 + n, random_text(rng, 50)) for n in range(20)),
    ]


def test_groups_match_reference(unforgiving, rows):
    groups_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(documents(unforgiving, rows))
    )
    assert Counter(
        (doc_id, value % 2**64, group) for doc_id, value, group in groups_df.collect()
    ) == reference_groups(rows)
    assert (
        groups_df.filter("component_id = 100").select("fingerprint").distinct().count()
        > 1
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and not to_multiset(
        deduped_df
    ) - to_multiset(docs)
    representatives = {
        (doc_id, value)
        for doc_id, value, group in reference_groups(rows)
        if doc_id == group
    }
    assert Counter(
        (row.doc_id, reference_fingerprint(row.text)) for row in deduped_df.collect()
    ) == Counter(representatives)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    actual = queries.simhash_groups(spark, small_dir).collect()
    assert all(
        len(row.fingerprint) == 16 and row.fingerprint == row.fingerprint.lower()
        for row in actual
    )
    expected = reference_groups(DOCUMENTS.load(spark, small_dir).collect())
    assert (
        Counter(
            (doc_id, int(hex_value, 16), group) for doc_id, hex_value, group in actual
        )
        == expected
    )
