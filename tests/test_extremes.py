"""Tests for incremental min, max and distinct counts when updates and deletes retract values."""

import random
from unittest import mock

import pytest

from rowtide.sources.literals import create_local_df
from rowtide.tables import summary, tally
from rowtide.tables.replica import Replica
from rowtide.tables.snapshot import Step
from rowtide.tables.summary import VALUE_COUNTS, MaintainedSummary, Measures
from tests.support import to_multiset

MEASURES = Measures(
    ["g"],
    "n",
    {"total": "x"},
    {"most": "x"},
    {"least": "x", "first": "s"},
    {"xs": "x", "ss": "s"},
)
VALUES = "g int, x int, s string"


def reference_summary(state: dict) -> list[tuple]:
    def aggregate(rows: list[tuple]) -> tuple:
        xs, ss = (
            [row[index] for row in rows if row[index] is not None] for index in (1, 2)
        )
        extremes = max(xs, default=None), min(xs, default=None), min(ss, default=None)
        return len(rows), sum(xs) if xs else None, *extremes, len(set(xs)), len(set(ss))

    return [
        (g, *aggregate([row for row in state.values() if row[0] == g]))
        for g in {row[0] for row in state.values()}
    ]


@pytest.mark.parametrize(
    ("session", "groups_per_change"),
    [("spark", 0), ("unforgiving", summary.GROUPS_PER_CHANGE)],
)
def test_refresh_matches_reference_summary_without_rescanning_rows(
    request, home, monkeypatch, session, groups_per_change
):
    monkeypatch.setattr(tally, "PARTS_BEFORE_FOLDING", 3)
    monkeypatch.setattr(summary, "GROUPS_PER_CHANGE", groups_per_change)
    spark = request.getfixturevalue(session)
    rng = random.Random(1)

    def generate_row() -> tuple:
        return (
            rng.choice([None, *range(7)]),
            rng.choice([None, *range(-2, 4)]),
            rng.choice([None, "a", "b", "B"]),
        )

    state = {n: generate_row() for n in range(30)}
    initial = create_local_df(
        spark, [(n, *values) for n, values in state.items()], f"row_id bigint, {VALUES}"
    )
    maintained_summary = MaintainedSummary(spark, home, MEASURES, initial)
    for commit in range(1, 4):
        changes = [
            (n, commit, rng.choice(["INSERT", "DELETE"]), *generate_row())
            for n in rng.sample(range(35), 18)
        ]
        for n, _, change_type, *values in changes:
            state.pop(n, None)
            state |= {n: tuple(values)} if change_type == "INSERT" else {}
        feed = create_local_df(
            spark,
            changes * 2,
            f"row_id bigint, commit_seq bigint, change_type string, {VALUES}",
        )
        with mock.patch.object(
            Replica, "live", side_effect=AssertionError("read the rows")
        ):
            maintained_summary.refresh(feed, Step("feed", commit))
        assert to_multiset(maintained_summary.read()) == to_multiset(
            reference_summary(state)
        )
    assert len(maintained_summary.table.snapshot().parts_of(VALUE_COUNTS)) < 3
