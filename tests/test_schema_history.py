"""Property test comparing SchemaHistory with a per-commit replay of valid and invalid schema changes."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.operators.evolution import SchemaChange
from rowtide.operators.records import SchemaHistory

names = st.sampled_from(["a", "A", "b", ""])
changes = st.builds(
    SchemaChange, st.sampled_from(["ADD", "DROP", "RENAME"]), names, st.none() | names
)
histories = st.lists(st.tuples(st.integers(0, 4), changes), max_size=25).map(
    lambda entries: [
        (commit, change_id, change)
        for change_id, (commit, change) in enumerate(entries)
    ]
)


def columns_at(statements, commit: float) -> list[tuple[int, str]]:
    field_ids: dict[str, int] = {}
    for after_commit, change_id, change in sorted(
        statements, key=lambda statement: statement[:2]
    ):
        if after_commit >= commit:
            break
        if change.kind == "ADD":
            field_ids.setdefault(change.name, change_id)
        elif change.kind == "DROP":
            field_ids.pop(change.name, None)
        elif change.name in field_ids and change.new_name not in (None, *field_ids):
            field_ids[change.new_name] = field_ids.pop(change.name)
    sort_keys = {
        change_id: (after_commit, change_id)
        for after_commit, change_id, _ in statements
    }
    return sorted(
        ((field_id, name) for name, field_id in field_ids.items()),
        key=lambda column: sort_keys[column[0]],
    )


@settings(max_examples=300, deadline=None, database=None)
@given(histories)
def test_schema_at_each_commit_matches_replay_of_earlier_changes(statements):
    history = SchemaHistory(reversed(statements))
    for commit in [*range(7), None]:
        actual = [(field.id, field.name) for field in history.fields(commit)]
        assert actual == columns_at(
            statements, float("inf") if commit is None else commit
        )
