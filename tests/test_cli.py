"""End-to-end CLI tests, from table creation to role-based change queries."""

import shlex
from collections import Counter

import pytest

from rowtide import cli
from rowtide.plans import admin, table_streams
from rowtide.sources.inputs import ARRIVALS
from rowtide.tables.lineage import LineageTable
from tests.support import to_multiset


def run(command: str) -> None:
    cli.main(shlex.split(command))


def test_job_names_are_unique():
    name_counts = Counter(
        name
        for module in cli.discover_job_modules()
        for name, value in vars(module).items()
        if getattr(value, "__module__", None) == module.__name__
    )
    assert [name for name in cli.discover_jobs() if name_counts[name] > 1] == []


def test_job_parameters_map_to_cli_options(spark, home):
    run(f"generate_table --table {home} --row-count 12 --seed 1")
    assert admin.read_table(spark, home).count() == 12
    with pytest.raises(TypeError, match="not a LineageTable"):
        run(f"delete_rows --table {home} --where true")


def test_save_to_writes_query_result(spark, awkward_dir, home):
    run(f"orders_in_period --data-dir {awkward_dir} --last 2025-01-01 --save-to {home}")
    assert {
        str(day) for (day,) in to_multiset(spark.read.parquet(home), "order_date")
    } == {"2025-01-01"}


def test_stream_respects_files_per_batch(spark, awkward_dir, home):
    path_options = f"--arrivals {ARRIVALS.path(awkward_dir)} --table {home} --checkpoint {home}-position"
    run(f"follow_arrivals {path_options} --files-per-batch 2")
    assert LineageTable.open(spark, home).snapshot().commit_seq == 1


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("commands") / "orders")
    for command in [
        "create_table --schema 'id int, amount int, region string'",
        """insert_rows --query "VALUES (1, 10, 'US'), (2, 20, 'EU'), (3, 30, 'US')" """,
        "update_rows --where 'id = 1' --assign 'amount = if(id = 1, amount + 1, 0)'",
        """update_rows --where 'id = 2' --assign "region='US'" """,
        "delete_rows --where 'id = 3'",
        """bind_policy --name m --column amount --allow-when "{role} = 'boss'" --mask-with 0""",
        """bind_policy --name r --column region --allow-when "{role} IN ('boss', {value})" """,
        "set_tag --name kind --value money --column amount",
        "rename_column --name amount --new-name total",
        "add_column --name note --data-type string",
        "drop_column --name note",
    ]:
        run(f"{command} --table {location}")
    return location


def test_policies_apply_to_current_and_time_travel_reads(spark, table):
    assert to_multiset(admin.read_table(spark, table, "boss")) == to_multiset(
        [(1, 11, "US"), (2, 20, "US")]
    )
    assert to_multiset(admin.read_table(spark, table, "EU", as_of=0)) == to_multiset(
        [(2, 0, "EU")]
    )
    assert admin.read_table(spark, table).isEmpty()


def test_changes_are_computed_before_masking(spark, table):
    net_changes = table_streams.table_changes(spark, table, after=0, role="US")
    assert to_multiset(
        net_changes, "id", "total", "change_action", "is_update"
    ) == to_multiset(
        [
            (1, 0, "DELETE", True),
            (1, 0, "INSERT", True),
            (2, 0, "INSERT", False),
            (3, 0, "DELETE", False),
        ]
    )
    per_commit_changes = table_streams.table_changes(
        spark, table, after=0, role="US", every_commit=True
    )
    assert to_multiset(per_commit_changes, "commit_seq", "change_type") == to_multiset(
        [(1, "UPDATE_BEFORE"), (1, "UPDATE_AFTER"), (2, "INSERT"), (3, "DELETE")]
    )


def test_metadata_commands_report_table_state(spark, table):
    metadata = dict(admin.describe_table(spark, table).collect())
    assert (metadata["next row id"], metadata["stream mode"], metadata["commit"]) == (
        "3",
        "DEFAULT",
        "3",
    )
    assert to_multiset(
        admin.table_rules(spark, table), "rule_kind", "column_name"
    ) == to_multiset([("MASK", "total"), ("ROW_ACCESS", "region"), ("TAG", "total")])
    latest = admin.table_history(spark, table).first()
    on_disk = admin.table_files(spark, table).groupBy("kind").sum("row_count")
    assert to_multiset(on_disk) == to_multiset(
        [("rows", latest.stored_rows), ("marks", latest.marks)]
    )
    assert (latest.stored_rows, latest.marks) == (5, 3)


def test_table_without_row_lineage_reports_inserts_only(spark, home):
    run(f"create_table --table {home} --schema 'id int' --properties row-lineage=false")
    run(f"insert_rows --table {home} --query 'VALUES (1), (2)'")
    run(f"update_rows --table {home} --where 'id = 2' --assign id=3")
    assert (
        dict(admin.describe_table(spark, home).collect())["stream mode"]
        == "INSERT_ONLY"
    )
    changes = table_streams.table_changes(spark, home, after=0)
    assert to_multiset(changes, "id", "change_action", "is_update") == to_multiset(
        [(3, "INSERT", False)]
    )


def test_maintenance_preserves_rows(spark, home):
    run(f"create_table --table {home} --schema 'id int'")
    run(f"insert_rows --table {home} --query 'SELECT * FROM range(0, 8, 1, 2)'")
    run(f"delete_rows --table {home} --where 'id < 4'")
    assert admin.expire_versions(spark, home, retain_from=1).count() == 1
    run(f"rewrite_table --table {home}")
    assert to_multiset(admin.read_table(spark, home)) == to_multiset(
        (n,) for n in range(4, 8)
    )


def test_follow_query_applies_new_source_commits(spark, home, tmp_path):
    output = str(tmp_path / "totals")
    query = "SELECT region, sum(amount) AS total FROM {source} GROUP BY region"
    command = f"follow_query --table {home} --query '{query}' --output {output} --checkpoint {output}-position"
    run(f"create_table --table {home} --schema 'region string, amount int'")
    run(
        f"""insert_rows --table {home} --query "VALUES ('US', 1), ('US', 2), ('EU', 5)" """
    )
    run(command)
    run(f"delete_rows --table {home} --where 'amount = 2'")
    run(command)
    totals = LineageTable.open(spark, output).read()
    assert to_multiset(totals, "region", "total", "commit_seq") == to_multiset(
        [("EU", 5, 0), ("US", 1, 1)]
    )


def test_aggregate_merge_export_and_restore_workflow(spark, table, tmp_path):
    totals_path = str(tmp_path / "lake" / "totals")
    source_options = f"--tables orders={table} --role boss"
    schema = "region string, total bigint, note string"
    run(
        f"""create_table --table {totals_path} --schema '{schema}' --defaults "note='new'" """
    )
    query = "SELECT region, sum(total) FROM {orders} GROUP BY region UNION ALL VALUES ('JP', 1), ('EU', 2)"
    run(
        f'insert_rows --table {totals_path} --columns region total --query "{query}" {source_options}'
    )
    query = "VALUES ('JP', 0), ('EU', 5), ('BR', 7), ('CA', 0) AS t(region, total)"
    conditions = "--delete-when 'total = 0' --insert-when 'total > 0'"
    run(f'merge_rows --table {totals_path} --query "{query}" --on region {conditions}')
    expected = to_multiset([("US", 31, "new"), ("EU", 5, "new"), ("BR", 7, "new")])
    assert (
        to_multiset(
            admin.export_table(
                spark, totals_path, str(tmp_path / "export"), "exported_totals"
            )
        )
        == expected
    )

    run(f"restore_table --table {totals_path} --commit 0")
    assert to_multiset(spark.table("exported_totals")) == expected
    assert to_multiset(admin.read_table(spark, totals_path), "total") == to_multiset(
        [(31,), (1,), (2,)]
    )
    listing = admin.list_tables(spark, str(tmp_path / "lake"))
    assert to_multiset(listing) == to_multiset(
        [("totals", "LineageTable", 2, 4, "DEFAULT")]
    )


def test_run_query_applies_policies_before_filtering(spark, table):
    query = "SELECT count(*), sum(total) FROM {orders} WHERE total < 15"
    tables = [f"orders={table}"]
    assert to_multiset(admin.run_query(spark, query, tables, "boss")) == to_multiset(
        [(1, 11)]
    )
    assert to_multiset(admin.run_query(spark, query, tables, "US")) == to_multiset(
        [(2, 0)]
    )
