"""Refresh derived tables when their sources commit, to keep them within a target lag."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.rows import union_all
from rowtide.streaming.lag import LagMonitor, LagCallback, log_missed_target
from rowtide.streaming.overdue import OverdueCallback, log_overdue, watching_overdue
from rowtide.streaming.runner import Pace, run_stream
from rowtide.tables.derived import DerivedTable
from rowtide.tables.joined import JoinedTable
from rowtide.tables.journal import RECORD_FILES
from rowtide.tables.lineage import LineageTable


def refresh_on_commit(
    derived_tables: Sequence[DerivedTable | JoinedTable],
    checkpoint: str,
    continuous: bool = False,
    report: LagCallback = log_missed_target,
    alarm: OverdueCallback = log_overdue,
) -> None:
    """Refresh ``derived_tables`` in order, at startup and whenever one of their sources commits.

    The stream reads only the sources' commit records; the refreshes read the changelogs. In continuous
    mode the trigger interval is half the smallest target lag, leaving the other half for the refresh.
    ``report`` is called after each refresh that misses its target lag. ``alarm`` is called as soon
    as a table is overdue, even if its refresh hangs.
    """
    source_paths = {
        source.location for derived in derived_tables for source in derived.sources
    }
    external_paths = source_paths - {
        derived.table.location for derived in derived_tables
    }
    spark = derived_tables[0].table.spark
    commits_df = union_all(
        spark.readStream.text(f"{location}/{RECORD_FILES}")
        for location in sorted(external_paths)
    )
    trigger_interval = (
        min(table.target_lag for table in derived_tables) / 2 if continuous else None
    )

    def refresh_all(*_) -> None:
        for table in derived_tables:
            table.refresh()

    output_tables = [derived.table for derived in derived_tables]
    with LagMonitor(output_tables, report), watching_overdue(output_tables, alarm):
        refresh_all()
        run_stream(commits_df, checkpoint, refresh_all, Pace(trigger_interval))


def follow_query(
    spark: SparkSession,
    table: str,
    query: str,
    output: str,
    checkpoint: str,
    continuous: bool = False,
    target_lag: timedelta | None = None,
    role: str | None = None,
) -> DerivedTable:
    """Refresh a SQL query's result as its source table changes. The query refers to the table as {source}.

    A ``role`` is required to read a table that has policies.
    """

    def run_query(source_df: DataFrame) -> DataFrame:
        return spark.sql(query, source=source_df)

    derived = DerivedTable(
        LineageTable.open(spark, table),
        output,
        run_query,
        target_lag,
        definition=query,
        role=role,
    )
    refresh_on_commit([derived], checkpoint, continuous)
    return derived
