"""PII detection, tagging and masking for order records."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.names import quoted
from rowtide.operators import note_model
from rowtide.operators.classify import (
    count_detector_matches,
    mask_cells,
    explode_named_cells,
)
from rowtide.operators.evolution import Field, diff_schemas
from rowtide.operators.feed import filter_commit_range
from rowtide.operators.records import SchemaHistory, get_last_cell_value
from rowtide.plans.admin import PII_TYPE_TAG, classify_table, read_table
from rowtide.plans.governance import CATEGORY, PERSONAL
from rowtide.sources.inputs import BATCHES, SCHEMA_CHANGES
from rowtide.sources.scratch import materialize, scratch_location
from rowtide.tables.snapshot import Step
from rowtide.tables.table import Table

log = logging.getLogger(__name__)

TAG_SCHEMA = "column_name string, tag_name string, tag_value string, detector string"
NOTE_COLUMN = "delivery_note"
FLAG_THRESHOLD = 0.5


def propose_tags(spark: SparkSession, batches: str, tags: str) -> DataFrame:
    """Scan all values, write a tag for each likely PII column, and return the detector match counts."""
    match_counts_df = materialize(
        count_detector_matches(explode_named_cells(BATCHES.read(spark, batches)))
    )
    proposed_tags_df = match_counts_df.filter("proposed").select(
        "column_name", F.lit(CATEGORY), F.lit(PERSONAL), "detector"
    )
    Table.create(spark, tags, TAG_SCHEMA).overwrite(proposed_tags_df, by_position=True)
    return match_counts_df


def publish_masked(spark: SparkSession, batches: str, output: str) -> Table:
    """Classify the columns, then write their tags and a copy of the data with sensitive columns masked."""
    sensitive_columns_df = propose_tags(spark, batches, f"{output}/tags").filter(
        "proposed"
    )
    return Table.save(
        mask_cells(
            explode_named_cells(BATCHES.read(spark, batches)), sensitive_columns_df
        ),
        f"{output}/cells",
    )


def _read_notes(spark: SparkSession, batches_path: str) -> DataFrame:
    return BATCHES.read(spark, batches_path).select(
        "record_id",
        "commit_seq",
        F.coalesce(get_last_cell_value(F.lit(NOTE_COLUMN)), F.lit("")).alias("note"),
        F.col("steward_flag").alias("label"),
    )


def _score_with_saved_model(model_path: str, notes_df: DataFrame) -> DataFrame:
    """Score notes with the saved model. A freshly fitted one references its session and cannot be serialized to tasks."""
    scored_df = note_model.score(PipelineModel.load(model_path), notes_df).drop("note")
    return scored_df.withColumn("flagged", F.col("score") >= FLAG_THRESHOLD)


def train_note_model(
    spark: SparkSession, batches: str, model: str, train_until: int = 150
) -> DataFrame:
    """Train on data steward labels up to commit ``train_until``, save the model and score every record.

    Later labels are ``held_out``: they are used only for evaluation, and the metrics are logged.
    """
    notes_df = _read_notes(spark, batches)
    is_labelled = F.col("label").isNotNull()
    is_after_cutoff = F.col("commit_seq") > train_until
    note_model.train(notes_df.filter(is_labelled & ~is_after_cutoff)).save(model)
    scored_df = materialize(
        _score_with_saved_model(model, notes_df).withColumn(
            "held_out", is_labelled & is_after_cutoff
        )
    )
    log.info(
        "on held-out labels: %s",
        note_model.evaluate(scored_df.filter("held_out"), FLAG_THRESHOLD),
    )
    return scored_df.select("record_id", "score", "flagged", "held_out")


def score_notes(spark: SparkSession, batches: str, model: str) -> DataFrame:
    """Score new batches with a saved model."""
    return _score_with_saved_model(model, _read_notes(spark, batches)).select(
        "record_id", "score", "flagged"
    )


def classify_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that match the email, phone number and IP address patterns."""
    return propose_tags(spark, BATCHES.path(data_dir), scratch_location(spark))


def classify_then_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every named cell, masked if its column is classified as sensitive."""
    return publish_masked(spark, BATCHES.path(data_dir), scratch_location(spark)).read()


def learned_sensitive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each record's delivery note contains PII."""
    return train_note_model(spark, BATCHES.path(data_dir), scratch_location(spark))


def _stored_fields(history: SchemaHistory, commit: int | None) -> list[Field]:
    """Return the fields at ``commit`` with their stored names. Spark column names are case-insensitive,
    so a name that differs from another column's only by case is suffixed with its field id.
    """

    def disambiguate(field: Field) -> Field:
        other_names = (
            entry.name
            for entry in history.namings()
            if entry.id != field.id and entry.name != field.name
        )
        has_collision = field.name.casefold() in {
            "record_id",
            *map(str.casefold, other_names),
        }
        return (
            replace(field, name=f"{field.name} #{field.id}") if has_collision else field
        )

    return list(map(disambiguate, history.fields(commit)))


def store_and_classify(
    spark: SparkSession,
    batches: str,
    schema_changes: str,
    table: str,
    scans: Sequence[int] = (80, 160),
) -> Table:
    """Load the records into a wide table, applying their schema changes, and classify the table
    after loading up to each commit in ``scans``. A rerun skips completed steps."""
    records_df = BATCHES.read(spark, batches)
    history = SchemaHistory.read(SCHEMA_CHANGES.read(spark, schema_changes))
    target, fields, previous_commit = (
        Table.create(spark, table, "record_id bigint"),
        [],
        None,
    )
    for stage, commit in enumerate([*sorted(scans), None]):
        previous_fields, fields = fields, _stored_fields(history, commit)
        target.alter(
            *diff_schemas(previous_fields, fields), step=Step("columns", stage)
        )
        field_ids = {field.name: field.id for field in fields}
        batch_df = history.project(
            filter_commit_range(records_df, previous_commit, commit),
            field_ids,
            "record_id",
        )
        target.append(batch_df, step=Step("rows", stage))
        if commit is not None and not target.snapshot().done(
            Step("columns", stage + 1)
        ):
            classify_table(spark, table)
        previous_commit = commit
    return target


def classified_table_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell of the evolved, classified table as an unprivileged reader sees it, with its column's tag."""
    table = store_and_classify(
        spark,
        BATCHES.path(data_dir),
        SCHEMA_CHANGES.path(data_dir),
        scratch_location(spark),
    )
    history = SchemaHistory.read(SCHEMA_CHANGES.load(spark, data_dir))
    governance = table.governance()

    def build_cell_struct(field: Field, stored_field: Field) -> Column:
        raw_tag = governance.get_tag(PII_TYPE_TAG, stored_field.name)
        tag = None if raw_tag is None else raw_tag.removesuffix(f" #{field.id}")
        return F.struct(
            F.lit(field.name),
            F.lit(tag).cast("string"),
            F.col(quoted(stored_field.name)).alias("text"),
        )

    cells = F.array(
        *map(build_cell_struct, history.fields(), _stored_fields(history, None))
    )
    typed_cells = cells.cast(
        "array<struct<column_name: string, tagged_as: string, cell_text: string>>"
    )
    return read_table(spark, table.location).select("record_id", F.inline(typed_cells))
