"""Text corpus table definitions and DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.names import quoted
from rowtide.sources.inputs import Dataset

DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
# Binary (0 or 1) annotator labels for a subset of the documents.
LABELS = Dataset("labels", "doc_id bigint, quality int, toxic int")
# Evaluation items that must not leak into the training data.
BENCHMARK = Dataset("benchmark", "item_id bigint, text string")
PAGES = Dataset("pages", "page_id bigint, url string, html string")
CONVERSATIONS = Dataset(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
EMBEDDINGS = Dataset("embeddings", "vec_id bigint, embedding array<float>, label int")

WORD = r"[^\x20\x09-\x0D]+"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_count(text_column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(WORD)).cast("long")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(num_folds: int, fold: int, id_column: str = "doc_id") -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. False for a null id.

    The split is reproducible in other tools, and a document stays in its fold as the corpus grows.
    """
    checksum = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return F.coalesce(checksum % num_folds == fold, F.lit(False))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct to ``df`` as columns, replacing any columns with the same names."""
    temp_column = unique_column_name(df, "_fields")
    with_struct_df = df.withColumn(temp_column, struct_col)
    field_names = {
        name.lower() for name in with_struct_df.schema[temp_column].dataType.names
    }
    return with_struct_df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        f"{temp_column}.*",
    )


def prevent_recomputation(value: Column) -> Column:
    """Wrap ``value`` so Spark does not re-evaluate it for each downstream filter. Use as a top-level column."""
    return F.explode(F.array(value))


def unpack_row(packed_df: DataFrame, *added: str) -> DataFrame:
    """Select the fields of the ``row`` struct, then the ``added`` columns, which replace same-named fields.

    Packing its input into that struct lets an operator add intermediate columns without name collisions.
    """
    retained_fields = (
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in added
    )
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in retained_fields), *added
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[str]], *column_names: str
) -> DataFrame:
    """Create a small DataFrame of strings embedded in the query plan, so no Python worker is needed."""
    values = F.lit([list(row) for row in rows]).cast("array<array<string>>")
    exploded_df = spark.range(0, 1, 1, 1).select(F.explode(values).alias("values"))
    return exploded_df.select(
        *(F.col("values")[index].alias(name) for index, name in enumerate(column_names))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` labels and return their documents' ``text`` with a boolean ``label``.

    Labels are sampled by a hash of ``doc_id``, so the result is deterministic. Only the sample is
    broadcast, which avoids shuffling the text. Null ids and null labels are excluded.
    """
    valid_labels = (
        labels.select("doc_id", (F.col(label_column).cast("int") != 0).alias("label"))
        .dropna()
        .distinct()
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in this context as soon as the query finishes.

    Intended for steps whose results are materialized. Spark would otherwise wait for garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
