"""Mix sources to target weights with systematic sampling, using only DataFrame operations.

Each source's documents are sorted by size and their expected copy counts are accumulated from a random
offset. A document is sampled once for each integer that its interval of the cumulative sum crosses.
Its copy count is therefore the expected count rounded up or down, and each source misses its target by
at most its longest document. Ranking uses range partitioning, so it tolerates any skew between sources.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.corpus import unpack_row, word_count
from rowtide.operators.numbering import add_row_numbers
from rowtide.operators.rows import union_all
from rowtide.operators.skew import join_lookup, join_sparse
from rowtide.sources.scratch import materialize, materialize_with_metrics

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]
# Sum weights as decimals so the result does not depend on row order.
WEIGHT_TYPE = "decimal(28, 12)"
OFFSET_STEPS = 1 << 20


def weights_by_source(
    weights: Mapping[str, float], others: float = 0.0
) -> WeightFunction:
    """Return a function that looks up each source in ``weights``, using ``others`` for unlisted or null sources."""
    pairs = chain.from_iterable(
        (name, float(weight)) for name, weight in weights.items()
    )
    weight_map = F.create_map(*map(F.lit, pairs)).cast("map<string, double>")
    weight = F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(others))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", F.col("source").isNull())
        numbered = add_row_numbers(
            flagged, order_by=["is_null", "source"], name="place"
        )
        weight = F.lit([float(weight) for weight in cycle])[F.col("place") % len(cycle)]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def compute_source_targets(
    sources: DataFrame, weights: WeightFunction, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` size to a DataFrame with one row per ``source`` and its ``source_size``.

    Allocates ``budget`` times the total size across sources by weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed by weight (water-filling).
    Each iteration raises the allocation per unit of weight until the uncapped sources would absorb
    the remaining budget, stopping when no more sources reach their cap. This is Newton's method, so
    it needs few iterations, and each is a single aggregation, so it scales to any number of sources.
    """
    weighted = weights(sources).withColumn(
        "weight", F.greatest("weight", F.lit(0)).cast(WEIGHT_TYPE)
    )
    weighted, totals = materialize_with_metrics(
        weighted, size=F.sum("source_size"), weight=F.sum("weight")
    )
    cap = F.col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    capped_size = 0
    uncapped_weight = totals["weight"]
    while uncapped_weight:
        size_per_weight = max(
            size_per_weight,
            (budget * totals["size"] - max_epochs * capped_size)
            / float(uncapped_weight),
        )
        is_capped = cap <= size_per_weight * F.col("weight")
        sums = F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        previous_weight, (capped_size, uncapped_weight) = (
            uncapped_weight,
            weighted.agg(*sums).first(),
        )
        if uncapped_weight == previous_weight:
            break
    return weighted.withColumn(
        "target", F.least(cap, size_per_weight * F.col("weight"))
    ).drop("weight")


def _with_sizes(
    docs: DataFrame, size: Column | None, source: str, id_column: str, seed: int
) -> DataFrame:
    sized_docs = docs.select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        F.greatest(word_count() if size is None else size, F.lit(0))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(seed), id_column).alias("draw"),
    )
    # Hash the whole row to break ties between rows with the same id.
    return sized_docs.withColumn("content", F.xxhash64(F.to_json("row")))


def _expected_copies() -> Column:
    return F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))


def _planned(
    sized_docs: DataFrame,
    weights: WeightFunction,
    budget: float,
    max_epochs: float,
    seed: int,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return ``sized_docs`` with a ``copies`` column, and a function that joins per-source targets to a DataFrame."""
    ranked = add_row_numbers(
        sized_docs, order_by=["source", "size", "draw", "content"], name="rank"
    )
    sources = ranked.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("rank").alias("first")
    )
    targets, metrics = materialize_with_metrics(
        compute_source_targets(sources, weights, budget, max_epochs)
    )
    with_targets = partial(
        join_lookup, lookup=targets, on="source", null_safe=True, count=metrics["rows"]
    )

    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    )
    # The expected copy count is constant within a source, so the prefix sum reduces to a multiplication.
    expected = _expected_copies()
    index_in_source = F.col("rank") - F.col("first")
    sample_count = F.floor(offset + expected * (index_in_source + 1)) - F.floor(
        offset + expected * index_in_source
    )
    copies = F.when(
        F.col("size") > 0, F.least(sample_count, F.ceil(expected))
    ).otherwise(0)
    return with_targets(ranked).withColumn("copies", copies), with_targets


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    source: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` and number of ``copies``, and its source's ``source_size`` and ``target``.

    Existing columns with these names are replaced. ``size`` defaults to the word count of ``text``;
    see ``compute_source_targets`` for the targets. No row gets more than ``ceil(max_epochs)`` copies.
    The result is deterministic for a given ``seed`` and input, regardless of row order or partitioning.

    Null is treated as a separate source. Null or empty text has size 0 and gets no copies. Duplicate
    rows and rows with a null id are treated like any other document. Empty input gives empty output.
    """
    plan, _ = _planned(
        _with_sizes(docs, size, source, id_column, seed),
        weights,
        budget,
        max_epochs,
        seed,
    )
    return unpack_row(plan, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    source: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, numbering the copies from 1 in ``copy_no``.

    The plan is computed from ids and sizes; only rows with duplicate ids are shuffled in full. The
    other rows stay in their partitions and get their source's default copy count, unless their id
    has an override.
    """
    sized_docs = _with_sizes(docs, size, source, id_column, seed)
    keys = materialize(sized_docs.select("source", "size", "draw"))
    duplicate_keys, duplicate_metrics = materialize_with_metrics(
        keys.groupBy("draw").count().filter(F.col("count") > 1).select("draw")
    )
    duplicate_id_rows = sized_docs.limit(0)
    has_duplicate_id = F.lit(False)
    if duplicate_metrics["rows"]:
        duplicate_id_rows = join_sparse(
            sized_docs,
            duplicate_keys,
            ["draw"],
            "left_semi",
            count=duplicate_metrics["rows"],
        )
        has_duplicate_id = F.isnotnull("row")
        keys = join_lookup(
            keys, duplicate_keys, "draw", "left_anti", count=duplicate_metrics["rows"]
        )
    plan, with_targets = _planned(
        union_all([duplicate_id_rows, keys]), weights, budget, max_epochs, seed
    )

    default_copies = F.round(_expected_copies()).cast("long")
    non_default = plan.filter(
        ~has_duplicate_id & (F.col("copies") != default_copies)
    ).select("draw", "copies")
    overrides, override_metrics = materialize_with_metrics(
        non_default.union(duplicate_keys.withColumn("copies", F.lit(0)))
    )
    rows = join_sparse(
        with_targets(sized_docs),
        overrides,
        ["draw"],
        "left",
        count=override_metrics["rows"],
    )
    rows = union_all(
        [
            rows.withColumn("copies", F.coalesce("copies", default_copies)),
            plan.filter(has_duplicate_id),
        ]
    )
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return unpack_row(rows.withColumn("copy_no", F.explode(copy_numbers)), "copy_no")
