"""Query plan inspection. PySpark exposes this information only through ``explain``, so it is read
from the JVM, and that access is confined to this module."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is based on its input file sizes."""
    return int(str(_get_optimized_plan(df).stats().sizeInBytes()))


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the inputs of ``df``. Unlike ``estimated_bytes``, it is not inflated by joins."""
    return sum(
        int(str(leaf.stats().sizeInBytes()))
        for leaf in _iter_scala_seq(_get_optimized_plan(df).collectLeaves())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes, whatever unit it was set in."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def has_same_optimized_plan(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Compare plans like ``DataFrame.sameSemantics``, but after optimizations such as predicate pushdown."""
    return _get_optimized_plan(left_df).sameResult(_get_optimized_plan(right_df))


def depends_only_on(result_df: DataFrame, source_df: DataFrame) -> bool:
    """Check that ``result_df`` is deterministic, reads only ``source_df`` and does not use the current time."""
    plan, source_plan = (
        df._jdf.queryExecution().analyzed() for df in (result_df, source_df)
    )
    tree_patterns = getattr(
        source_df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return (
        plan.deterministic()
        and plan.subqueriesAll().isEmpty()
        and not plan.containsPattern(tree_patterns.CURRENT_LIKE())
        and all(
            leaf.sameResult(source_plan)
            for leaf in _iter_scala_seq(plan.collectLeaves())
        )
    )


def get_projection_source(df: DataFrame) -> str | None:
    """Return ``files``, ``range`` or ``values`` if ``df`` is only a projection of one such source, else None.

    Each row of such a projection has a position that is stable across recomputation.
    """
    plan = _get_optimized_plan(df)
    while plan.nodeName() == "Project":
        plan = plan.child()
    if plan.nodeName() == "Range":
        return "range" if plan.numSlices().isDefined() else None
    return {"LogicalRelation": "files", "LocalRelation": "values"}.get(plan.nodeName())


def _iter_scala_seq(scala_seq) -> Iterator:
    return map(scala_seq.apply, range(scala_seq.size()))


def get_referenced_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns referenced by the last ``select`` of ``df``."""
    return {
        column.name()
        for column in _iter_scala_seq(
            df._jdf.queryExecution().analyzed().references().toSeq()
        )
    }


def classify_additive_columns(df: DataFrame) -> dict[str, str] | None:
    """Classify each output column of a simple GROUP BY as a ``key``, a row ``count`` or a ``sum``.

    Return None unless the query has only such exact aggregates over filters and projections of one
    table, and outputs all its grouping keys and a row count. Such a query is additive: its result
    can be computed by summing the partial results for any split of the input.
    """
    plan = _get_optimized_plan(df)
    if plan.nodeName() != "Aggregate":
        return None
    child_plan = plan.child()
    grouping_keys = list(_iter_scala_seq(plan.groupingExpressions()))
    while child_plan.nodeName() in ("Project", "Filter"):
        child_plan = child_plan.child()

    def classify_column(column) -> str | None:
        expr = column.child() if column.nodeName() == "Alias" else column
        if any(key.semanticEquals(expr) for key in grouping_keys):
            return "key"
        if (
            expr.nodeName() != "AggregateExpression"
            or expr.isDistinct()
            or expr.filter().isDefined()
        ):
            return None
        agg_function = expr.aggregateFunction()
        if agg_function.nodeName() == "Count" and not any(
            arg.nullable() for arg in _iter_scala_seq(agg_function.children())
        ):
            return "count"
        is_exact_type = (
            agg_function.dataType().typeName().startswith(("long", "decimal"))
        )
        return (
            "sum"
            if agg_function.nodeName() in ("Count", "Sum") and is_exact_type
            else None
        )

    roles_by_column = dict(
        zip(
            df.columns,
            map(classify_column, _iter_scala_seq(plan.aggregateExpressions())),
            strict=True,
        )
    )
    roles = list(roles_by_column.values())
    is_additive = (
        None not in roles
        and "count" in roles
        and roles.count("key") == len(grouping_keys) > 0
    )
    return (
        roles_by_column
        if is_additive and child_plan.nodeName() == "LogicalRelation"
        else None
    )
