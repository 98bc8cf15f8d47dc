"""Regex-based PII detection for tables and for records of named text cells."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.names import quoted
from rowtide.operators.skew import join_lookup

# One unanchored pattern per PII type. The email pattern matches a single character before the @,
# which is enough to detect an address and keeps matching linear on long texts.
PII_DETECTORS = {
    "EMAIL": r"[A-Za-z0-9._-]@[A-Za-z0-9-]+\.[A-Za-z]{2}",
    "PHONE": r"[0-9]{3}[- ][0-9]{3}[- ][0-9]{4}",
    "IPV4": r"([0-9]{1,3}\.){3}[0-9]{1,3}",
}
MASKED_VALUE = "***"


def explode_named_cells(records_df: DataFrame) -> DataFrame:
    """Return one row per named cell, with its 1-based position in the record as ``cell_no``."""
    cells_df = records_df.select(
        "record_id", F.posexplode("cells").alias("place", "cell")
    )
    return cells_df.select(
        "record_id", (F.col("place") + 1).alias("cell_no"), "cell.*"
    ).filter(F.col("column_name").isNotNull())


def count_detector_matches(
    cells_df: DataFrame,
    detectors: Mapping[str, str] = PII_DETECTORS,
    min_match_ratio: float = 0.5,
) -> DataFrame:
    """Count non-null values and matches per column and detector, setting ``proposed`` at or above ``min_match_ratio``."""
    text = F.col("cell_text")
    counts_df = (
        cells_df.filter(text.isNotNull())
        .groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("values_seen"),
            *(
                F.count_if(text.rlike(pattern)).alias(name)
                for name, pattern in detectors.items()
            ),
        )
    )
    matches_df = counts_df.unpivot(
        ["column_name", "values_seen"], list(detectors), "detector", "matches"
    )
    is_proposed = F.col("matches") >= F.col("values_seen") * min_match_ratio
    return matches_df.select(
        "column_name",
        "detector",
        "values_seen",
        "matches",
        is_proposed.alias("proposed"),
    )


def detect_sensitive_columns(
    df: DataFrame,
    detectors: Mapping[str, str] = PII_DETECTORS,
    min_match_ratio: float = 0.5,
) -> list[str]:
    """Find, in one scan, the string columns where a detector matches at least ``min_match_ratio`` of non-null values."""
    string_cols = {
        name: F.col(quoted(name)) for name, dtype in df.dtypes if dtype == "string"
    }

    def is_sensitive(text: Column) -> Column:
        max_matches = F.array_max(
            F.array(
                *(F.count_if(text.rlike(pattern)) for pattern in detectors.values())
            )
        )
        return (F.count(text) > 0) & (max_matches >= F.count(text) * min_match_ratio)

    sensitive_flags = (
        df.agg(*map(is_sensitive, string_cols.values())).first() if string_cols else ()
    )
    return [
        name for name, flag in zip(string_cols, sensitive_flags, strict=True) if flag
    ]


def mask_cells(cells_df: DataFrame, sensitive_columns_df: DataFrame) -> DataFrame:
    """Mask every value in the columns listed in ``sensitive_columns_df``, whether or not it matches a detector."""
    lookup_df = (
        sensitive_columns_df.select("column_name")
        .distinct()
        .withColumn("masked", F.lit(True))
    )
    is_masked = F.col("masked").isNotNull()
    return join_lookup(cells_df, lookup_df, "column_name", "left").withColumns(
        {
            "cell_text": F.when(is_masked, MASKED_VALUE).otherwise(F.col("cell_text")),
            "masked": is_masked,
        }
    )
