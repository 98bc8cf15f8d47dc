"""Parse raw text into typed rows and quarantine invalid records."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Parser = Callable[[Column], Column]


def validate(
    df: DataFrame, parsers: Mapping[str, Parser], required_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into parsed valid rows and unparsed rejected rows with a ``reason`` column.

    A parser returns null for invalid text. Null input is accepted unless the column is in
    ``required_cols``. The reason lists every failed check as ``BAD_<COLUMN>`` or ``NULL_<COLUMN>``.
    """
    parsed_cols = {name: parse(F.col(name)) for name, parse in parsers.items()}
    failures = [
        *(
            F.when(F.col(n).isNotNull() & v.isNull(), f"BAD_{n.upper()}")
            for n, v in parsed_cols.items()
        ),
        *(
            F.when(F.col(name).isNull(), f"NULL_{name.upper()}")
            for name in required_cols
        ),
    ]
    reason = F.concat_ws(",", *failures)
    valid_df = df.filter(reason == "").withColumns(parsed_cols)
    return valid_df, df.filter(reason != "").withColumn("reason", reason)
