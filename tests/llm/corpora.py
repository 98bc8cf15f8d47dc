"""Small test corpora. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.corpus import DOCUMENTS
from rowtide.sources.literals import create_local_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "tu", "sa"],
    "bb": ["brü", "schö", "eck", "ung", "pf", "ärz"],
    "cc": ["да", "ло", "ми", "ст", "ру", "же"],
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "SIZE",
    "row",
    "id",
    "rank",
    "_fields",
    "_task",
    "fingerprint",
    "n_words",
    "kept",
    "found",
    "host",
    "label",
    "count",
    "part",
    "license",
    "a.b c",
)


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    line = random_text(rng, 7)
    return [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "One two",
        "ÉA éa still one\x1cword 😀 İ\x00x",
        "12 34 #$% <&>|*",
        f"{line}\n\n{line}\n \n \n{line}\r\n{line}",
        "a " * 40,
        random_text(rng, 300_000),
    ]


def edge_case_rows() -> list[tuple]:
    """Return ``DOCUMENTS`` rows with every edge-case text, nulls in every column, and duplicate rows and ids."""
    texts = enumerate(edge_case_texts())
    rows = [
        (n, text, "aa" if n % 3 else None, f"s{n % 2}" if n % 4 else None, None)
        for n, text in texts
    ]
    return [
        *rows,
        rows[4],
        rows[7],
        (None, "no id here at all", "aa", "s0", 17),
        (3, "another text", None, "s1", 12),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a ``DOCUMENTS`` DataFrame from ``rows``, padding omitted trailing columns with nulls."""
    return create_local_df(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS.schema
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def tokenize_words(
    text: str | None, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    normalized = (text or "").translate(
        str.maketrans(ascii_uppercase, ascii_lowercase) if lower else {}
    )
    return re.findall(pattern, normalized)
