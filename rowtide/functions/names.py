"""Helpers for SQL identifiers, quoting and display labels."""

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Identifiers that need no quoting in engines that upper-case unquoted names.
UNQUOTED_IDENTIFIER_PATTERN = r"\A[A-Z_][A-Z0-9_$]*\z"

# Maps file name suffixes to file types.
FILE_TYPES = {"-deletes.puffin": "DELETION_VECTOR", ".parquet": "DATA_FILE"}


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def resolve_name(name: str, declared_names: Collection[str]) -> str:
    """Resolve ``name`` against ``declared_names`` case-insensitively.

    An exact match takes precedence. An unmatched or ambiguous name is returned unchanged.
    """
    matches = [
        candidate for candidate in declared_names if candidate.lower() == name.lower()
    ]
    return matches[0] if len(matches) == 1 else name


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for statements that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ascii_upper(name: Column) -> Column:
    """Upper-case ASCII letters only. Unlike ``upper``, this leaves accented letters unchanged."""
    return F.translate(name, ascii_lowercase, ascii_uppercase)


def needs_quotes(name: Column) -> Column:
    return ~name.rlike(UNQUOTED_IDENTIFIER_PATTERN)


def row_label(row_id: Column) -> Column:
    """Format a row id for display as 16 hexadecimal digits, a colon and its decimal value."""
    return F.concat(F.lpad(F.hex(row_id), 16, "0"), F.lit(":"), row_id.cast("string"))


def file_type(file_name: Column) -> Column:
    """Classify a file as DELETION_VECTOR, DATA_FILE or OTHER by its case-sensitive suffix."""
    cases = [
        F.when(file_name.endswith(suffix), type_name)
        for suffix, type_name in FILE_TYPES.items()
    ]
    return F.coalesce(*cases, F.lit("OTHER"))
