"""Quality filtering with interpretable rules learned from labelled text statistics."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.corpus import sample_labelled_docs, with_struct_fields
from rowtide.llm.decision_list import Rule, first_matching_rule, learn_rules
from rowtide.llm.words import Words, apply_text_udf

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
MAX_EXAMPLES = 50_000
# Character classes to count, keyed by output column.
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    *CHARACTER_CLASSES,
)
# Features available to the rules besides ``n_words``. Ratios are comparable across text lengths.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _assign_word_ids(words: Words) -> np.ndarray:
    """Assign an id to each distinct (text, word) pair, in order of first occurrence."""
    ids, vocabulary = words.encode()
    return pd.factorize(words.owner * len(vocabulary) + ids)[0]


def _is_first_occurrence(word_ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(word_ids), prepend=-1) > 0


def _in_repeated_window(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated n-grams. Unique prefixes are pruned at each step, so few are compared in full."""
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_ids = word_ids[starts]
    for offset in range(1, REPEAT_WINDOW):
        ngram_ids = pd.factorize(ngram_ids * len(word_ids) + word_ids[starts + offset])[
            0
        ]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.split(texts)
    lines = Words.split(texts, b"\n")
    word_ids = _assign_word_ids(words)
    data = words.data.tobytes()

    def count_bytes(characters: bytes) -> np.ndarray:
        is_match = np.frombuffer(
            data.translate(bytes(byte in characters for byte in range(256))), bool
        )
        return np.diff(np.searchsorted(np.flatnonzero(is_match), words.text_starts))

    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    return {
        "n_words": words.counts,
        # Subtract UTF-8 continuation bytes (0x80 to 0xBF) to count code points.
        "word_chars": words.total(words.ends - words.starts)
        - count_bytes(bytes(range(0x80, 0xC0))),
        "n_dup_lines": lines.total(
            has_word & ~_is_first_occurrence(_assign_word_ids(lines))
        ),
        "n_repeat_words": words.total(_in_repeated_window(words, word_ids)),
        "n_lines": lines.total(has_word),
        "n_distinct_words": words.total(_is_first_occurrence(word_ids)),
        **{
            name: count_bytes(characters)
            for name, characters in CHARACTER_CLASSES.items()
        },
    }


def text_statistics(text: str | Column = "text") -> Column:
    """Return a struct of ``STATISTICS`` computed over the full text. All fields are 0 for null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are split
    on line feeds and counted only if they contain a word; ``n_dup_lines`` counts duplicates of an
    earlier line. ``n_repeat_words`` counts words in any 5-gram that occurs more than once in the text.
    """
    return apply_text_udf(
        _measure, ", ".join(f"{name}: bigint" for name in STATISTICS), text
    )


def _feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"n_words": F.col("n_words"), **ratios}


def _fails_base_check() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    max_rules: int | None = None,
    max_conditions: int | None = None,
) -> list[Rule]:
    """Learn rules that reject ``docs`` labelled 0 and keep those labelled 1, joining ``labels`` on ``doc_id``.

    Rules are fitted on the deduplicated statistics of at most ``max_examples`` documents that pass
    the base check. Null labels are ignored, and no rules are returned if there are no labels.
    The number of rules and conditions is unlimited by default.
    """
    stats_df = with_struct_fields(
        sample_labelled_docs(docs, labels, label, max_examples), text_statistics()
    )
    features = (column.alias(name) for name, column in _feature_columns().items())
    # Select the base check as a column; filtering on it would make Spark compute the statistics twice.
    examples = stats_df.select(
        *features, _fails_base_check().alias("base_failed"), "label"
    ).distinct()
    sample = (
        examples.orderBy(F.xxhash64(*examples.columns))
        .limit(max_examples)
        .toArrow()
        .to_pandas()
    )
    sample = sample[~sample["base_failed"]]
    return learn_rules(
        sample[list(_feature_columns())],
        ~sample["label"].to_numpy(bool),
        max_rules,
        max_conditions,
    )


def evaluate_quality(
    docs: DataFrame, rules: list[Rule], text: str = "text"
) -> DataFrame:
    """Add ``text_statistics`` and quality results to every row, replacing columns with the same names.

    ``base_failed`` is true if the text has fewer than 10 words or more than 20% repeated words.
    ``rule`` is the first learned rule that rejects the text, and ``kept`` is true if the text passes
    both the base check and the rules. Null and empty texts fail the base check. Rows are evaluated
    independently, including duplicates, and empty input gives empty output. Texts are never split,
    so the longest must fit in task memory.
    """
    rule = first_matching_rule(rules, _feature_columns())
    is_kept = ~_fails_base_check() & rule.isNull()
    result = F.struct(
        _fails_base_check().alias("base_failed"),
        is_kept.alias("kept"),
        rule.alias("rule"),
    )
    return with_struct_fields(with_struct_fields(docs, text_statistics(text)), result)
