"""Column expressions that extract the passages of a text that may state its license."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Passage forms: a whole license file, its first two lines, a short license quoted in full,
# the expression of an SPDX tag, and any other sentence that mentions licensing or rights.
FILE = "file"
TITLE = "title"
QUOTED = "quoted"
TAG = "tag"
SENTENCE = "sentence"

KEYWORD_PATTERN = "licen[cs]|copyright|rights reserved|permission|public domain|proprietary|unauthorized"
# The extra keywords apply only in license files and texts that already match KEYWORD_PATTERN.
EXTENDED_KEYWORD_PATTERN = (
    f"{KEYWORD_PATTERN}|commercial|free software|redistribution and use"
)
# A sentence ends at terminal punctuation, at a line that is blank apart from comment markers,
# or at any other line break that does not look like a mid-sentence wrap.
SENTENCE_BREAK_PATTERN = (
    r"(?<=[.!?])\s++(?=\D)|\n[ \t\r#*/;%-]*\n|(?<![\p{L}\d,;)\r])\r?\n"
)
FIRST_TWO_LINES_PATTERN = r"\A\s*(\S[^\n]*\s*[^\n]*)"
QUOTED_LICENSE_PATTERN = (
    r"(?is)(?:permission is hereby granted|permission to use, copy|redistribution and use in).{100,3000}?"
    r"(?:dealings\W+in\W+the\W+software|performance\W+of\W+this\W+software|possibility\W+of\W+such\W+damage)"
)
_SPDX_OPERAND_PATTERN = r"[( ]*\w[\w.:-]*[\w+](?: *\))*+"
SPDX_TAG_PATTERN = rf"(?i)SPDX-License-Identifier:[ \t]*({_SPDX_OPERAND_PATTERN}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_OPERAND_PATTERN})*+)"
# The Commons Clause is appended to a well-known license and restricts the rights its title implies.
COMMONS_CLAUSE_PATTERN = r"(?i)commons\s+clause"
# Phrases that place a work under a license, excluding references back to one already named.
GRANT_PATTERN = (
    r"\b(?:(?:licensed|released|distributed|available|published) under(?! the terms)|(?:under|subject to) the terms of)"
    r" (?!(?:the|this) license\b)|permission is hereby granted|redistribution and use|commercial"
    r"|governed by (?!(?:the|this) license\b|.*\blicense file\b)"
)
LICENSE_FIELD_PATTERN = r"(?im)^\W{0,8}licen[cs]e *:"
DATE_PATTERN = r"\d{1,2} (?:january|february|march|april|may|june|july|august|september|october|november|december) \d{4}"
TOKEN = r"\d+(?:\.\d+)*+|\p{L}[\p{L}\d]*"
VERSION_PATTERN = r"\A\d(?:\.\d+)*+\z"
# Normalize equivalent spellings: "GPLv3" to "GPL 3", version 2.0 to 2, and Library GPL to Lesser GPL.
SPELLING_NORMALIZATIONS = {
    "licenc": "licens",
    r"library\W+general": "lesser general",
    rf"{DATE_PATTERN}|(?:(?<=gpl)|\b)v(?=\d)|(?<=\d)\.0(?!\.?\d)": " ",
}


def words(text: Column) -> Column:
    """Tokenize a text into lowercase words and numbers, normalizing spellings and removing dates."""
    normalized = F.lower(text)
    for pattern, replacement in SPELLING_NORMALIZATIONS.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.regexp_extract_all(normalized, F.lit(TOKEN), 0)


def is_license_grant(text: Column) -> Column:
    return F.array_join(words(text), " ").rlike(GRANT_PATTERN) | text.rlike(
        LICENSE_FIELD_PATTERN
    )


def _extract_license_sentences(text: Column) -> Column:
    """Extract sentences with a license keyword, trimming unrelated leading and trailing lines of prose or code."""
    sentences = F.filter(
        F.split(text, SENTENCE_BREAK_PATTERN),
        lambda sentence: sentence.rlike(f"(?i){EXTENDED_KEYWORD_PATTERN}"),
    )
    keyword_lines_pattern = rf"(?dims)^[^\n]*?(?:{EXTENDED_KEYWORD_PATTERN})(?:.*(?:{EXTENDED_KEYWORD_PATTERN}|\bversion\b))?[^\n]*"
    return F.transform(
        sentences, lambda sentence: F.regexp_extract(sentence, keyword_lines_pattern, 0)
    )


def passages(text: Column, is_license_file: Column) -> Column:
    """Extract each passage's ``form`` and ``text``; null unless the text is a license file or has a license keyword."""

    def array_if(condition: Column, passage: Column) -> Column:
        return F.array_compact(F.array(F.when(condition, passage)))

    def to_passage_structs(form: str, texts: Column) -> Column:
        return F.transform(
            F.array_distinct(texts),
            lambda passage: F.struct(F.lit(form).alias("form"), passage.alias("text")),
        )

    all_passages = F.concat(
        to_passage_structs(FILE, array_if(is_license_file, text)),
        to_passage_structs(
            TITLE,
            array_if(
                is_license_file & ~text.rlike(COMMONS_CLAUSE_PATTERN),
                F.regexp_extract(text, FIRST_TWO_LINES_PATTERN, 1),
            ),
        ),
        to_passage_structs(
            QUOTED, F.regexp_extract_all(text, F.lit(QUOTED_LICENSE_PATTERN), 0)
        ),
        to_passage_structs(TAG, F.regexp_extract_all(text, F.lit(SPDX_TAG_PATTERN), 1)),
        to_passage_structs(
            SENTENCE,
            _extract_license_sentences(
                F.regexp_replace(
                    text, f"{QUOTED_LICENSE_PATTERN}|{SPDX_TAG_PATTERN}", "\n\n"
                )
            ),
        ),
    )
    return F.when(is_license_file | text.rlike(f"(?i){KEYWORD_PATTERN}"), all_passages)
