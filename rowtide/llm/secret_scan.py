"""Detect and redact credentials, with all rules compiled into one deterministic finite automaton (DFA).

The combined DFA scans each text once in reverse to find which rules have a match starting at each
byte. Its cost is independent of the number of rules, and it never backtracks. Smaller per-rule
DFAs then run only at those offsets to determine the match spans. Texts are scanned within their
partitions, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.corpus import prevent_recomputation, with_struct_fields
from rowtide.llm.dfa import BOUNDARY_BYTE, START_STATE, Dfa
from rowtide.llm.words import apply_text_udf, to_struct_array


@dataclass(frozen=True)
class SecretRule:
    """A ``secret`` pattern preceded by a ``context`` pattern, both in ``Dfa.compile`` regex syntax.

    Matches are leftmost and non-overlapping, preferring the longest context and then the longest
    secret. A match is reported only if its secret is at least ``min_length`` bytes long.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"[\w+/.=-]+",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Documented formats for common tokens, PEM private keys, and credentials in HTTP headers and URLs.
FORMAT_RULES = (
    SecretRule("github", r"(gh[pousr]|github_pat)_\w+", min_length=40),
    SecretRule("gitlab", r"glpat-[\w-]+", min_length=26),
    SecretRule("slack", r"xox[abprs]-[0-9][A-Za-z0-9-]+", min_length=24),
    SecretRule("stripe", r"[sr]k_(live|test)_[A-Za-z0-9]+", min_length=32),
    SecretRule("google", r"AIza[\w-]+", min_length=39),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=40),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=\\\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule(
        "authorization",
        r"[\w.~+/-]+=*",
        r"""(?i:authorization["']?: *["']?(bearer|basic)) +""",
        16,
    ),
    SecretRule("url_login", r"[^\s/:@]+:[^\s/@]+@", r"://", 10),
)
RULES = (*GENERIC_RULES, *FORMAT_RULES)
PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class _SecretScanner:
    rules: tuple[SecretRule, ...]
    combined: Dfa
    contexts: tuple[Dfa, ...]
    secrets: tuple[Dfa, ...]

    def _measure(self, rule_index: int, data: bytes, start: int) -> tuple[int, int]:
        """Return the byte span of the secret in a match known to begin at ``start``."""
        context_ends = reversed(list(self.contexts[rule_index].ends(data, start)))
        spans = (
            (
                secret_start,
                max(self.secrets[rule_index].ends(data, secret_start), default=0),
            )
            for secret_start in context_ends
        )
        return next((secret_start, end) for secret_start, end in spans if end)

    def _matches(
        self, texts: pa.Array, with_context: bool = False
    ) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Return the concatenated texts, their offsets, and a sorted (start, rule index, end) row per secret."""
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        data = bytes([BOUNDARY_BYTE]).join([*encoded, b""])
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        states = self.combined.states(np.frombuffer(data, np.uint8)[::-1])[::-1]
        starts = np.flatnonzero(self.combined.accepting.any(axis=1)[states])
        matches = []
        for rule_index, has_match in enumerate(
            self.combined.accepting[states[starts]].T
        ):
            end = 0
            for start in starts[has_match].tolist():
                if start >= end:
                    secret_start, end = self._measure(rule_index, data, start)
                    if end - secret_start >= self.rules[rule_index].min_length:
                        matches.append(
                            (start if with_context else secret_start, rule_index, end)
                        )
        return data, text_starts, np.array(sorted(matches), np.int64).reshape(-1, 3)

    def find(self, texts: pa.Array, with_context: bool = False) -> dict[str, pa.Array]:
        data, text_starts, matches = self._matches(texts, with_context)
        starts, rule_indices, ends = matches.T
        continuation_offsets = np.flatnonzero(
            np.frombuffer(data, np.uint8) & 0xC0 == 0x80
        )
        base_offsets = text_starts[np.searchsorted(text_starts, starts, "right") - 1]
        base_chars, start_chars, end_chars = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (base_offsets, starts, ends)
        )
        kinds = pa.array([rule.kind for rule in self.rules]).take(rule_indices)
        spans = to_struct_array(
            {
                "kind": kinds,
                "start_char": start_chars - base_chars,
                "end_char": end_chars - base_chars,
            }
        )
        return {
            "secrets": pa.ListArray.from_arrays(
                np.searchsorted(starts, text_starts).astype(np.int32), spans
            )
        }

    def redact(self, texts: pa.Array, placeholder: str) -> dict[str, pa.Array]:
        """Replace secrets with ``placeholder``, returning null for texts that contain none."""
        data, text_starts, matches = self._matches(texts)
        bounds = np.searchsorted(matches[:, 0], text_starts)
        redacted_texts = [None] * len(texts)
        for text_index in np.flatnonzero(np.diff(bounds)).tolist():
            fragments, cursor = [], text_starts[text_index]
            for start, _, end in matches[
                bounds[text_index] : bounds[text_index + 1]
            ].tolist():
                if start >= cursor:
                    fragments.append(data[cursor:start])
                cursor = max(cursor, end)
            joined = placeholder.encode().join(
                [*fragments, data[cursor : text_starts[text_index + 1] - 1]]
            )
            redacted_texts[text_index] = joined.decode(errors="replace")
        return {"redacted": pa.array(redacted_texts, pa.string())}


@cache
def _build_scanner(rules: tuple[SecretRule, ...]) -> _SecretScanner:
    contexts, secrets = (
        tuple(Dfa.compile([getattr(rule, field)]) for rule in rules)
        for field in ("context", "secret")
    )
    if not rules or any(secret.accepting[START_STATE, 0] for secret in secrets):
        raise ValueError(
            "there must be a rule, and none may take the empty text for a secret"
        )
    full_patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
    return _SecretScanner(
        rules,
        Dfa.compile(full_patterns, anywhere=True, backwards=True),
        contexts,
        secrets,
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    text: str = "text",
    *,
    with_context: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array to every row, replacing any existing column with that name.

    Each entry has the rule's ``kind`` and a code point span from ``start_char`` to ``end_char``
    (exclusive). Entries are sorted by start offset, then by position in ``rules``; secrets of
    different kinds may overlap. A span covers only the secret unless ``with_context`` is set, in
    which case it covers the full match, such as an assigned value and its variable name.

    Null and empty texts have no secrets. Rows are scanned independently, including duplicates, and
    empty input gives empty output. Texts are never split, and each needs about 20 times its size
    in task memory.
    """
    schema = (
        "secrets: array<struct<kind: string, start_char: bigint, end_char: bigint>>"
    )
    scan_batch = partial(_build_scanner(tuple(rules)).find, with_context=with_context)
    return with_struct_fields(
        docs, prevent_recomputation(apply_text_udf(scan_batch, schema, text))
    )


def redacted(
    text: str = "text",
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = PLACEHOLDER,
) -> Column:
    """Replace each secret detected by ``find_secrets`` with ``placeholder``, merging overlapping spans.

    Texts without secrets, including nulls, are unchanged and are not serialized back from Python.
    """
    scanner = _build_scanner(tuple(rules))
    result = apply_text_udf(
        lambda texts: scanner.redact(texts, placeholder), "redacted: string", text
    )
    return F.coalesce(result["redacted"], F.col(text))
