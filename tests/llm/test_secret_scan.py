"""Tests for secret detection and redaction. All credentials are fake and have never been valid."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import queries
from rowtide.llm.corpus import DOCUMENTS
from rowtide.llm.dfa import LANE_BYTES, START_STATE, Dfa
from rowtide.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redacted,
)
from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns
from tests.support import to_multiset, get_physical_plan

TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "to\N{KELVIN SIGN}en",
        "AKIA",
        "akia",
    ),
    *(" ", "  ", "=", ":", '"', "'", "\n", "é", "😀", "-", "/", "x"),
    *("0123456789", "abcdef", "ABCDEFGH", "deadbeefdeadbeef", "ghp_", "://", "@"),
]
FAKE_SECRETS = {
    "github": "ghp_" + "Zz9" * 12,
    "gitlab": "glpat-" + "Zz" * 10,
    "slack": "xoxb-0-" + "Zz" * 10,
    "stripe": "sk_test_" + "Zz" * 12,
    "google": "AIza" + "Zz-_9" * 7,
    "jwt": ".".join(["eyJ" + "Zz" * 6] * 3),
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nZz+/\nZz==\n-----END MADE UP PRIVATE KEY-----",
}


def reference_secrets(text: str | None, rules=RULES) -> list[tuple]:
    matches = [
        (match.start("secret"), rule_index, rule.kind, match.end("secret"))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f"(?:{rule.context})(?P<secret>{rule.secret})", text or "", re.ASCII
        )
        if len(match["secret"].encode()) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def patterns() -> st.SearchStrategy[str]:
    def extend(inner):
        quantifiers = st.sampled_from(["*", "+", "?", "{2}", "{1,3}", "{2,}"])
        combined = st.builds(
            "({}{}{})".format, inner, st.sampled_from(["", "|"]), inner
        )
        return combined | st.builds("({}){}".format, inner, quantifiers)

    return st.recursive(
        st.sampled_from(["a", "b", "[ab]", "[^a]", ".", r"\d", r"\W", "(?i:B)"]),
        extend,
        max_leaves=4,
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(patterns(), min_size=1, max_size=2), st.text("abB1\n", max_size=7))
def test_dfa_agrees_with_python_regex(expressions, text):
    data, ends = text.encode(), range(len(text) + 1)
    expected_ends = [
        end
        for end in ends
        if any(re.fullmatch(pattern, text[:end]) for pattern in expressions)
    ]
    assert list(Dfa.compile(expressions).ends(data, 0)) == expected_ends
    reverse_dfa = Dfa.compile(expressions, anywhere=True, backwards=True)
    accepted = reverse_dfa.accepting[
        reverse_dfa.states(np.frombuffer(data, np.uint8)[::-1])[::-1]
    ]
    assert accepted.tolist() == [
        [
            any(re.fullmatch(pattern, text[start:end]) for end in ends[start + 1 :])
            for pattern in expressions
        ]
        for start in ends[:-1]
    ]


def test_equivalent_patterns_compile_to_same_minimal_dfa():
    dfa = Dfa.compile(["(a|b)*abb"])
    equivalent_dfa = Dfa.compile(["(a*b*)*a(bb|b{2})"])
    assert len(dfa.moves) == 5 and (dfa.moves == equivalent_dfa.moves).all()


def test_dfa_state_propagates_across_multiple_lanes():
    odd_count_dfa = Dfa.compile(["x(aa)*a"], anywhere=True)
    data = b"b" * (LANE_BYTES - 2) + b"x" + b"a" * (5 * LANE_BYTES) + b"xaaa"
    state, expected = START_STATE, []
    for byte in data:
        expected.append(state := odd_count_dfa.moves[state, byte])
    assert odd_count_dfa.states(np.frombuffer(data, np.uint8)).tolist() == expected


def test_secrets_match_reference_and_redaction_removes_only_secrets(unforgiving):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 60))) for _ in range(3000)
    ]
    texts += [
        "token=secret: abcdefghijklmn",
        "token =",
        "abcdefghijklmn",
        "é" + "f" * 100_000,
        "token" + " " * 9000,
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 100)]
    docs = with_conflicting_columns(documents(unforgiving, rows)).withColumn(
        "Secrets", redacted()
    )
    actual = find_secrets(
        docs.withColumn("clean", redacted(placeholder="\0\0"))
    ).collect()
    assert to_multiset(
        (row.doc_id, row.text, *map(tuple, row.secrets)) for row in actual
    ) == to_multiset(
        (doc_id, text, *reference_secrets(text)) for doc_id, text, *_ in rows
    )
    assert {"assign", "access", "hex", "github", "url_login"} <= {
        secret.kind for row in actual for secret in row.secrets
    }
    for row in actual:
        secret_offsets = {
            offset for _, start, end in row.secrets for offset in range(start, end)
        }
        expected = row.text and "".join(
            char for offset, char in enumerate(row.text) if offset not in secret_offsets
        )
        assert (row.clean and row.clean.replace("\0\0", "")) == expected


def test_detects_each_format_and_overlapping_secrets_share_a_placeholder(spark):
    cases = {kind: ("é ", secret, " end") for kind, secret in FAKE_SECRETS.items()}
    cases["authorization"] = ("Authorization: Bearer ", "Zz" * 9, "\n")
    cases["url_login"] = ("db://", "nobody:madeup@", "example.org:5432/a")
    assert set(cases) == {rule.kind for rule in FORMAT_RULES}
    cases["assign hex"] = ('token = "', "0f" * 9 + "Z", '"')
    docs = documents(spark, [(0, "".join(parts)) for parts in cases.values()])
    actual = find_secrets(docs).select("secrets.kind", redacted()).collect()
    expected = {
        kinds: f"{prefix}[SECRET]{suffix}"
        for kinds, (prefix, _, suffix) in cases.items()
    }
    assert {
        " ".join(kinds): redacted_text for kinds, redacted_text in actual
    } == expected


@pytest.mark.parametrize(
    "rules",
    [[], *([SecretRule("x", pattern)] for pattern in ("a*", r"\bkey", "a+?", "é"))],
)
def test_rejects_empty_or_unsupported_rules(spark, rules):
    with pytest.raises(ValueError):
        find_secrets(documents(spark, []), rules)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_query_reports_every_sample_document_without_a_shuffle(spark, sample_dir):
    generic_rules = {
        "assign": (
            r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }

    def reference_report(text: str) -> tuple:
        matches = [
            (m, kind)
            for kind, (pattern, min_length) in generic_rules.items()
            for m in re.finditer(pattern, text)
            if len(m[1]) >= min_length
        ]
        spans = ",".join(
            f"{kind}:{m.start()}:{m.end()}"
            for m, kind in sorted(matches, key=lambda m: m[0].start())
        )
        counts = ([kind for _, kind in matches].count(kind) for kind in generic_rules)
        return *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    secrets_df = queries.document_secrets(spark, sample_dir)
    assert to_multiset(secrets_df) == to_multiset(
        (row.doc_id, *reference_report(row.text))
        for row in DOCUMENTS.load(spark, sample_dir).collect()
    )
    assert (
        "Exchange" not in get_physical_plan(secrets_df)
        and secrets_df.filter("n_assign > 0").count() > 0
    )


def test_query_assignment_span_includes_name_but_min_length_applies_to_value(
    spark, tmp_path
):
    spans_by_text = {
        "é API_KEY = '" + "0f" * 8 + "'": "assign:2:29,hex:13:29",
        "f" * 16 + "apikey:" + "Z" * 12: "hex:0:17,assign:16:35",
        "password = " + "Z" * 11: "",
        None: "",
    }
    documents(spark, list(enumerate(spans_by_text))).write.parquet(
        DOCUMENTS.path(str(tmp_path))
    )
    assert to_multiset(
        queries.document_secrets(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
    ) == to_multiset(
        (doc_id, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, spans in enumerate(spans_by_text.values())
    )
