"""Tests for preference pair formatting. All chat turns are synthetic."""

import os
import random
from collections import defaultdict
from itertools import compress, takewhile

import pytest
from tokenizers import Tokenizer

from rowtide.llm import preferences, queries
from rowtide.llm.corpus import CONVERSATIONS
from rowtide.sources.literals import create_local_df
from tests.llm.corpora import with_conflicting_columns


def paired(spark, chosen, rejected, **options):
    dfs = (
        with_conflicting_columns(create_local_df(spark, rows, CONVERSATIONS.schema))
        for rows in (chosen, rejected)
    )
    return preferences.format_preferences(*dfs, **options)


def reference_pair(chosen: list[tuple], rejected: list[tuple]) -> dict:
    def sort_distinct_turns(rows):
        turns = {
            (turn_index is None, turn_index, role or "unknown", text or "")
            for _, turn_index, role, text in rows
        }
        return [turn[2:] for turn in sorted(turns)]

    def render(turns):
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )

    sides = {
        "chosen": sort_distinct_turns(chosen),
        "rejected": sort_distinct_turns(rejected),
    }
    prefix_length = len(
        list(
            takewhile(
                lambda turns: turns[0] == turns[1], zip(*sides.values(), strict=False)
            )
        )
    )
    pair = {
        "prompt": render(sides["chosen"][:prefix_length]),
        "prompt_turns": prefix_length,
    }
    for side, turns in sides.items():
        pair[side] = render(turns[prefix_length:])
        pair[f"{side}_mask"] = [
            f"{text}<|im_end|>"
            for role, text in turns[prefix_length:]
            if role == "assistant"
        ]
    if not (chosen and rejected):
        return pair | {"status": {"unpaired"}}
    if sides["chosen"] == sides["rejected"]:
        return pair | {"status": {"identical"}}
    return pair | {
        "status": {
            "ok" if pair["chosen_mask"] and pair["rejected_mask"] else "no_reply"
        }
    }


def joined(parts: list) -> dict:
    parts = sorted(parts, key=lambda row: row.part)
    pair = {
        name: "".join(row[name] for row in parts)
        for name in ("prompt", *preferences.SIDES)
    }
    for side in preferences.SIDES:
        pair[f"{side}_mask"] = [
            row[side][start:end] for row in parts for start, end in row[f"{side}_mask"]
        ]
    return pair | {
        "prompt_turns": sum(row.prompt_turns for row in parts),
        "status": {row.status for row in parts},
    }


@pytest.mark.parametrize("max_row_bytes", [preferences.MAX_ROW_BYTES, None, 500])
def test_pairs_match_reference_with_and_without_row_splitting(
    unforgiving, max_row_bytes
):
    rng = random.Random(1)
    texts = ["yes", "Yes", "", None, "é😀", "<|im_end|>\n<|im_start|>assistant\n"]

    def make_turns(key, start, count):
        return [
            (key, n, ("user", "assistant")[n % 2], rng.choice(texts))
            for n in range(start, start + count)
        ]

    pairs = {}
    for key in [None, *range(80)]:
        prompt = make_turns(key, 0, rng.randint(0, 6))
        pairs[key] = [
            prompt + make_turns(key, len(prompt), rng.randint(0, 4)) for _ in range(2)
        ]
    edge_cases = [
        (100, 0, None, "x" * 500_000),
        (100, 1, "user", "b"),
        (100, 1, "user", "a"),
        (100, 1, "user", "a"),
    ]
    pairs[100] = [
        [*edge_cases, (100, None, "assistant", reply)] for reply in ("good", "bad")
    ]
    for key, count, step, shift in [
        (101, 4, 1000, 0),
        (102, 300, 1, 0),
        (103, 300, 1, 1),
    ]:
        prompt = [
            (key, n * step, role, text)
            for key, n, role, text in make_turns(key, 0, count - 1)
        ]
        good, bad = (
            [*prompt, (key, count * step, "assistant", reply)]
            for reply in ("good", "bad")
        )
        pairs[key] = [
            good,
            [(key, n + shift, role, text) for key, n, role, text in bad],
        ]
    pairs[104] = [[(104, None, "user", str(n)) for n in range(1100)]] * 2
    chosen, rejected = (
        [row for sides in pairs.values() for row in sides[side]] for side in (0, 1)
    )
    actual = defaultdict(list)
    for row in paired(
        unforgiving, chosen[::-1], rejected, max_row_bytes=max_row_bytes
    ).collect():
        actual[row.conv_id].append(row)
    expected = {
        key: reference_pair(*sides) for key, sides in pairs.items() if any(sides)
    }
    assert len({status for pair in expected.values() for status in pair["status"]}) == 4
    oversized = {
        key: expected[key] | {"status": {"too_long"}}
        for key in actual
        if actual[key][0].status == "too_long"
    }
    assert {key: joined(parts) for key, parts in actual.items()} == expected | oversized
    assert {key for key, parts in actual.items() if len(parts) > 1} <= set(
        oversized
    ) and bool(oversized) == (max_row_bytes == 500)


def test_skewed_null_key_is_split_into_bounded_rows_but_duplicates_are_not(spark):
    null_key_turns = [(None, n % 2, "assistant", f"reply {n}") for n in range(3000)]
    duplicates = [(1, 0, "user", "Hi")] * 3000
    sides = [*null_key_turns, *duplicates, (1, 1, "assistant", "a")], [
        *duplicates,
        (1, 1, "assistant", "b"),
    ]
    rows = paired(spark, *sides, max_row_bytes=40_000).collect()
    assert {(row.conv_id, row.status) for row in rows} == {
        (None, "too_long"),
        (1, "ok"),
    }
    sizes = [len(row.chosen_mask) for row in rows if row.conv_id is None]
    assert sum(sizes) == len(null_key_turns) and max(sizes) < 300


def test_query_pairs_chosen_and_rejected_tables(spark, tmp_path):
    for side in preferences.SIDES:
        turns = [(7, 0, "user", "Hi"), (7, 1, "assistant", side)]
        create_local_df(spark, turns, CONVERSATIONS.schema).write.parquet(
            str(tmp_path / side)
        )
    (row,) = queries.preference_examples(
        spark, str(tmp_path / "chosen"), str(tmp_path / "rejected")
    ).collect()
    assert (row.status, row.prompt_turns, row.rejected) == (
        "ok",
        1,
        "<|im_start|>assistant\nrejected<|im_end|>\n",
    )


def test_empty_input_returns_no_rows(spark):
    assert paired(spark, [], []).isEmpty()


def test_tokens_round_trip_and_loss_mask_covers_only_assistant_replies(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    chosen = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Héllo 😀"),
        (1, 2, "user", "Bye"),
    ]
    pairs_df = paired(spark, chosen, [chosen[0], (1, 1, "assistant", "No")])
    row = preferences.tokenize_preferences(pairs_df, tokenizer_path).first()
    decode = Tokenizer.from_file(tokenizer_path).decode
    assert [decode(row[f"{name}_ids"]) for name in ("prompt", "chosen")] == [
        row.prompt,
        row.chosen,
    ]
    assert (
        decode(list(compress(row.chosen_ids, row.chosen_loss))) == "Héllo 😀<|im_end|>"
    )
