"""Format preference data as a shared prompt with a chosen and a rejected completion.

A single shuffle groups the turns of both conversations, and the remaining work is row-local.
Pairs too large for one row, such as all turns under a placeholder key, are instead ranked using
range partitioning and split into parts, which bounds the amount of data any task collects.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.numbering import add_row_numbers
from rowtide.operators.skew import join_lookup
from rowtide.sources.scratch import materialize, materialize_with_metrics

SIDES = ("chosen", "rejected")
# Roughly 16 million tokens, far larger than a training context window.
MAX_ROW_BYTES = 64 << 20
TURN_OVERHEAD_BYTES = 64
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``before_role``, role, ``after_role``, text, ``end``, ``separator``.

    Defaults to ChatML. The loss mask covers the text and ``end`` marker of ``learned_role`` turns.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    learned_role: str = "assistant"

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def render(self, turns: Column) -> Column:
        suffix = F.lit(self.end + self.separator)
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._head(turn), turn["text"], suffix)
            ),
            "",
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the code point ranges of the ``render`` output that contribute to the loss.

        Offsets are computed from lengths rather than by searching, so markers in the text cannot shift them.
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._head(turn))
            end = start + F.length(turn["text"]) + len(self.end)
            appended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.learned_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        empty_spans = (
            F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans")
        )
        return F.aggregate(
            turns,
            F.struct(F.lit(0).cast("long").alias("length"), empty_spans),
            accumulate_spans,
        )["spans"]


CHAT_ML = ChatTemplate()


def _select_turns(df: DataFrame, side: str, key: str) -> DataFrame:
    turn_number = F.col("turn").cast("long")
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.struct(turn_number.isNull(), turn_number).alias("order"),
        role.alias("role"),
        text.alias("text"),
    )
    size = (
        F.octet_length(role).cast("long") + F.octet_length(text) + TURN_OVERHEAD_BYTES
    )
    return df.select(F.col(key), F.lit(side), turn, size).toDF(
        "pair", "side", "turn", "size"
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """Collect both sides' turns per ``pair`` and ``part``, with their common prefix length as ``common``."""

    def collect_sorted_turns(side: str) -> Column:
        sorted_turns = F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("turn")))
        )
        return F.transform(sorted_turns, lambda turn: turn.dropFields("order")).alias(
            side
        )

    parts = turns.groupBy("pair", "part", "is_cut").agg(
        *map(collect_sorted_turns, SIDES)
    )
    is_equal = F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    return parts.withColumn(
        "common",
        (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int"),
    )


def _align_turns_in_chunks(
    turns: DataFrame, pair_count: int, max_row_bytes: int
) -> DataFrame:
    """Apply ``_align_turns`` to rank ranges that fit in a row. ``common`` is 0 in parts after the first divergence."""
    ranked = add_row_numbers(
        turns.distinct(), order_by=["pair", "side", "turn"], name="rank"
    )
    join_on_pair = partial(join_lookup, on="pair", null_safe=True, count=pair_count)
    pair_stats = ranked.groupBy("pair").agg(
        F.struct(
            *(
                F.min(F.when(F.col("side") == side, F.col("rank"))).alias(side)
                for side in SIDES
            )
        ).alias("first"),
        (F.sum("size") > max_row_bytes).alias("is_cut"),
        F.ceil(max_row_bytes / 2 / F.max("size")).alias("ranks_per_part"),
    )
    first_rank = F.when(F.col("side") == "chosen", F.col("first.chosen")).otherwise(
        F.col("first.rejected")
    )
    part = F.when(
        F.col("is_cut"),
        F.call_function("div", F.col("rank") - first_rank, F.col("ranks_per_part")),
    ).otherwise(0)
    parts = materialize(
        _align_turns(
            join_on_pair(ranked, materialize(pair_stats)).withColumn("part", part)
        )
    )
    divergences = parts.groupBy("pair").agg(
        F.min(F.when(_has_divergence(), F.col("part"))).alias("fork")
    )
    prefix_length = F.when(F.col("part") > F.col("fork"), 0).otherwise(F.col("common"))
    return (
        join_on_pair(parts, materialize(divergences))
        .withColumn("common", prefix_length)
        .drop("fork")
    )


def _has_divergence() -> Column:
    return F.col("common") < F.greatest(*map(F.size, SIDES))


def _pair_conversations(turns: DataFrame, max_row_bytes: int | None) -> DataFrame:
    def align_unchunked(df: DataFrame) -> DataFrame:
        return _align_turns(
            df.withColumns({"part": F.lit(0).cast("long"), "is_cut": F.lit(False)})
        )

    if max_row_bytes is None:
        return align_unchunked(turns)
    sizes = turns.groupBy("pair").agg(F.sum("size").alias("size"))
    oversized_pairs, metrics = materialize_with_metrics(
        sizes.filter(F.col("size") > max_row_bytes).select("pair")
    )
    if not metrics["rows"]:
        return align_unchunked(turns)
    join_oversized = partial(
        join_lookup,
        turns,
        oversized_pairs,
        "pair",
        null_safe=True,
        count=metrics["rows"],
    )
    return align_unchunked(join_oversized("left_anti")).unionByName(
        _align_turns_in_chunks(
            join_oversized("left_semi"), metrics["rows"], max_row_bytes
        )
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    *,
    key: str = "conv_id",
    template: ChatTemplate = CHAT_ML,
    max_row_bytes: int | None = MAX_ROW_BYTES,
) -> DataFrame:
    """Pair two tables of ``turn``, ``role`` and ``text`` by ``key`` and render one row per pair.

    The leading turns with matching role and text form the ``prompt``, and each side's remaining
    turns form its completion, ``chosen`` or ``rejected``. Turns are aligned by rank, so the sides
    may use different numbering. ``chosen_mask`` and ``rejected_mask`` hold the completions'
    ``loss_spans``, and ``prompt_turns`` is the number of turns in the prompt. ``status`` is ``ok``
    or the reason the pair is unusable for training: ``unpaired`` if a side is missing,
    ``identical``, or ``no_reply`` if a completion has no trainable turn. No pairs are dropped.

    A pair larger than ``max_row_bytes`` is marked ``too_long`` and split across rows. Concatenate
    a column in ``part`` order to recover its full text. Pass None to keep every pair in one row.

    Duplicate rows count once. Ties on turn number are ordered by role and text, and null turn
    numbers sort last. Null roles become ``unknown``, null texts become empty, and rows with a null
    key form one pair. Other columns are ignored, and empty input gives empty output. Individual
    turns are never split.
    """
    pairs = _pair_conversations(
        _select_turns(chosen, "chosen", key).union(
            _select_turns(rejected, "rejected", key)
        ),
        max_row_bytes,
    )
    completions = {
        side: F.slice(side, F.col("common") + 1, F.size(side)) for side in SIDES
    }
    has_reply = [
        F.array_contains(completion["role"], template.learned_role)
        for completion in completions.values()
    ]
    status = (
        F.when(F.col("is_cut"), "too_long")
        .when(F.least(*map(F.size, SIDES)) == 0, "unpaired")
        .when(~_has_divergence(), "identical")
        .when(has_reply[0] & has_reply[1], "ok")
        .otherwise("no_reply")
    )
    return pairs.select(
        F.col("pair").alias(key),
        "part",
        status.alias("status"),
        F.col("common").alias("prompt_turns"),
        template.render(F.slice("chosen", 1, F.col("common"))).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_spans(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def tokenize_preferences(pairs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``prompt_ids`` and each completion's ``_ids`` and ``_loss`` to the ``format_preferences`` output.

    A token contributes to the loss if it overlaps the mask. ``tokenizer_file`` is a ``tokenizers``
    library file and is read on the driver. Markers in its vocabulary are encoded as single tokens.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        tokens = [
            [
                (token_id, *span)
                for token_id, span in zip(enc.ids, enc.offsets, strict=True)
            ]
            for enc in encodings
        ]
        return pa.array(
            tokens,
            pa.list_(pa.struct(dict.fromkeys(("id", "start", "end"), pa.int32()))),
        )

    tokenize_udf = F.arrow_udf(encode, "array<struct<id: int, start: int, end: int>>")

    def build_loss_mask(side: str) -> Column:
        def overlaps_mask(token: Column) -> Column:
            start, end = token["start"], token["end"]
            return F.exists(
                f"{side}_mask",
                lambda span: (start < span["end"]) & (end > span["start"]),
            )

        return F.transform(tokenize_udf(side), overlaps_mask)

    id_columns = {
        f"{name}_ids": tokenize_udf(name)["id"] for name in ("prompt", *SIDES)
    }
    return pairs.withColumns(
        id_columns | {f"{side}_loss": build_loss_mask(side) for side in SIDES}
    )
