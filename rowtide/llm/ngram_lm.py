"""Score texts with a distributed, corpus-wide n-gram model that is never collected on one machine.

1. Texts are tokenized once and materialized as blocks of bounded size.
2. Each block sends its distinct n-grams to an ``Exchange``, along with their counts in the block's
   training texts. N-gram lengths are processed one at a time, which halves peak disk usage.
3. The exchange sums these and responds to each block with corpus-wide counts, longest n-grams
   first. Each n-gram has one leader block, which counts it as a continuation of its context. These
   continuation counts are aggregated along with the next shorter length.
4. Each block uses its responses to build the part of the backoff automaton reachable from its
   texts, then traverses it to score them.

Nothing is pruned or broadcast, and each task holds a single block or shard in memory.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.llm.automaton import (
    END,
    Automaton,
    NGramCounts,
    count_continuations,
    discount,
    extract_all_ngrams,
    extract_ngrams,
)
from rowtide.llm.corpus import releasing_shuffles
from rowtide.llm.exchange import (
    FAN_OUT,
    REQUEST_SCHEMA,
    TOTAL_COLUMNS,
    Exchange,
    get_response_counts,
    get_leader_mask,
    pack,
    build_requests,
    unpack,
)
from rowtide.llm.words import Words, iter_chunk_slices, hash_strings, sanitize_utf8
from rowtide.operators.rows import union_all
from rowtide.sources.scratch import materialize_with_metrics

ORDER = 3
BLOCK_BYTES = 4 << 20
SHARD_TOKENS = 1_000_000
SCORES = "trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], block_bytes):
            rows = batch[chunk]
            words = Words.split(rows["text"], lower=True)
            ids, vocabulary = words.encode()
            # Give frequent words small ids, which compress well. Words are never empty, so "" represents END.
            by_frequency = np.argsort(
                -np.bincount(ids, minlength=len(vocabulary)), kind="stable"
            )
            tokens = np.insert(np.argsort(by_frequency)[ids] + 1, words.bounds[1:], END)
            hashes = np.append(
                hash_strings(pa.array([""])), hash_strings(vocabulary)[by_frequency]
            )
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(rows)], rows[name])
                for name in ("id", "trained")
            }
            packed_columns = {
                "tokens": [pack(tokens)],
                "words": [pack(hashes)],
                "size": [len(tokens)],
            }
            yield pa.record_batch({**list_columns, **packed_columns})


def _read_token_stream(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's tokens and the index of the text that each token belongs to."""
    tokens = unpack(block["tokens"]).astype(np.int32)
    return tokens, np.cumsum(tokens == END, dtype=np.int32) - (tokens == END)


def _build_block_requests(
    block: pa.StructScalar,
    length: int,
    num_shards: int,
    leader_mask: np.ndarray | None = None,
) -> pa.Table:
    """Build a block's requests for one length. ``leader_mask`` selects the (n+1)-grams it counts as continuations."""
    (tokens, text_indices), word_hashes = _read_token_stream(block), unpack(
        block["words"]
    )
    training_mask = block["trained"].values.to_numpy(zero_copy_only=False)[text_indices]
    ngrams = extract_ngrams(tokens, word_hashes, length)
    counts = [
        np.bincount(
            ngrams.at[training_mask & (ngrams.at >= 0)], minlength=len(ngrams.keys)
        )
    ]
    if leader_mask is not None:
        counts.append(
            count_continuations(
                ngrams, extract_ngrams(tokens, word_hashes, length + 1), leader_mask
            )
        )
    return build_requests(
        block["block"].as_py(), ngrams.keys, np.array(counts), num_shards
    )


def _aggregate_corpus_counts(
    blocks: DataFrame,
    exchange: Exchange,
    length: int,
    higher_order_responses: DataFrame | None,
) -> tuple[DataFrame, dict]:
    """Return materialized responses with corpus-wide counts for each block's n-grams of one length, and their totals.

    If ``higher_order_responses`` (for ``length + 1``) is given, the result also includes continuation counts.
    """

    def build_highest_order_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            yield from _build_block_requests(block, length, exchange.width).to_batches()

    def build_context_requests(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _build_block_requests(
            block.to_struct_array()[0],
            length,
            exchange.width,
            get_leader_mask(block_responses),
        )

    if higher_order_responses is None:
        requests = blocks.drop("id").mapInArrow(
            build_highest_order_requests, REQUEST_SCHEMA
        )
    else:
        leader_masks = higher_order_responses.select(
            "sender", "shard", "leads"
        ).groupBy("sender")
        requests = (
            blocks.drop("id")
            .groupBy("block")
            .cogroup(leader_masks)
            .applyInArrow(build_context_requests, REQUEST_SCHEMA)
        )
    with releasing_shuffles(blocks.sparkSession):
        responses = exchange.answer(requests).withColumn("length", F.lit(length))
        return materialize_with_metrics(
            responses,
            **{name: F.coalesce(F.sum(name), F.lit(0)) for name in TOTAL_COLUMNS},
        )


def _iter_ngram_counts(
    responses: pa.Table, discounts: list[float]
) -> Iterator[NGramCounts]:
    for length, order_discount in enumerate(discounts, 1):
        order_responses = responses.filter(pc.equal(responses["length"], length))
        yield NGramCounts(
            get_response_counts(order_responses),
            (
                get_response_counts(order_responses, 1)
                if length < len(discounts)
                else np.empty(0)
            ),
            order_discount,
        )


def _score_blocks(
    blocks: pa.Table,
    responses: pa.Table,
    discounts: list[float],
    total: int,
    vocab_size: int,
    schema: pa.Schema,
) -> pa.Table:
    (block,) = blocks.to_struct_array()
    tokens, text_indices = _read_token_stream(block)
    ngrams = extract_all_ngrams(tokens, unpack(block["words"]), len(discounts))
    counts = list(_iter_ngram_counts(responses, discounts))
    smoothed_total = total + vocab_size + 1
    word_counts = counts[0].uses[ngrams[0].at]
    log_probs = Automaton.build(tokens, ngrams, counts, smoothed_total).walk(tokens)
    columns = [
        block["id"].values,
        block["trained"].values,
        np.bincount(text_indices),
        np.bincount(text_indices, word_counts > 0).astype(np.int64),
        np.full(len(block["id"]), total),
        np.bincount(text_indices, np.log10((word_counts + 1) / smoothed_total)),
        np.bincount(text_indices, log_probs),
    ]
    return pa.table(columns, schema=schema)


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    *,
    order: int = ORDER,
    id_column: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score every row with an n-gram model trained on the rows where ``learn_from`` is true.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end-of-text token is
    appended. The output contains the id column and:

    - ``trained``: whether the row was in the training set;
    - ``n_tokens``, ``n_known``: the row's token count, and how many of those occur in training;
    - ``train_tokens``: the total number of training tokens;
    - ``base_score``: the text's log10 probability under a unigram model with add-one smoothing;
    - ``score``: its log10 probability under the n-gram model of the given ``order``, smoothed as
      described in ``Automaton.build``, with discounts estimated from all training texts.

    Null or empty text consists of just the end token. Duplicate rows are each counted and returned,
    null ids are preserved, and other columns are ignored. With no training rows, every token maps to
    the unknown word and all scores are 0. ``block_bytes`` and ``fan_out`` only affect performance.
    Empty input gives empty output. Texts are never split across tasks, so the longest must fit in a
    task's memory.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    is_training = F.coalesce(learn_from, F.lit(False)).alias("trained")
    rows = docs.select(
        F.col(id_column).alias("id"), is_training, sanitize_utf8(text).alias("text")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    tokenized = rows.mapInArrow(
        partial(_tokenize_batches, block_bytes=block_bytes),
        f"id array<{id_type}>, trained array<boolean>, tokens binary, words binary, size bigint",
    )
    numbered = tokenized.withColumn("block", F.monotonically_increasing_id())
    blocks, corpus_metrics = materialize_with_metrics(numbered, tokens=F.sum("size"))

    exchange = Exchange.between(
        corpus_metrics["rows"],
        (corpus_metrics["tokens"] or 0) // SHARD_TOKENS + 1,
        fan_out,
    )
    responses, discounts = [], []
    for length in range(order, 0, -1):
        order_responses, totals = _aggregate_corpus_counts(
            blocks, exchange, length, responses[-1] if responses else None
        )
        responses.append(order_responses)
        discounts.insert(0, discount(totals["once"], totals["twice"]))

    output_schema = StructType.fromDDL(f"id {id_type}, {SCORES}")
    total = totals["occurrences"]
    vocab_size = totals["kinds"]
    arrow_schema = to_arrow_schema(output_schema)

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _score_blocks(
            block, block_responses, discounts, total, vocab_size, arrow_schema
        )

    counts = (
        union_all(responses)
        .select("sender", "shard", "length", "sums")
        .groupBy("sender")
    )
    scored = (
        blocks.groupBy("block").cogroup(counts).applyInArrow(score_block, output_schema)
    )
    return scored.withColumnRenamed("id", id_column)
