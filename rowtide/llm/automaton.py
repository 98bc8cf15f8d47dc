"""A smoothed n-gram model represented as a weighted automaton with failure arcs."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from rowtide.llm.words import distinct_hashes, extend_hash

# End-of-text token. It also serves as the initial context of the next text.
END = 0
ROOT_STATE = 0
# Streams are scored in segments of this many tokens, with all segments advancing in one vectorized step.
SEGMENT_LENGTH = 128
# Unigrams keep all 64 hash bits. Longer n-grams keep 56, which reduces shuffle size by a sixth.
LONG_NGRAM_MASK = np.uint64(0xFFFF_FFFF_FFFF_FF00)


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one length in a token stream."""

    # N-gram hashes in ascending order.
    keys: np.ndarray
    # Index of the n-gram ending at each position, or -1 if it would extend into the previous text.
    at: np.ndarray

    def examples(self) -> np.ndarray:
        """Return the end position of one occurrence of each n-gram."""
        # Positions without an n-gram (-1) all write to an extra last element, which is discarded.
        positions = np.empty(len(self.keys) + 1, np.int32)
        positions[self.at] = np.arange(len(self.at), dtype=np.int32)
        return positions[:-1]


@dataclass(frozen=True)
class NGramCounts:
    """Training corpus statistics for one set of ``NGrams``."""

    # Occurrence count of each n-gram, and the number of distinct tokens that follow it.
    uses: np.ndarray
    followers: np.ndarray
    # Absolute discount subtracted from the count of every n-gram of this length.
    discount: float


def discount(num_singletons: int, num_doubletons: int) -> float:
    """Return Ney's leave-one-out discount estimate, smoothed to lie strictly between 0 and 1."""
    return (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)


def count_continuations(
    contexts: NGrams, continuations: NGrams, selection: np.ndarray
) -> np.ndarray:
    """Count, for each context, the selected ``continuations`` (n-grams one token longer) that start with it."""
    return np.bincount(
        contexts.at[continuations.examples()[selection] - 1],
        minlength=len(contexts.keys),
    )


def extract_ngrams(tokens: np.ndarray, word_hashes: np.ndarray, length: int) -> NGrams:
    """Extract n-grams from ``tokens``, which must end with ``END`` and use every entry of ``word_hashes``."""
    if length == 1:
        keys, key_indices = distinct_hashes(word_hashes)
        return NGrams(keys, key_indices[tokens])
    token_hashes = hashes = word_hashes[tokens]
    is_valid = np.ones(len(tokens), bool)
    for prefix_length in range(1, length):
        hashes = extend_hash(np.roll(hashes, 1), token_hashes) & LONG_NGRAM_MASK
        if prefix_length > 1:
            is_valid = np.roll(is_valid & (tokens != END), 1)
    ngram_indices = np.full(len(tokens), -1, np.int32)
    keys, ngram_indices[is_valid] = distinct_hashes(hashes[is_valid])
    return NGrams(keys, ngram_indices)


def extract_all_ngrams(
    tokens: np.ndarray, word_hashes: np.ndarray, order: int
) -> list[NGrams]:
    """Return the result of ``extract_ngrams`` for each length from 1 to ``order``."""
    return [
        extract_ngrams(tokens, word_hashes, length) for length in range(1, order + 1)
    ]


@dataclass(frozen=True)
class Automaton:
    """A backoff automaton with a state per known context and an arc per token observed after it.

    A state's failure arc leads to its context without the oldest token, weighted by the probability
    mass that smoothing reserves. The root has an arc for every token, including unknown ones.
    """

    order: int
    labels: int
    # Arc keys, encoded as ``state * labels + token``.
    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def build(
        cls,
        tokens: np.ndarray,
        ngrams: Sequence[NGrams],
        counts: Sequence[NGramCounts],
        normalizer: float,
    ) -> "Automaton":
        """Build the part of the model reachable by ``tokens`` from the corpus ``counts`` of their n-grams.

        Unigram probability is (c + 1) / ``normalizer``. Higher orders use interpolated absolute
        discounting: given a known context h, word w has probability (max(c(h w) - d, 0) + d f p) / c(h),
        where d is the discount, f is the number of distinct tokens observed after h, and p is the
        probability of w given the shorter context. Given an unknown context, the probability is p.
        """
        offsets = np.cumsum([1, *(len(level_counts.uses) for level_counts in counts)])
        frequency = np.concatenate(
            [[0], *(level_counts.uses for level_counts in counts)]
        ).astype(float)
        backoff = np.ones(len(frequency))
        context, suffix, label, target = (
            np.zeros(len(frequency), np.int32) for _ in range(4)
        )
        probability = (frequency + 1) / normalizer
        for level, level_ngrams in enumerate(ngrams):
            level_slice = slice(offsets[level], offsets[level + 1])
            positions = level_ngrams.examples()
            label[level_slice] = tokens[positions]
            is_state = (frequency[level_slice] > 0) & (level + 1 < len(ngrams))
            if level:
                context_counts = counts[level - 1]
                level_discount = counts[level].discount
                reserved_mass = level_discount * np.maximum(context_counts.followers, 1)
                np.divide(
                    reserved_mass,
                    context_counts.uses,
                    out=backoff[offsets[level - 1] : offsets[level]],
                    where=context_counts.uses > 0,
                )
                lower_order_ids = ngrams[level - 1].at + int(offsets[level - 1])
                context[level_slice], suffix[level_slice] = (
                    lower_order_ids[positions - 1],
                    lower_order_ids[positions],
                )
                discounted = np.maximum(
                    frequency[level_slice] - level_discount, 0
                ) / np.maximum(frequency[context[level_slice]], 1)
                probability[level_slice] = (
                    discounted
                    + backoff[context[level_slice]] * probability[suffix[level_slice]]
                )
                is_state &= label[level_slice] != END
            target[level_slice] = np.where(
                is_state,
                np.arange(level_slice.start, level_slice.stop, dtype=np.int32),
                target[suffix[level_slice]],
            )
        has_arc = frequency > 0
        has_arc[1 : offsets[1]] = True
        num_labels = int(tokens.max()) + 1
        arcs = pd.Index(context[has_arc].astype(np.int64) * num_labels + label[has_arc])
        log_backoff = np.log10(backoff)
        return cls(
            len(ngrams),
            num_labels,
            arcs,
            np.log10(probability[has_arc]),
            target[has_arc],
            log_backoff,
            suffix,
        )

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one token, backing off until an arc matches. Return the summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current_states = states[pending]
            arc_indices = self.arcs.get_indexer(
                current_states * self.labels + tokens[pending]
            )
            needs_backoff = arc_indices < 0
            weights[pending] += np.where(
                needs_backoff,
                self.failure_weights[current_states],
                self.arc_weights[arc_indices],
            )
            states[pending] = np.where(
                needs_backoff,
                self.failure_targets[current_states],
                self.arc_targets[arc_indices],
            )
            pending = pending[needs_backoff]
        return weights

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of each token in a single left-to-right pass.

        A state depends only on the last ``order - 1`` tokens, so a segment that starts that many
        tokens early reaches its first token in the same state as a sequential scan of the stream.
        """
        overlap = self.order - 1
        num_segments = -(-len(tokens) // SEGMENT_LENGTH)
        padded = np.pad(
            tokens,
            (overlap, num_segments * SEGMENT_LENGTH - len(tokens)),
            constant_values=END,
        )
        states = np.full(num_segments, ROOT_STATE, np.int64)
        step_weights = [
            self._advance(states, padded[step::SEGMENT_LENGTH][:num_segments])
            for step in range(overlap + SEGMENT_LENGTH)
        ]
        return np.column_stack(step_weights[overlap:]).ravel()[: len(tokens)]
