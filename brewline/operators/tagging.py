"""Sequence tagging with a linear-chain conditional random field (CRF).

Tokens use BIO tags: outside any span, or at the beginning of or inside a span of a given type.
Viterbi decoding selects the tags of a sequence jointly, so a span is accepted or rejected as a whole.

Training uses iterative parameter mixing (McDonald, Hall and Mann, "Distributed Training Strategies
for the Structured Perceptron", 2010): in each round, every task updates the broadcast weights on its
own partition of the examples, and Spark averages the weight deltas by feature.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

# Features are hashed into this many buckets, which bounds model size regardless of the training data.
NUM_FEATURES = 2**18
OUTSIDE_TAG = 0
INVALID_TRANSITION_SCORE = -1e4

EXAMPLES_PER_TASK = 1000
MIXING_ROUNDS = 2
PASSES_PER_ROUND = 8
EXAMPLES_PER_STEP = 32
STEP_SIZE, PENALTY = 0.2, 0.02


class Sequences(NamedTuple):
    """Concatenated token sequences: one row of feature indices per token, and each sequence's length."""

    features: np.ndarray
    lengths: np.ndarray


# Yields (sequences, true tags) for a table of examples indefinitely, optionally with random augmentation.
BatchGenerator = Callable[
    [pa.Table, np.random.Generator], Iterator[tuple[Sequences, np.ndarray]]
]


def begin_tag(kind: int) -> int:
    """Return the begin (B) tag ID for a span type. Its inside (I) tag is the next ID."""
    return 2 * kind + 1


def init_weights(num_kinds: int) -> np.ndarray:
    """Return a zero matrix of tag weights: one emission row per feature, then one transition row per previous tag."""
    num_tags = begin_tag(num_kinds)
    return np.zeros((NUM_FEATURES + num_tags, num_tags), np.float32)


def _compute_scores(
    weights: np.ndarray, sequences: Sequences
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return emission scores, transition scores, and the token indices at each time step after the first."""
    features, lengths = sequences
    tag_ids = np.arange(weights.shape[1])
    valid_transitions = (
        (tag_ids == OUTSIDE_TAG)
        | (tag_ids % 2 == 1)
        | ((tag_ids[:, None] + 1) // 2 == tag_ids // 2)
    )
    emissions = sum(weights[column] for column in features.T).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    emissions[starts[lengths > 0]] += (
        INVALID_TRANSITION_SCORE * ~valid_transitions[OUTSIDE_TAG]
    )
    sorted_starts = starts[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    steps = [
        sorted_starts[:count] + position
        for position, count in enumerate(active_counts[1:-1], 1)
    ]
    return (
        emissions,
        weights[NUM_FEATURES:] + INVALID_TRANSITION_SCORE * ~valid_transitions,
        steps,
    )


def viterbi_decode(weights: np.ndarray, sequences: Sequences) -> np.ndarray:
    """Return the highest-scoring tags of each sequence. Sequences are decoded independently in one vectorized pass."""
    scores, transitions, steps = _compute_scores(weights, sequences)
    backpointers = np.zeros(scores.shape, np.int8)
    for tokens in steps:
        path_scores = scores[tokens - 1, :, None] + transitions
        backpointers[tokens] = path_scores.argmax(axis=1)
        scores[tokens] += path_scores.max(axis=1)
    tags = scores.argmax(axis=1)
    for tokens in reversed(steps):
        tags[tokens - 1] = backpointers[tokens, tags[tokens]]
    return tags


def tags_to_spans(tags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the type, first token index and last token index of each span."""
    starts = np.flatnonzero(tags % 2)
    next_is_inside = np.append((tags[1:] != OUTSIDE_TAG) & (tags[1:] % 2 == 0), False)[
        : len(tags)
    ]
    return (
        tags[starts] // 2,
        starts,
        np.flatnonzero((tags != OUTSIDE_TAG) & ~next_is_inside),
    )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)


def compute_gradient(
    weights: np.ndarray, sequences: Sequences, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse log-likelihood gradient for the true ``tags`` as (weight row indices, row gradients)."""
    scores, transitions, steps = _compute_scores(weights, sequences)
    emission_probs = _normalize(np.exp(scores - scores.max(axis=1, keepdims=True)))
    exp_transitions = np.exp(transitions)
    forward = emission_probs.copy()
    backward = np.ones_like(emission_probs)
    for tokens in steps:
        forward[tokens] = _normalize(
            forward[tokens - 1] @ exp_transitions * emission_probs[tokens]
        )
    for tokens in reversed(steps):
        backward[tokens - 1] = _normalize(
            backward[tokens] * emission_probs[tokens] @ exp_transitions.T
        )

    one_hot = np.eye(len(transitions))[tags]
    next_idx = np.concatenate([np.zeros(0, np.int64), *steps])
    expected_transitions = _normalize(
        forward[next_idx - 1, :, None]
        * exp_transitions
        * (emission_probs * backward)[next_idx, None, :]
    ).sum(axis=0)
    rows, inverse_idx = np.unique(sequences.features.ravel(), return_inverse=True)
    residuals = np.repeat(
        one_hot - _normalize(forward * backward), sequences.features.shape[1], axis=0
    )
    emission_grads = np.stack(
        [np.bincount(inverse_idx, residual, len(rows)) for residual in residuals.T],
        axis=1,
    )
    transition_grads = (
        one_hot[next_idx - 1].T @ one_hot[next_idx] - expected_transitions
    )
    return np.append(rows, NUM_FEATURES + np.arange(len(transitions))), np.vstack(
        [emission_grads, transition_grads]
    )


def run_adagrad(
    weights: np.ndarray,
    examples: pa.Table,
    batch_generator: BatchGenerator,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the weights after ``PASSES_PER_ROUND`` epochs of mini-batch AdaGrad over ``examples``."""
    weights, sum_squared_grads = weights.copy(), np.ones_like(weights)
    for (features, lengths), tags in islice(
        batch_generator(examples, rng), PASSES_PER_ROUND
    ):
        batch_ids = rng.permutation(len(lengths)) // EXAMPLES_PER_STEP
        token_batch_ids = np.repeat(batch_ids, lengths)
        for batch_id in np.unique(token_batch_ids):
            in_batch = token_batch_ids == batch_id
            rows, grads = compute_gradient(
                weights,
                Sequences(features[in_batch], lengths[batch_ids == batch_id]),
                tags[in_batch],
            )
            grads -= PENALTY * weights[rows]
            sum_squared_grads[rows] += grads**2
            weights[rows] += STEP_SIZE * grads / np.sqrt(sum_squared_grads[rows])
    return weights


def train_tagger(
    examples: DataFrame, key: str, batch_generator: BatchGenerator, weights: np.ndarray
) -> np.ndarray:
    """Train from the initial ``weights`` on materialized examples with a unique ``key``. Training is deterministic."""
    num_partitions = -(-examples.count() // EXAMPLES_PER_TASK)
    tag_columns = [f"tag_{tag}" for tag in range(weights.shape[1])]
    if not num_partitions:
        return weights
    partitioned = examples.repartitionById(
        num_partitions, pmod(F.hash(key), num_partitions)
    )
    schema = ", ".join(["feature bigint", *[f"{tag} float" for tag in tag_columns]])

    def train_partition(
        batches: Iterator[pa.RecordBatch], weights_bc: Broadcast, round_idx: int
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            rng = np.random.default_rng([round_idx, TaskContext.get().partitionId()])
            deltas = (
                run_adagrad(
                    weights_bc.value,
                    pa.Table.from_batches(partition_batches).sort_by(key),
                    batch_generator,
                    rng,
                )
                - weights_bc.value
            )
            updated_rows = np.flatnonzero(deltas.any(axis=1))
            yield pa.record_batch(
                {"feature": updated_rows}
                | dict(zip(tag_columns, deltas[updated_rows].T))
            )

    for round_idx in range(MIXING_ROUNDS):
        weights_bc = examples.sparkSession.sparkContext.broadcast(weights)
        deltas = partitioned.mapInArrow(
            partial(train_partition, weights_bc=weights_bc, round_idx=round_idx), schema
        )
        mean_deltas = (
            deltas.groupBy("feature")
            .agg(*[(F.sum(tag) / num_partitions).alias(tag) for tag in tag_columns])
            .toArrow()
        )
        weights_bc.unpersist()
        weights = weights.copy()
        weights[mean_deltas["feature"].to_numpy()] += np.stack(
            [mean_deltas[tag].to_numpy() for tag in tag_columns], axis=1
        )
    return weights
