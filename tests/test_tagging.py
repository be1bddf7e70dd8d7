"""Tests comparing the sequence tagger with brute-force enumeration of tag sequences."""

from itertools import pairwise, product

import numpy as np
import pytest

from brewline.operators.tagging import (
    NUM_FEATURES,
    Sequences,
    viterbi_decode,
    init_weights,
    compute_gradient,
    tags_to_spans,
)

LENGTHS = np.array([3, 0, 1, 4, 2, 0])


def random_case(seed):
    rng = np.random.default_rng(seed)
    weights = rng.normal(size=init_weights(2).shape)
    return weights, Sequences(rng.integers(20, size=(LENGTHS.sum(), 3)), LENGTHS)


def score_valid_taggings(weights, sequences):
    """Yield each sequence's scores for all valid BIO taggings, where an I tag follows a B or I of the same type."""
    for features in np.split(sequences.features, np.cumsum(LENGTHS)[:-1]):
        yield {
            tags: sum(weights[row, tag].sum() for row, tag in zip(features, tags))
            + sum(
                weights[NUM_FEATURES + prev_tag, tag]
                for prev_tag, tag in pairwise(tags)
            )
            for tags in product(range(5), repeat=len(features))
            if all(
                tag in (0, 1, 3) or prev_tag in (tag - 1, tag)
                for prev_tag, tag in pairwise((0, *tags))
            )
        }


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    weights, sequences = random_case(seed)
    expected = [
        tag
        for scores in score_valid_taggings(weights, sequences)
        for tag in max(scores, key=scores.get)
    ]
    assert viterbi_decode(weights, sequences).tolist() == expected


def test_log_likelihood_gradient_matches_finite_differences():
    weights, sequences = random_case(9)
    true_tags = [(1, 2, 0), (), (3,), (0, 3, 4, 1), (1, 1), ()]

    def log_likelihood():
        scored = zip(score_valid_taggings(weights, sequences), true_tags)
        return sum(
            scores[tags] - np.logaddexp.reduce(list(map(float, scores.values())))
            for scores, tags in scored
        )

    row_indices, gradient = compute_gradient(
        weights, sequences, np.array(sum(true_tags, ()))
    )
    baseline = log_likelihood()
    for index, tag in [(0, 0), (3, 2), (7, 4), (-4, 2), (-5, 3)]:
        weights[row_indices[index], tag] += 1e-6
        assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
            gradient[index, tag], abs=1e-4
        )
        weights[row_indices[index], tag] -= 1e-6


def test_adjacent_spans_are_not_merged():
    spans = tags_to_spans(np.array([1, 1, 2, 3, 4, 4, 0, 1]))
    assert list(zip(*spans)) == [(0, 0, 0), (0, 1, 2), (1, 3, 5), (0, 7, 7)]
