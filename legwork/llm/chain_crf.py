"""A binary linear-chain conditional random field (CRF) with a transition matrix per transition type."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from legwork.llm.fitting import minimise_lbfgs
from legwork.llm.ragged import Ragged


class Chain(NamedTuple):
    """An input sequence: each position's feature names and the type index of its incoming transition."""

    features: list[list[str]]
    links: list[int]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm, vectorised across concatenated chains.

    Takes each position's unary log-potentials and the pairwise log-potentials of its incoming transition. Returns the
    summed log-partition and the unary and pairwise marginals.
    """
    starts = np.cumsum(lengths) - lengths
    step_indices = [starts[lengths > step] + step for step in range(1, lengths.max())]
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for idx in step_indices:
        forward[idx] += np.logaddexp.reduce(
            forward[idx - 1, :, None] + transitions[idx], axis=1
        )
    for idx in reversed(step_indices):
        backward[idx - 1] = np.logaddexp.reduce(
            transitions[idx] + (scores[idx] + backward[idx])[:, None], axis=2
        )

    log_partitions = np.logaddexp.reduce(forward[starts + lengths - 1], axis=1)
    backward -= np.repeat(log_partitions, lengths)[:, None]
    prev_forward = np.roll(forward, 1, axis=0)
    prev_forward[starts] = -np.inf
    pairwise = np.exp(
        prev_forward[:, :, None] + transitions + (scores + backward)[:, None]
    )
    return log_partitions.sum(), np.exp(forward + backward), pairwise


@dataclass(frozen=True)
class ChainCrf:
    """``weights`` score label 1 relative to label 0; ``transitions`` is indexed by type, previous and current label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Chain, list[bool]]],
        n_transition_types: int,
        l2_penalty: float = 1.0,
    ) -> "ChainCrf":
        """Maximise the L2-regularised log-likelihood of the labels. Without examples, all weights are zero."""
        examples = [example for example in examples if example[1]]
        if not examples:
            return cls({}, np.zeros((n_transition_types, 2, 2)).tolist())
        position_features = [
            features for chain, _ in examples for features in chain.features
        ]
        feature_index = {
            name: i
            for i, name in enumerate(
                sorted({name for names in position_features for name in names})
            )
        }
        active_features = Ragged.of(
            [
                np.array(sorted(feature_index[name] for name in names), np.intp)
                for names in position_features
            ]
        )
        transition_types = np.concatenate([chain.links for chain, _ in examples])
        labels = Ragged.of([np.array(labels, np.intp) for _, labels in examples])

        def count_features(
            positive_probs: np.ndarray, pairwise: np.ndarray
        ) -> np.ndarray:
            unary_counts = np.bincount(
                active_features.values,
                np.repeat(positive_probs, active_features.lengths),
                len(feature_index),
            )
            return np.concatenate(
                [
                    unary_counts,
                    *(
                        pairwise[transition_types == t].sum(axis=0).ravel()
                        for t in range(n_transition_types)
                    ),
                ]
            )

        non_start_idx = np.flatnonzero(labels.positions())
        observed_pairs = np.zeros((len(transition_types), 2, 2))
        observed_pairs[
            non_start_idx,
            labels.values[non_start_idx - 1],
            labels.values[non_start_idx],
        ] = 1
        observed = count_features(labels.values, observed_pairs)

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = np.column_stack(
                [
                    np.zeros(len(transition_types)),
                    active_features.sums(params[active_features.values]),
                ]
            )
            transitions = params[len(feature_index) :].reshape(
                n_transition_types, 2, 2
            )[transition_types]
            log_partition, unary, pairwise = compute_marginals(
                scores, transitions, labels.lengths
            )
            expected = count_features(unary[:, 1], pairwise)
            return (
                log_partition - params @ observed + l2_penalty * params @ params / 2,
                expected - observed + l2_penalty * params,
            )

        fitted = minimise_lbfgs(loss, len(observed), steps=60)
        return cls(
            dict(zip(feature_index, fitted.tolist())),
            fitted[len(feature_index) :].reshape(n_transition_types, 2, 2).tolist(),
        )

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely label sequence using the Viterbi algorithm. Ties go to label 1."""
        best_scores, backpointers = (0.0, 0.0), []
        for features, transition_type in zip(*chain):
            from_zero, from_one = (
                self.transitions[transition_type]
                if backpointers
                else ((0.0, 0.0), (0.0, 0.0))
            )
            to_zero = max(
                (best_scores[0] + from_zero[0], False),
                (best_scores[1] + from_one[0], True),
            )
            to_one = max(
                (best_scores[0] + from_zero[1], False),
                (best_scores[1] + from_one[1], True),
            )
            best_scores = to_zero[0], to_one[0] + sum(
                [self.weights.get(name, 0.0) for name in features]
            )
            backpointers.append((to_zero[1], to_one[1]))
        label = best_scores[1] >= best_scores[0]
        labels = []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]
