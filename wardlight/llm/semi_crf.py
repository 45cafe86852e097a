"""A semi-Markov conditional random field (Sarawagi and Cohen 2004).

A labelling segments the tokens into entities of bounded length and single non-entity tokens.
Its score is the sum of the entity scores, computed from span-level features, plus a transition
score for each pair of adjacent entities. Non-entity tokens score zero.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 32
_LEARNING_RATE = 0.3
_LOG_ZERO = -1e9


@dataclass(frozen=True)
class Segments:
    """Candidate entity spans as token ranges [`starts`, `ends`), each with its feature ids."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class LabelledSequence:
    """A token sequence's candidate spans and their gold entity types (-1 for non-entities)."""

    n_tokens: int
    segments: Segments
    types: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """A model with `weights` indexed by (feature id, type) and `transitions` by (from, to) type."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[LabelledSequence],
        n_features: int,
        n_types: int,
        epochs: int,
        seed: int,
    ) -> "SemiCrf":
        """Maximise the conditional likelihood with AdaGrad."""
        model = cls(
            np.zeros((n_features, n_types), np.float32), np.zeros((n_types, n_types))
        )
        weight_sq_sum = np.full_like(model.weights, 0.01)
        transition_sq_sum = np.ones((n_types, n_types))
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            order = rng.permutation(len(examples))
            for offset in range(0, len(order), _BATCH_SIZE):
                batch = [examples[i] for i in order[offset : offset + _BATCH_SIZE]]
                feature_ids, weight_grad, transition_grad = model.gradient(batch)
                weight_sq_sum[feature_ids] += weight_grad**2
                transition_sq_sum += transition_grad**2
                model.weights[feature_ids] += (
                    _LEARNING_RATE * weight_grad / np.sqrt(weight_sq_sum[feature_ids])
                )
                model.transitions[:] += (
                    _LEARNING_RATE * transition_grad / transition_sq_sum**0.5
                )
        return model

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each candidate's score for each entity type."""
        return sum(self.weights.take(ids, axis=0) for ids in features.T)

    def decode(self, candidates: Iterable[Segments]) -> list[tuple[int, int, int]]:
        """Return (start, end, type) for each entity in the best labelling, using Viterbi decoding.

        A candidate that scores below the non-entity baseline, even with the best transitions on both
        sides, cannot be on the best path. Pruning these leaves only a few candidates to search.
        """
        prune_threshold = -2 * max(self.transitions.max(), 0)
        viable_spans = []
        for segments in candidates:
            scores = self.scores(segments.features)
            rows, types = np.nonzero(scores > prune_threshold)
            columns = (
                segments.ends[rows],
                segments.starts[rows],
                types,
                scores[rows, types],
            )
            viable_spans += zip(*(column.tolist() for column in columns), strict=True)

        # A labelling is (score, linked list of entities). `best_outside[t]` is the best labelling of
        # the first t tokens that does not end in an entity; `best_by_end[t]` holds those that do.
        best = (0.0, ())
        best_outside = []
        best_by_end = {}
        for end, start, entity_type, score in sorted(viable_spans):
            best_outside += [best] * (end + 1 - len(best_outside))
            adjacent_paths = (
                (total + self.transitions[prev_type, entity_type], path)
                for prev_type, (total, path) in best_by_end.get(start, {}).items()
            )
            total, path = max([best_outside[start], *adjacent_paths], key=_path_score)
            labelling = total + score, ((start, end, entity_type), path)
            by_type = best_by_end.setdefault(end, {})
            by_type[entity_type] = max(
                by_type.get(entity_type, labelling), labelling, key=_path_score
            )
            best = max(best, labelling, key=_path_score)

        entities, path = [], best[1]
        while path:
            entity, path = path
            entities.append(entity)
        return entities[::-1]

    def gradient(
        self, batch: Sequence[LabelledSequence]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log-likelihood gradient as (active feature ids, their weight gradients,
        transition gradients). Each gradient is the observed count minus the expected count.
        """
        seq_ids = np.repeat(
            np.arange(len(batch)), [len(example.types) for example in batch]
        )
        parts = [
            (e.segments.starts, e.segments.ends, e.segments.features, e.types)
            for e in batch
        ]
        starts, ends, features, types = map(np.concatenate, zip(*parts, strict=True))
        n_tokens = max(example.n_tokens for example in batch)
        n_types = len(self.transitions)
        max_length = (ends - starts).max(initial=1)
        lattice_idx = (starts, ends - starts - 1, seq_ids)
        lattice = np.full((n_tokens, max_length, len(batch), n_types + 1), _LOG_ZERO)
        lattice[:, 0, :, n_types] = 0
        lattice[*lattice_idx, :n_types] = self.scores(features)
        transitions = np.pad(self.transitions, (0, 1))

        alpha_end, alpha_start = _forward(lattice, transitions)
        beta_end, beta_start = _backward(lattice, transitions)
        log_z = _logsumexp(alpha_end[n_tokens], axis=1)[:, None]
        span_log_weights = (
            alpha_start[starts, seq_ids]
            + lattice[lattice_idx]
            + beta_end[ends, seq_ids]
        )
        residuals = -np.exp(span_log_weights - log_z[seq_ids])[:, :n_types]
        pair_log_probs = (
            (alpha_end[:n_tokens] - log_z)[..., None]
            + transitions
            + beta_start[..., None, :]
        )
        transition_grad = -np.exp(pair_log_probs).sum(axis=(0, 1))[:n_types, :n_types]

        gold = np.flatnonzero(types >= 0)
        residuals[gold, types[gold]] += 1
        is_adjacent = (seq_ids[gold, None] == seq_ids[gold]) & (
            ends[gold, None] == starts[gold]
        )
        np.add.at(
            transition_grad,
            tuple(types[gold[idx]] for idx in np.nonzero(is_adjacent)),
            1,
        )
        feature_ids, inverse = np.unique(features.ravel(), return_inverse=True)
        weight_grads = [
            np.bincount(inverse, np.repeat(r, features.shape[1])) for r in residuals.T
        ]
        return feature_ids, np.column_stack(weight_grads), transition_grad


def _forward(
    lattice: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward log weights by (token, sequence, label), summed over the prefix labellings
    that end in the label and those that transition into it. The last label is for non-entities.
    """
    n_tokens, max_length, *shape = lattice.shape
    alpha_end = np.full((n_tokens + 1, *shape), _LOG_ZERO)
    alpha_start = np.empty((n_tokens, *shape))
    alpha_end[0, :, -1] = 0
    for t in range(n_tokens):
        alpha_start[t] = _logsumexp(alpha_end[t, :, :, None] + transitions, axis=1)
        offsets = np.arange(min(max_length, t + 1))
        alpha_end[t + 1] = _logsumexp(
            alpha_start[t - offsets] + lattice[t - offsets, offsets], axis=0
        )
    return alpha_end, alpha_start


def _backward(
    lattice: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return backward log weights for suffixes that follow each label and that start with it."""
    n_tokens, max_length, *shape = lattice.shape
    beta_end = np.zeros((n_tokens + max_length, *shape))
    beta_start = np.empty((n_tokens, *shape))
    for t in reversed(range(n_tokens)):
        beta_start[t] = _logsumexp(lattice[t] + beta_end[t + 1 :][:max_length], axis=0)
        beta_end[t] = _logsumexp(transitions + beta_start[t, :, None, :], axis=2)
    return beta_end, beta_start


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    maximum = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp((values - maximum).clip(-50)).sum(axis=axis)
    ) + maximum.squeeze(axis)


def _path_score(labelling: tuple[float, tuple]) -> float:
    return labelling[0]
