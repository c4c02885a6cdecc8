"""A skip-chain conditional random field (Sutton and McCallum, 2004) over a batch of texts.

In addition to the linear chain, a skip edge connects each distinctive token to its next occurrence in the same text,
at any distance. All skip edges share one potential, so labels propagate from mentions with a clear context to
ambiguous ones. Skip edges create cycles, so inference uses loopy belief propagation (sum-product), which runs until
convergence separately for each text. Long texts are processed one segment at a time, and only cross-segment
messages are retained throughout.

Belief and message arrays have one row per label and one column per token or skip edge.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Number of sweeps over all tokens, which is cheapest while most messages still change. Later ones skip converged tokens.
_FULL_SWEEPS = 8
# Relative tolerance: a message has converged when an update would change none of its values by more than this.
_TOLERANCE = 1e-4
# Messages in a cycle may oscillate forever. This iteration cap still lets them traverse the text many times.
_SWEEPS_PER_TOKEN = 20
_SEGMENT_TOKENS = 1 << 16
# Cross-segment messages accumulate the convergence error of a whole segment, so they use a looser tolerance.
_SEGMENT_TOLERANCE = 1e-2
# Prior log potential for both ends of a skip edge having the same label.
_PRIOR_AGREEMENT = 3.0
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.01
# Lower bound on log evidence, so that message products cannot underflow in float32.
_LEAST_LOG_EVIDENCE = -30.0
_NOBODY = -1

UNKNOWN = -1


class TokenGraph(NamedTuple):
    """The concatenated tokens of a batch of texts, with their skip edges.

    Attributes:
        features: feature id of each token, with one row per feature template.
        text_starts: start index of every text but the first. No chain edge crosses these boundaries.
        earlier: earlier endpoint of each skip edge. Contains no duplicates.
        later: later endpoint of each skip edge. Contains no duplicates.
    """

    features: np.ndarray
    text_starts: np.ndarray
    earlier: np.ndarray
    later: np.ndarray

    def part(self, start: int, stop: int) -> TokenGraph:
        """Return the subgraph of the tokens in ``[start, stop)`` and the skip edges between them."""
        text_starts = self.text_starts[
            (self.text_starts > start) & (self.text_starts < stop)
        ]
        in_range = (self.earlier >= start) & (self.later < stop)
        token_indices = text_starts, self.earlier[in_range], self.later[in_range]
        return TokenGraph(
            self.features[:, start:stop],
            *(indices - start for indices in token_indices),
        )


class _Beliefs(NamedTuple):
    """Token beliefs, plus the cavity beliefs at both ends of each edge, which exclude that edge's own messages."""

    tokens: np.ndarray
    link_ends: tuple[np.ndarray, np.ndarray]
    tie_ends: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SkipChain:
    """A skip-chain CRF with log potentials for feature emissions, label transitions and skip edges (``ties``)."""

    emissions: np.ndarray
    transitions: np.ndarray
    ties: np.ndarray

    def marginals(
        self, graph: TokenGraph, observed: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each token's label probabilities, conditioned on the ``observed`` labels that are not UNKNOWN."""
        n_tokens = graph.features.shape[1]
        size = _SEGMENT_TOKENS
        chain = np.exp(self.transitions)
        skip = np.exp(self.ties)
        potentials, (receivers, directions) = np.array(
            [chain.T, chain, skip.T, skip]
        ), _cross_segment_routes(graph, size)
        messages = np.full((len(chain), len(receivers)), 1 / len(chain), np.float32)
        beliefs = np.empty((len(chain), n_tokens), np.float32)

        starts = range(0, n_tokens, size)
        is_stale = np.ones(len(starts), bool)
        for start in [*starts, *reversed(starts)] * (_SWEEPS_PER_TOKEN // 2):
            if not is_stale[start // size]:
                continue
            segment = graph.part(start, start + size)
            span = slice(start, start + size)
            incoming = np.flatnonzero(receivers // size == start // size)
            evidence = self._evidence(
                segment, None if observed is None else observed[span]
            )
            np.multiply.at(
                evidence.T, receivers[incoming] - start, messages[:, incoming].T
            )
            beliefs[:, span] = self._propagate(segment, evidence).tokens

            outgoing = incoming ^ 1
            cavity = beliefs[:, receivers[incoming]] / messages[:, incoming]
            new = _normalise_columns(
                np.einsum("kij,jk->ik", potentials[directions[outgoing]], cavity)
            )
            old = messages[:, outgoing]
            is_changed = (np.abs(new - old) > _SEGMENT_TOLERANCE * old).any(axis=0)
            messages[:, outgoing[is_changed]] = new[:, is_changed]
            (
                is_stale[receivers[outgoing[is_changed]] // size],
                is_stale[start // size],
            ) = (True, False)
        return beliefs

    def _evidence(self, graph: TokenGraph, observed: np.ndarray | None) -> np.ndarray:
        scores = np.ascontiguousarray(
            sum(
                self.emissions.take(feature_ids, axis=0)
                for feature_ids in graph.features
            ).T
        )
        scores -= scores.max(axis=0)
        if observed is not None:
            clamped = np.flatnonzero(observed != UNKNOWN)
            scores[:, clamped] = _LEAST_LOG_EVIDENCE
            scores[observed[clamped], clamped] = 0
        return np.exp(np.maximum(scores, _LEAST_LOG_EVIDENCE))

    def _propagate(self, graph: TokenGraph, evidence: np.ndarray) -> _Beliefs:
        messages = self._first_messages(graph, evidence.copy())
        self._settle(graph, evidence, messages)
        from_left, from_right, from_earlier, from_later = messages
        beliefs = _normalise_columns(evidence * messages.prod(axis=0))
        chain_cavities = (beliefs / from_right)[:, :-1], (beliefs / from_left)[:, 1:]
        earlier, later = graph.earlier, graph.later
        skip_cavities = (
            beliefs[:, earlier] / from_later[:, earlier],
            beliefs[:, later] / from_earlier[:, later],
        )
        return _Beliefs(beliefs, chain_cavities, skip_cavities)

    def _first_messages(self, graph: TokenGraph, evidence: np.ndarray) -> np.ndarray:
        """Compute initial messages from each token's left, right, earlier and later neighbour. Mutates ``evidence``."""
        chain = np.exp(self.transitions)
        skip = np.exp(self.ties)
        messages = np.ones((4, *evidence.shape), evidence.dtype)
        from_left, from_right = messages[:2]
        skip_nodes, endpoints = np.unique(
            np.concatenate([graph.earlier, graph.later]), return_inverse=True
        )
        earlier, later = endpoints.reshape(2, -1)
        local_evidence = evidence[:, skip_nodes]
        from_earlier = np.ones_like(local_evidence)
        from_later = np.ones_like(local_evidence)

        for _ in range(_FULL_SWEEPS):
            chain_cavities = (evidence * from_left)[:, :-1], (evidence * from_right)[
                :, 1:
            ]
            from_left[:, 1:] = _normalise_columns(chain.T @ chain_cavities[0])
            from_right[:, :-1] = _normalise_columns(chain @ chain_cavities[1])
            from_left[:, graph.text_starts] = from_right[:, graph.text_starts - 1] = 1

            chain_beliefs = (
                local_evidence * from_left[:, skip_nodes] * from_right[:, skip_nodes]
            )
            skip_cavities = (chain_beliefs * from_earlier)[:, earlier], (
                chain_beliefs * from_later
            )[:, later]
            from_earlier[:, later] = _normalise_columns(skip.T @ skip_cavities[0])
            from_later[:, earlier] = _normalise_columns(skip @ skip_cavities[1])
            evidence[:, skip_nodes] = _normalise_columns(
                local_evidence * from_earlier * from_later
            )
        messages[2:, :, skip_nodes] = from_earlier, from_later
        return messages

    def _settle(
        self, graph: TokenGraph, evidence: np.ndarray, messages: np.ndarray
    ) -> None:
        """Update only unconverged ``messages``, in place, so a text's result is independent of others in its batch."""
        chain = np.exp(self.transitions)
        skip = np.exp(self.ties)
        active = np.arange(evidence.shape[1])
        neighbours = _neighbour_indices(graph)
        sizes = np.diff(graph.text_starts, prepend=0, append=len(active))
        max_sweeps = np.repeat(_SWEEPS_PER_TOKEN * sizes, sizes)
        sweep = 0
        while len(active):
            incoming = messages.take(active, axis=2)
            beliefs = evidence.take(active, axis=1) * incoming.prod(axis=0)
            unconverged = []
            for direction, potential in enumerate((chain.T, chain, skip.T, skip)):
                senders = np.flatnonzero(neighbours[direction, active] != _NOBODY)
                receivers = neighbours[direction, active[senders]]
                # Divide out the receiver's own message, which arrived from the opposite direction.
                new = _normalise_columns(
                    potential
                    @ (
                        beliefs.take(senders, axis=1)
                        / incoming[direction ^ 1].take(senders, axis=1)
                    )
                )
                old = messages[direction].take(receivers, axis=1)
                changed = np.flatnonzero(
                    (np.abs(new - old) > _TOLERANCE * old).any(axis=0)
                )
                # Damp the update by 0.5 to reduce oscillation in cycles.
                messages[direction][:, receivers[changed]] = (
                    old[:, changed] + new[:, changed]
                ) / 2
                unconverged += [active[senders[changed]], receivers[changed]]
            active = np.unique(np.concatenate(unconverged))
            sweep = sweep + 1
            active = active[sweep < max_sweeps[active]]

    def _gradients(self, graph: TokenGraph, labels: np.ndarray) -> list[np.ndarray]:
        """Return log-likelihood gradients: each potential's observed count under ``labels`` minus its expected count."""
        beliefs = self._propagate(graph, self._evidence(graph, None))
        n_features, n_labels = self.emissions.shape
        one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
        feature_ids = graph.features.ravel()
        emission_grad = np.column_stack(
            [
                np.bincount(
                    feature_ids, np.tile(error, len(graph.features)), n_features
                )
                for error in one_hot - beliefs.tokens
            ]
        )
        left_nodes = np.delete(np.arange(len(labels) - 1), graph.text_starts - 1)
        expected_transitions = _expected_pair_counts(
            self.transitions, *(cavity[:, left_nodes] for cavity in beliefs.link_ends)
        )
        skip_grad = one_hot[:, graph.earlier] @ one_hot[
            :, graph.later
        ].T - _expected_pair_counts(self.ties, *beliefs.tie_ends)
        return [
            emission_grad,
            one_hot[:, left_nodes] @ one_hot[:, left_nodes + 1].T
            - expected_transitions,
            skip_grad + skip_grad.T,
        ]


def fit_skip_chain(
    batches: Sequence[tuple[TokenGraph, np.ndarray]],
    n_features: int,
    n_labels: int,
    n_steps: int,
) -> SkipChain:
    """Fit the CRF by maximum likelihood with AdaGrad, cycling through the labelled batches for ``n_steps`` steps."""
    potentials = [
        np.zeros((n_features, n_labels), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
        _PRIOR_AGREEMENT * np.eye(n_labels, dtype=np.float32),
    ]
    model = SkipChain(*potentials)
    priors = [weights.copy() for weights in potentials]
    accumulators = [np.ones_like(weights) for weights in potentials]
    for step in range(n_steps):
        gradients = model._gradients(*batches[step % len(batches)])
        for weights, prior, accumulator, gradient in zip(
            potentials, priors, accumulators, gradients
        ):
            gradient = gradient.astype(np.float32) - _WEIGHT_DECAY * (weights - prior)
            accumulator += gradient**2
            weights += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _cross_segment_routes(
    graph: TokenGraph, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the receiver and direction of each cross-segment message. Message 2n + 1 is the reverse of message 2n."""
    boundaries = np.setdiff1d(
        np.arange(size, graph.features.shape[1], size), graph.text_starts
    )
    is_crossing = graph.earlier // size != graph.later // size
    endpoints = np.concatenate(
        [
            [boundaries, boundaries - 1],
            [graph.later[is_crossing], graph.earlier[is_crossing]],
        ],
        axis=1,
    )
    return (
        endpoints.T.ravel(),
        np.repeat(
            [[0, 1], [2, 3]], [len(boundaries), is_crossing.sum()], axis=0
        ).ravel(),
    )


def _neighbour_indices(graph: TokenGraph) -> np.ndarray:
    """Return the indices of each token's right and left chain neighbours and its later and earlier mentions."""
    tokens = np.arange(graph.features.shape[1])
    neighbours = np.full((4, len(tokens)), _NOBODY)
    neighbours[0, :-1], neighbours[1, 1:] = tokens[1:], tokens[:-1]
    neighbours[0, graph.text_starts - 1] = neighbours[1, graph.text_starts] = _NOBODY
    neighbours[2, graph.earlier], neighbours[3, graph.later] = (
        graph.later,
        graph.earlier,
    )
    return neighbours


def _normalise_columns(columns: np.ndarray) -> np.ndarray:
    return columns * (1 / columns.sum(axis=0))


def _expected_pair_counts(
    log_potential: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    potential = np.exp(log_potential)
    left = _normalise_columns(left)
    right = _normalise_columns(right)
    normalisers = (left * (potential @ right)).sum(axis=0)
    return potential * ((left / normalisers) @ right.T)
