"""A skip-chain conditional random field (Sutton and McCallum, 2004) over a block of documents.

Chain edges connect adjacent tokens and skip edges connect similar tokens anywhere in a document.
Edges of the same kind share one potential table. The graph has cycles, so marginals are estimated
with loopy belief propagation, and training uses them to approximate the likelihood gradient.
"""

from dataclasses import dataclass

import numpy as np

CHAIN, SKIP = range(2)
# Padding value for nodes that have fewer features than others.
NO_FEATURE = -1
MAX_SWEEPS = 30
TOLERANCE = 1e-3
INITIAL_LEARNING_RATE = 0.6
INFORMATIVE_FRACTION = 0.8


@dataclass(frozen=True)
class Graph:
    """Feature indices for each node, and the endpoints (``ends``) and kind of each edge."""

    features: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with log potentials per (feature, label) and per (edge kind, label pair)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(
        self, graph: Graph, evidence: np.ndarray | float = 0.0, with_pairs: bool = True
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return node marginals and, if ``with_pairs`` is set, pairwise marginals for each edge.

        ``evidence`` is added to the nodes' log potentials. A sweep only updates messages from nodes
        whose belief changed in the previous sweep, so each document converges independently and its
        result does not depend on the others in the block.
        """
        weights = np.pad(self.node_weights, ((0, 1), (0, 0)))
        beliefs = sum((weights.take(row, axis=0) for row in graph.features.T), evidence)
        # Transpose to one row per label, because NumPy is slow on many short rows.
        beliefs = np.ascontiguousarray(beliefs.T)
        n_labels, n_nodes = beliefs.shape
        n_edges = len(graph.kinds)
        potentials = np.exp(self.edge_weights)
        # Edge e has its forward message at index e and its reverse message at e + n_edges.
        senders = graph.ends.T.ravel()
        receivers = graph.ends[:, ::-1].T.ravel()
        tables = np.concatenate([potentials, potentials.transpose(0, 2, 1)]).transpose(
            1, 2, 0
        )
        table_ids = np.concatenate([graph.kinds, graph.kinds + len(potentials)])
        messages = np.zeros((n_labels, 2 * n_edges))

        def apply_updates(message_ids: np.ndarray, delta: np.ndarray) -> None:
            target_nodes = receivers[message_ids]
            for row, row_delta in zip(messages, delta):
                row[message_ids] += row_delta
            for label in range(1, n_labels):
                beliefs[label] += np.bincount(target_nodes, delta[label], n_nodes)

        def compute_cavity_beliefs(message_ids: np.ndarray) -> np.ndarray:
            scores = beliefs.take(senders[message_ids], axis=1)
            scores -= messages.take(message_ids - n_edges, axis=1)
            return _softmax(scores)

        def compute_messages(message_ids: np.ndarray) -> np.ndarray:
            active_table_ids = table_ids[message_ids]
            by_label = zip(compute_cavity_beliefs(message_ids), tables)
            log_messages = np.log(
                sum(
                    prob * rows.take(active_table_ids, axis=1)
                    for prob, rows in by_label
                )
            )
            return log_messages - log_messages[0]

        pending = np.arange(2 * n_edges)
        # Initialise messages assuming every sender has label 0, which is nearly always true.
        apply_updates(pending, np.log(tables[0]).take(table_ids, axis=1))
        for _ in range(MAX_SWEEPS):
            delta = compute_messages(pending) - messages.take(pending, axis=1)
            apply_updates(pending, delta)
            changed = np.zeros(n_nodes, bool)
            changed[receivers[pending[np.abs(delta).sum(axis=0) > TOLERANCE]]] = True
            pending = np.flatnonzero(changed[senders])
            if not len(pending):
                break
        node_marginals = _softmax(beliefs).T
        if not with_pairs:
            return node_marginals, None
        forward, backward = np.split(
            compute_cavity_beliefs(np.arange(2 * n_edges)), 2, axis=1
        )
        pair_scores = forward[:, None] * tables.take(graph.kinds, axis=2) * backward
        return node_marginals, (pair_scores / pair_scores.sum(axis=(0, 1))).transpose(
            2, 0, 1
        )


def fit_crf(
    graph: Graph,
    labels: np.ndarray,
    is_cue: np.ndarray,
    n_steps: int = 60,
    l2_penalty: float = 0.02,
) -> SkipChainCRF:
    """Maximise the penalised conditional likelihood with projected Adam and linear step decay.

    ``labels`` has a one-hot row per node. Weights are relative to label 0. A weight can be positive
    only if its feature is flagged in ``is_cue`` and mostly occurs with that label. Edge weights and
    all other feature weights are capped at zero, so repetition alone never labels a token.
    """
    n_features = len(is_cue)
    n_labels = labels.shape[1]
    weights, first_moment, second_moment = np.zeros(
        (3, n_features + 2 * n_labels, n_labels)
    )
    model = SkipChainCRF(
        weights[:n_features], weights[n_features:].reshape(2, n_labels, -1)
    )
    pair_labels = labels[graph.ends[:, 0], :, None] * labels[graph.ends[:, 1], None, :]
    node_ids, slots = np.nonzero(graph.features != NO_FEATURE)
    feature_ids = graph.features[node_ids, slots]

    def sum_by_feature(node_values: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(feature_ids, x[node_ids], n_features) for x in node_values.T]
        ).T

    cue_counts = sum_by_feature(labels) * is_cue[:, None]
    upper_bounds = np.zeros_like(weights)
    upper_bounds[:n_features][
        cue_counts > INFORMATIVE_FRACTION * cue_counts.sum(axis=1, keepdims=True)
    ] = np.inf
    for step in range(n_steps):
        node_marginals, pair_marginals = model.marginals(graph)
        edge_grad = np.tensordot(
            np.eye(2)[graph.kinds], pair_labels - pair_marginals, axes=(0, 0)
        )
        grad = (
            np.vstack([sum_by_feature(labels - node_marginals), *edge_grad])
            - l2_penalty * weights
        )
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.2 * (grad**2 - second_moment)
        weights += (
            INITIAL_LEARNING_RATE
            * (1 - step / n_steps)
            * first_moment
            / (np.sqrt(second_moment) + 0.1)
        )
        np.minimum(weights, upper_bounds, out=weights)
        model.node_weights[:, 0] = model.edge_weights[:, 0, 0] = 0.0
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Convert log potentials with one row per label to probabilities."""
    probs = np.exp(scores - scores.max(axis=0))
    probs /= probs.sum(axis=0)
    return probs
