"""An n-gram language model represented as a weighted automaton with failure (backoff) arcs.

Each state is a context seen in training, with an outgoing arc for each token that followed it. Any
other token follows the failure arc, which drops the first word of the context and adds a backoff
weight. The root is the empty context and has an arc for every token.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

ROOT_STATE = 0
# End-of-text token. As a context, it also marks the start of the next text.
END_TOKEN = 0

_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation in which a context's weight grows with its count ``c``.

    The lower-order context gets ``strength * c ** growth`` pseudo-counts. This approximates the
    number of distinct successors, which grows as a power of ``c``, without a pass to count them.
    """

    strength: float = 4.0
    growth: float = 0.85

    def backoff_share(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the probability mass each context reserves for backoff (1 if unseen)."""
        return self.strength / (context_counts ** (1 - self.growth) + self.strength)


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one order, with their counts in the whole training corpus.

    An n-gram's ``context`` omits its last token, and its ``suffix`` omits its first token.
    Both are stored as indices into the next lower order, and are 0 for unigrams.
    """

    contexts: np.ndarray
    suffixes: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray


class BackoffAutomaton:
    """A backoff automaton built from n-gram counts, with log10 weights.

    ``orders`` runs from unigrams up to ``max_order``. A token's probability in the root state is
    ``(count + 1) / root_total``.
    """

    def __init__(
        self,
        orders: Iterable[NGrams],
        max_order: int,
        root_total: int,
        smoothing: Smoothing,
    ) -> None:
        self.max_order = max_order
        arcs = []
        failures = [np.array([ROOT_STATE], np.int32)]
        failure_weights = [np.zeros(1)]
        # State of each n-gram of the previous order, falling back to that of its longest suffix.
        states = failures[0]
        counts = backoff_masses = probabilities = None
        for order, ngrams in enumerate(orders, 1):
            is_seen = ngrams.counts > 0
            if order == 1:
                probabilities = (ngrams.counts + 1) / root_total
                has_arc = slice(None)
            else:
                backoff = backoff_masses[ngrams.contexts]
                context_counts = counts[ngrams.contexts].clip(1)
                probabilities = backoff * probabilities[ngrams.suffixes]
                probabilities += (1 - backoff) * ngrams.counts / context_counts
                has_arc = is_seen
            keys = _arc_keys(states[ngrams.contexts], ngrams.tokens)
            states = states[ngrams.suffixes]
            if order < max_order:
                counts = ngrams.counts
                backoff_masses = smoothing.backoff_share(ngrams.counts)
                new_contexts = np.flatnonzero(
                    is_seen & ((ngrams.tokens != END_TOKEN) | (order == 1))
                )
                n_states = sum(map(len, failures))
                failures.append(states[new_contexts])
                failure_weights.append(np.log10(backoff_masses[new_contexts]))
                states[new_contexts] = n_states + np.arange(len(new_contexts))
            # Source state ids increase with the order, so sorting within each order sorts all arcs.
            arc_idx = np.arange(len(keys))[has_arc][np.argsort(keys[has_arc])]
            arcs.append(
                (keys[arc_idx], np.log10(probabilities[arc_idx]), states[arc_idx])
            )
        self.arc_keys, self.arc_weights, self.arc_targets = map(
            np.concatenate, zip(*arcs)
        )
        self.failures = np.concatenate(failures)
        self.failure_weights = np.concatenate(failure_weights)

    def advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and the log-probabilities."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys = _arc_keys(states[pending], tokens[pending])
            sort_order = np.argsort(keys)
            pending = pending[sort_order]
            keys = keys[sort_order]
            arcs = self.arc_keys.searchsorted(keys).clip(max=len(self.arc_keys) - 1)
            has_arc = self.arc_keys[arcs] == keys
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failures[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token in a stream of complete texts, in one pass.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        ``max_order - 1`` tokens, so each lane starts that many tokens early to warm up its state.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE, np.int32)
        weights = np.empty((_LANE_TOKENS, len(lane_starts)))
        for step in range(1 - self.max_order, _LANE_TOKENS):
            next_tokens = tokens.take(lane_starts + step, mode="wrap")
            states, weights[max(step, 0)] = self.advance(states, next_tokens)
        return weights.T.ravel()[: len(tokens)]


def _arc_keys(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | tokens
