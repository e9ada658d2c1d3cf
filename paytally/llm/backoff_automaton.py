"""An n-gram language model with absolute discounting, stored as a weighted automaton.

Each state is a context. It has an arc for every word seen often enough after that context, and a
failure (backoff) arc to the context without its first word. The count mass freed by discounting and
pruning is redistributed according to the lower-order distribution:

    p(word | context) = (count - discount + freed * p(word | shorter context)) / count of context
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from paytally.llm.ngrams import END, NgramTable
from paytally.llm.words import mix64

TOKENS_PER_LANE = 64

# The empty context. It has an arc for every word, and the arc index equals the word's code.
_ROOT = 0


def arc_counts(ngrams: NgramTable, num_contexts: int, discount: Fraction) -> np.ndarray:
    """Sum the discounted counts of a block's owned arcs per context, scaled by the denominator."""
    counts, owned = ngrams.totals
    sums = np.zeros(num_contexts, np.int64)
    discounted = counts[owned] * discount.denominator - discount.numerator
    np.add.at(sums, ngrams.contexts[owned], discounted)
    return sums


class BackoffAutomaton(NamedTuple):
    """The subset of the model reachable from one block's texts. Weights are in log10 space."""

    order: int

    arcs: pd.Index
    """Hash index that maps a (state, word) key to its arc index."""

    weights: np.ndarray
    targets: np.ndarray

    failures: np.ndarray
    """Each state's backoff state, entered without consuming the word when no arc matches."""

    failure_weights: np.ndarray

    @classmethod
    def compile(
        cls,
        ngrams: Sequence[NgramTable],
        arc_totals: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        discount: Fraction,
    ) -> BackoffAutomaton:
        """Build the automaton from one n-gram table per order.

        `arc_totals` holds the corpus-wide `arc_counts` of the states of each order but the highest.
        """
        arcs, probs, targets = [], [unigram_probs], []
        states = np.array([_ROOT])
        failures, backoffs = [states], np.ones(1)
        for level, table in enumerate(ngrams):
            counts = table.totals.counts
            sources = states[table.contexts]
            if level:
                discounted = (counts - float(discount)) / ngrams[
                    level - 1
                ].totals.counts[table.contexts]
                probs.append(discounted + backoffs[sources] * probs[-1][table.suffixes])
            # An n-gram transitions to its longest suffix that is a state.
            states = states[table.suffixes]
            if level < len(arc_totals):
                state_rows = np.flatnonzero(table.is_state)
                failures.append(states[state_rows])
                states[state_rows] = len(backoffs) + np.arange(len(state_rows))
                totals = counts[state_rows] * discount.denominator
                backoffs = np.append(
                    backoffs, np.maximum(totals - arc_totals[level], 1) / totals
                )
            arcs.append(_arc_keys(sources, table.words))
            targets.append(states)
        return cls(
            len(ngrams),
            pd.Index(np.concatenate(arcs)),
            np.log10(np.concatenate(probs)),
            np.concatenate(targets),
            np.concatenate(failures),
            np.log10(backoffs),
        )

    def traverse(self, codes: np.ndarray) -> np.ndarray:
        """Return the log probability of each token in a sequence, given the preceding tokens.

        A state depends on fewer than `order` tokens, so the sequence is split into lanes that
        advance in lockstep. Each lane recovers its initial state from the tokens just before it.
        """
        context_size = self.order - 1
        padded = np.pad(
            codes, (context_size, -len(codes) % TOKENS_PER_LANE), constant_values=END
        )
        steps = sliding_window_view(padded, context_size + TOKENS_PER_LANE)[
            ::TOKENS_PER_LANE
        ].T
        states = np.full(steps.shape[1], _ROOT)
        weights = np.empty(steps.shape)
        for step, words in enumerate(steps):
            states, weights[step] = self._advance(states, words)
        return weights[context_size:].T.ravel()[: len(codes)]

    def _advance(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        selected_arcs = words.copy()
        backoff_weights = np.zeros(len(words))
        lanes = np.arange(len(words))
        while (active := states != _ROOT).any():
            lanes, states = lanes[active], states[active]
            arc_indices = self.arcs.get_indexer(_arc_keys(states, words[lanes]))
            found = arc_indices >= 0
            selected_arcs[lanes[found]] = arc_indices[found]
            lanes, states = lanes[~found], states[~found]
            backoff_weights[lanes] += self.failure_weights[states]
            states = self.failures[states]
        return (
            self.targets[selected_arcs],
            backoff_weights + self.weights[selected_arcs],
        )


def _arc_keys(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64((states << 32 | words).view(np.uint64))
