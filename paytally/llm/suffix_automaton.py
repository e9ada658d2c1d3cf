"""A word-level suffix automaton over multiple passages (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as parallel lists indexed by state. State 0 is the empty sequence.

    A state represents a sequence of `lengths[state]` words and its suffixes that are longer than
    those of its suffix link, `links[state]`. Suffixes of up to `repeated[state]` words occur at
    least twice.
    """

    edges: list[dict[Hashable, int]]
    links: list[int]
    lengths: list[int]
    repeated: list[int]

    def repeated_spans(
        self, words: Sequence[Hashable], min_words: int
    ) -> list[tuple[int, int]]:
        """Return the maximal end-exclusive spans covered by repeats of at least `min_words` words.

        One pass computes the matching statistics: the longest repeat ending at each word.
        """
        edges, links, lengths, repeat_lengths = self
        spans: list[tuple[int, int]] = []
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            if match_length >= min_words and repeat_lengths[state] >= min_words:
                start = end - min(match_length, repeat_lengths[state])
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, end))
        return spans


def build_automaton(
    passages: Iterable[tuple[Sequence[Hashable], int]],
) -> SuffixAutomaton:
    """Build a suffix automaton from (words, number of copies) pairs in linear time."""
    edges: list[dict[Hashable, int]] = [{}]
    links, lengths, end_counts = [0], [0], [0]

    def add_state(outgoing: dict[Hashable, int], link: int, length: int) -> int:
        edges.append(outgoing)
        links.append(link)
        lengths.append(length)
        end_counts.append(0)
        return len(edges) - 1

    def get_or_clone_target(state: int, word: Hashable) -> int:
        """Return the state whose longest sequence is `state`'s plus `word`, cloning if needed."""
        target = edges[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = clone = add_state(
            edges[target].copy(), links[target], lengths[state] + 1
        )
        while edges[state].get(word) == target:
            edges[state][word] = clone
            state = links[state]
        return clone

    for words, n_copies in passages:
        last = 0
        for word in words:
            state = last
            if word in edges[state]:
                last = get_or_clone_target(state, word)
            else:
                last = add_state({}, 0, lengths[state] + 1)
                while word not in edges[state]:
                    edges[state][word] = last
                    state = links[state]
                if edges[state][word] != last:
                    links[last] = get_or_clone_target(state, word)
            end_counts[last] += n_copies

    # A suffix link's target occurs at least twice: its end positions are a strict superset of
    # those of the linking state.
    for link in links:
        end_counts[link] = 2
    repeat_lengths = [
        length if count > 1 else lengths[link]
        for length, link, count in zip(lengths, links, end_counts)
    ]
    return SuffixAutomaton(edges, links, lengths, repeat_lengths)
