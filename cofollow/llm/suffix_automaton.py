"""A generalised suffix automaton over sequences of words (Blumer et al., 1985 and 1987)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

Words = Sequence[bytes]


class SuffixAutomaton:
    """Index of all word n-grams in a set of items, with a match window size for each item.

    State 0 is the empty sequence. Each state represents the n-grams that share the same end positions. ``_longest``
    holds the length of its longest n-gram, ``_link`` its suffix link and ``_moves`` its transitions.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Words, int]]):
        """Index each ``(id, words, window_size)``, where any ``window_size`` consecutive words count as a match."""
        self._moves: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [-1], [0]
        items = [item for item in items if item[1]]
        for _, words, _ in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self._windows: dict[int, dict[int, set]] = {}
        for item in items:
            self._mark_windows(*item)
        self._shortest_window = min(
            (window_size for _, _, window_size in items), default=1
        )
        self._nearest_window = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._nearest_window[state] = (
                state
                if state in self._windows
                else self._nearest_window[self._link[state]]
            )

    def longest_matches(
        self, words: Words, min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each word, if at least ``min_length`` long."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        root_transitions = transitions[0]
        state = 0
        length = 0
        for end, word in enumerate(words, 1):
            if word not in root_transitions:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length += 1
            if length >= min_length:
                yield end, length, state

    def find(self, words: Words) -> tuple[list[tuple[int, int]], set]:
        """Return the ``(start, end)`` span of every matching window in ``words``, and the ids of the matched items."""
        spans, matches = [], set()
        for end, length, state in self.longest_matches(words, self._shortest_window):
            while state := self._nearest_window[state]:
                for window_size in self._windows[state]:
                    if window_size <= length:
                        spans.append((end - window_size, end))
                        matches.add((state, window_size))
                state = self._link[state]
        return spans, set().union(
            *(self._windows[state][window_size] for state, window_size in matches)
        )

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._link) - 1

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._split(state, word)
        new_state = self._add_state(self._longest[state] + 1, 0, {})
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _mark_windows(self, item_id: Hashable, words: Words, window_size: int) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= window_size:
                state = self._link[state]
            if end >= window_size:
                self._windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    item_id
                )
