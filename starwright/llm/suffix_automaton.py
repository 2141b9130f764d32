"""A word-level generalised suffix automaton for finding n-grams from many items in a text."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Accepts every contiguous word sequence in the items, using at most two states per word.

    Each item is an (id, words, window_size) tuple: any ``window_size`` consecutive words of it count as a match.
    A state represents the substrings with the same set of end positions. ``_longest`` holds the length of each
    state's longest substring, and ``_link`` holds its suffix link.
    """

    def __init__(
        self, items: Iterable[tuple[Hashable, Sequence[int], int]], vocabulary_size: int
    ):
        self._stride = vocabulary_size
        items = [item for item in items if item[1]]
        self._longest, self._link = [0], [-1]
        edges = [{}]
        for _, words, _ in items:
            state = _ROOT
            for word in words:
                state = self._extend(edges, state, word)
        self._edges = {
            state * self._stride + word: target
            for state, out_edges in enumerate(edges)
            for word, target in out_edges.items()
        }
        self.shortest_window = min(
            (window_size for _, _, window_size in items), default=1
        )
        self._windows = self._mark_windows(items)
        self._nearest_window = [_ROOT] * len(edges)
        for state in sorted(range(1, len(edges)), key=self._longest.__getitem__):
            self._nearest_window[state] = (
                state
                if state in self._windows
                else self._nearest_window[self._link[state]]
            )

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Scan in-vocabulary words and yield (end, match_length, state, window_size) for each matching window.

        The window covers the last ``window_size`` words before ``end``. ``match_length`` is the length of the
        longest substring of any item that ends at that position.
        """
        edges = self._edges
        suffix_links = self._link
        max_lengths = self._longest
        output_links = self._nearest_window
        state = _ROOT
        match_length = 0
        stride = self._stride
        for end, word in enumerate(words, 1):
            while (next_state := edges.get(state * stride + word)) is None:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state, match_length = next_state, match_length + 1
            output_state = output_links[state]
            while output_state:
                for window_size in self._windows[output_state]:
                    if window_size <= match_length:
                        yield end, match_length, output_state, window_size
                output_state = output_links[suffix_links[output_state]]

    def items_with(self, state: int, window_size: int) -> list[Hashable]:
        """Return the ids of the items that contain a window reported by ``matches``."""
        return self._windows[state][window_size]

    def _extend(self, edges: list[dict], last: int, word: int) -> int:
        if word in edges[last]:
            return self._separate(edges, last, word)
        new_state = self._add_state(edges, self._longest[last] + 1, _ROOT, {})
        while last >= 0 and word not in edges[last]:
            edges[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._separate(edges, last, word)
        return new_state

    def _separate(self, edges: list[dict], state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning the target if needed."""
        target = edges[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            edges, self._longest[state] + 1, self._link[target], dict(edges[target])
        )
        self._link[target] = clone
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, edges: list[dict], max_length: int, suffix_link: int, out_edges: dict
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        edges.append(out_edges)
        return len(edges) - 1

    def _mark_windows(self, items: Sequence[tuple]) -> dict[int, dict[int, list]]:
        """Index item ids by the state and size of each of their windows."""
        windows = defaultdict(dict)
        for item_id, words, window_size in items:
            state = _ROOT
            for end, word in enumerate(words, 1):
                state = self._edges[state * self._stride + word]
                while self._longest[self._link[state]] >= window_size:
                    state = self._link[state]
                if end >= window_size:
                    windows[state].setdefault(window_size, []).append(item_id)
        return dict(windows)
