"""A generalised suffix automaton: every run of words of many texts, in one graph.

A state stands for runs that end at the same places of the texts; its
longest run has ``length`` words, and its suffix link leads to the state of
the longest suffix that ends at more places.  Following words through the
graph, and links where a word does not fit, gives at each word of another
text the longest run ending there that any of the texts holds.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Automaton of texts given as (owner, word numbers), and the windows found by walking it.

    A window is ``width`` successive words of a text, or all of a shorter
    one.  ``shortest`` is the length of the shortest window.
    """

    def __init__(self, texts: Iterable[tuple[Hashable, Sequence[int]]], width: int):
        self.width = width
        self.length, self.link, self.next = [0], [-1], [{}]
        texts = [(owner, words) for owner, words in texts if len(words)]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min((min(width, len(words)) for _, words in texts), default=width)
        # State -> the windows that it holds, each as (length, owners of the texts that hold it).
        self.windows: dict[int, dict[int, set]] = {}
        for owner, words in texts:
            state, size = 0, min(width, len(words))
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= size:
                    state = self._suffix(state, size)
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(owner)
        # Nearest state with a window on the way along the links, the state itself included.
        self.nearest = [-1] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]

    def _suffix(self, state: int, size: int) -> int:
        """The state that holds the suffix of ``size`` words of this state's runs."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _copy(self, state: int, word: int, length: int) -> int:
        """Part the runs of up to ``length`` words from the state that ``word`` leads to; return their new state."""
        old, new = self.next[state][word], len(self.length)
        self.length.append(length)
        self.link.append(self.link[old])
        self.next.append(dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the run that ends in state ``last``; return the longer run's state."""
        length = self.length[last] + 1
        if word in self.next[last]:
            known = self.next[last][word]
            return known if self.length[known] == length else self._copy(last, word, length)
        new = len(self.length)
        self.length.append(length)
        self.link.append(0)
        self.next.append({})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self.next[state][word]
            self.link[new] = known if self.length[known] == self.length[state] + 1 else self._copy(
                state, word, self.length[state] + 1)
        return new

    def find(self, words: Sequence[int]) -> Iterable[tuple[int, int, set]]:
        """(first word, one past the last, owners) of every window that occurs in ``words``."""
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            near = self.nearest[state]
            while near > 0:
                for size, owners in self.windows[near].items():
                    if size <= matched:
                        yield at - size, at, owners
                near = self.nearest[self.link[near]]
