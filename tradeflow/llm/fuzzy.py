"""Approximate lookup of words in a lexicon.

The lexicon is a trie.  A Levenshtein automaton accepts all words within one
edit of a term; its intersection with the trie is built state by state as
words ask for it and kept, so that a word costs one dictionary lookup for each
letter and most words end after two or three.
"""

from __future__ import annotations

from collections.abc import Iterable

EXACT, FUZZY, STEM = 0, 1, 2


class FuzzyTrie:
    """Finds ``words`` and words that begin with one of ``stems``, up to one edit allowed from ``min_fuzzy`` letters on.

    The last letter of a stem must be right, or else every stem would match as if it were a letter shorter.
    """

    def __init__(self, words: Iterable[str], stems: Iterable[str] = (), min_fuzzy: int = 5):
        self.min_fuzzy = min_fuzzy
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.stem: list[str | None] = [None]
        self.edits: list[int] = [0]             # edits that some term below the node allows
        for terms, ends in ((words, self.term), (stems, self.stem)):
            for t in terms:
                node, allowed = 0, int(len(t) >= min_fuzzy)
                self.edits[0] = max(self.edits[0], allowed)
                for c in t:
                    if c not in self.children[node]:
                        self.children[node][c] = len(self.children)
                        self.children.append({})
                        self.term.append(None)
                        self.stem.append(None)
                        self.edits.append(0)
                    node = self.children[node][c]
                    self.edits[node] = max(self.edits[node], allowed)
                ends[node] = t
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({0: 0})

    def _state(self, found: dict[int, int]) -> int:
        """The number of a set of (trie node, edits made); letters of a term may be left out."""
        todo = list(found.items())
        for node, e in todo:
            for child in self.children[node].values():
                if e + 1 <= self.edits[child] and found.get(child, 9) > e + 1:
                    found[child] = e + 1
                    todo.append((child, e + 1))
        key = frozenset(found.items())
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        found: dict[int, int] = {}

        def add(node: int, e: int) -> None:
            if (e == 0 or e <= self.edits[node]) and found.get(node, 9) > e:
                found[node] = e

        for node, e in self.members[state]:
            add(node, e + 1)                                    # a letter too many
            for c, child in self.children[node].items():
                add(child, e if c == letter else e + 1)         # the right letter, or another one
        return self._state(found)

    def find(self, word: str) -> tuple[str, int] | None:
        """(term, EXACT, FUZZY or STEM) for the best match of a word, or None."""
        state, near = self.start, None
        for letter in word:
            step = self.steps[state]
            state = step[letter] if letter in step else step.setdefault(letter, self._step(state, letter))
            members = self.members[state]
            if not members:
                return near and (near, FUZZY)
            for node, e in members:
                if stem := self.stem[node]:
                    if e == 0:
                        return stem, STEM
                    if letter == stem[-1] and len(stem) >= self.min_fuzzy:
                        near = min(near or stem, stem)
        ends = [(e, self.term[node]) for node, e in members if self.term[node]] if word else []
        if not ends:
            return near and (near, FUZZY)
        e, term = min(ends)
        return term, FUZZY if e else EXACT
