"""Fuzzy-match misspelled or obfuscated words against a lexicon."""

from __future__ import annotations

import re
from collections.abc import Sequence

# The state cache is cleared, then rebuilt on demand, once it holds this many states or positions.
MAX_STATES, MAX_POSITIONS = 50_000, 1_000_000
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
LETTERS_PATTERN = re.compile(r"[^\W\d_]+")

Position = tuple[int, str]
"""A trie node and the letter required next to complete a transposition, if any."""
Matches = tuple[tuple[int, int], ...]
"""Pairs of term index and edit distance."""


def max_edit_distance(term: str) -> int:
    """Return the edit budget for `term`. Short terms must match exactly to avoid false positives."""
    return (len(term) >= 5) + (len(term) >= 9)


class _AutomatonState:
    __slots__ = ("arcs", "matches", "positions")

    def __init__(self, positions: dict[Position, int], matches: Matches):
        self.positions, self.matches = positions, matches
        self.arcs: dict[str, _AutomatonState] = {}


class FuzzyLexicon:
    """The lazily determinised product of a Levenshtein automaton and the trie of `terms`.

    Each state holds every trie node reachable from the input read so far, with its minimum edit
    distance (Schulz and Mihov, 2002). An edit is an insertion, deletion, substitution or adjacent
    transposition anywhere in the word. Once the states are cached, matching a word takes at most
    one lookup per letter, regardless of lexicon size.
    """

    def __init__(self, terms: Sequence[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [0]
        self._ends: dict[int, tuple[int, int]] = {}
        for term_index, term in enumerate(terms):
            node = 0
            for letter in term:
                node = self._children[node].setdefault(letter, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._budgets.append(0)
                self._budgets[node] = max(self._budgets[node], max_edit_distance(term))
            self._ends[node] = term_index, max_edit_distance(term)
        self._budgets[0] = max(self._budgets)
        self._forget()

    def near(self, word: str) -> Matches:
        """Return the terms that match `word` within their maximum edit distance."""
        state = self._start
        for letter in word:
            state = state.arcs.get(letter) or self._add_arc(state, letter)
            if not state.positions:
                break
        return state.matches

    def disguised(self, word: str) -> Matches:
        """Like `near`, but also match `1d10t`, `i.d.i.o.t` and `you,idiot` at no edit cost."""
        if word.isalpha():
            return self.near(word)
        tokens = LETTERS_PATTERN.findall(word)
        variants = {word, *tokens}
        if tokens:
            variants.add(
                "".join(LETTERS_PATTERN.findall(word.translate(LEETSPEAK_TABLE)))
            )
        return tuple(
            match for variant in sorted(variants) for match in self.near(variant)
        )

    def _forget(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._n_positions = 0
        self._start = _AutomatonState(self._reach([(0, "", 0)]), ())

    def _moves(
        self, positions: dict[Position, int], letter: str
    ) -> list[tuple[int, str, int]]:
        moves = []
        for (node, pending_letter), edits in positions.items():
            if pending_letter:
                if pending_letter == letter:
                    moves.append((node, "", edits))
                continue
            children = self._children[node]
            if letter in children:
                moves.append((children[letter], "", edits))
            if edits < self._budgets[node]:
                moves.append((node, "", edits + 1))
                for child_letter, child in children.items():
                    moves.append((child, "", edits + 1))
                    if letter in self._children[child]:
                        moves.append(
                            (self._children[child][letter], child_letter, edits + 1)
                        )
        return moves

    def _reach(self, moves: list[tuple[int, str, int]]) -> dict[Position, int]:
        """Return the epsilon closure of `moves` (deleting term letters) within the edit budgets."""
        closure: dict[Position, int] = {}
        while moves:
            node, pending_letter, edits = moves.pop()
            if edits <= self._budgets[node] and edits < closure.get(
                (node, pending_letter), edits + 1
            ):
                closure[node, pending_letter] = edits
                if not pending_letter and edits < self._budgets[node]:
                    moves += (
                        (child, "", edits + 1)
                        for child in self._children[node].values()
                    )
        return closure

    def _add_arc(self, state: _AutomatonState, letter: str) -> _AutomatonState:
        next_positions = self._reach(self._moves(state.positions, letter))
        if len(self._states) >= MAX_STATES or self._n_positions >= MAX_POSITIONS:
            self._forget()
        key = frozenset(next_positions.items())
        if key not in self._states:
            matches = sorted(
                (self._ends[node][0], edits)
                for (node, pending_letter), edits in next_positions.items()
                if not pending_letter
                and node in self._ends
                and edits <= self._ends[node][1]
            )
            self._states[key] = _AutomatonState(next_positions, tuple(matches))
            self._n_positions += len(next_positions)
        state.arcs[letter] = self._states[key]
        return self._states[key]
