"""Levenshtein automata intersected with a lexicon trie, as one transition table.

A state is a set of (trie node, edits so far). The table is built once for a
lexicon and then run over all words of many texts side by side; a word leaves
the run at the first letter from which no lexicon entry can be reached.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rentflow.llm.common import code_points

DEAD = 0
NO_HIT = 255


@dataclass(frozen=True)
class Entry:
    """A lexicon entry; a stem also stands for every word that begins with it."""

    text: str
    stem: bool = False


@dataclass
class Automaton:
    letters: np.ndarray  # column of the table for each code point; 0: no letter of the lexicon
    alpha: np.ndarray  # whether a code point is a letter
    steps: np.ndarray  # next state by state and column
    edits: np.ndarray  # by state, edits with which a word may end there; NO_HIT: it may not

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hits in lower-cased texts: text number, start and end in that text, edits."""
        return find([self], texts)

    def run(self, points: np.ndarray, alpha: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Start, end and edits of the hits among the words that begin at ``at``."""
        begin, state = at, np.ones(len(at), np.int32)
        found = [np.zeros((3, 0), np.int64)]
        while len(at):
            inside = alpha[at]
            over = ~inside
            if over.any():
                edits = self.edits[state[over]]
                hit = edits != NO_HIT
                found.append(np.stack([begin[over][hit], at[over][hit], edits[hit]]))
                at, begin, state = at[inside], begin[inside], state[inside]
            state = self.steps[state, self.letters[points[at]]]
            live = state != DEAD
            at, begin, state = at[live] + 1, begin[live], state[live]
        return np.concatenate(found, axis=1)


def find(automata: list[Automaton], texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hits of any of the automata in lower-cased texts: text number, start and end in that text, fewest edits."""
    points, starts = code_points(texts)
    points = np.minimum(points, 0xFFFF).astype(np.uint16)
    hits = np.zeros((3, 0), np.int64)
    if automata:
        alpha = automata[0].alpha[points]
        at = np.flatnonzero(alpha[1:] & ~alpha[:-1]) + 1
        hits = np.concatenate([automaton.run(points, alpha, at) for automaton in automata], axis=1)
        hits = hits[:, np.lexsort((hits[2], hits[0]))]
        hits = hits[:, np.diff(hits[0], prepend=-1) > 0]  # a word counts once
    text = np.searchsorted(starts, hits[0], "right") - 1
    return text, hits[0] - starts[text], hits[1] - starts[text], hits[2]


def build(lexicon: list[Entry], most_edits: int = 1, least_length: int = 5) -> Automaton:
    """The automaton of all words within ``most_edits`` of an entry.

    An edit inserts, drops or replaces one letter, never the first. Entries
    shorter than ``least_length`` match exactly only.
    """
    children: list[dict[str, int]] = [{}]
    word_end, stem_end, fuzzy = [False], [False], [False]
    for entry in lexicon:
        node = 0
        for letter in entry.text:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                word_end.append(False)
                stem_end.append(False)
                fuzzy.append(False)
            node = children[node][letter]
            fuzzy[node] |= len(entry.text) >= least_length
        word_end[node] = True
        stem_end[node] |= entry.stem

    def close(state: dict[int, int]) -> frozenset[tuple[int, int]]:
        """Add the nodes reached by dropping letters; keep the fewest edits per node."""
        todo = list(state.items())
        while todo:
            node, edits = todo.pop()
            if node and edits < most_edits and not stem_end[node]:
                for child in children[node].values():
                    if fuzzy[child] and edits + 1 < state.get(child, most_edits + 1):
                        state[child] = edits + 1
                        todo.append((child, edits + 1))
        return frozenset(state.items())

    def step(state: frozenset[tuple[int, int]], letter: str | None) -> frozenset[tuple[int, int]]:
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= most_edits and edits < reached.get(node, most_edits + 1):
                reached[node] = edits

        for node, edits in state:
            if stem_end[node]:
                reach(node, edits)
            if letter in children[node]:
                reach(children[node][letter], edits)
            if node and fuzzy[node]:
                reach(node, edits + 1)
                for child in children[node].values():
                    if fuzzy[child]:
                        reach(child, edits + 1)
        return close(reached)

    letters = sorted({letter for entry in lexicon for letter in entry.text})
    start = frozenset({(0, 0)})
    number = {frozenset(): DEAD, start: 1}
    queue, steps = [start], [[DEAD] * (len(letters) + 1)]
    for state in queue:
        row = []
        for letter in [None, *letters]:
            after = step(state, letter)
            if after not in number:
                number[after] = len(number)
                queue.append(after)
            row.append(number[after])
        steps.append(row)
    ends = [min((e for node, e in state if word_end[node]), default=NO_HIT) for state in number]
    columns = np.zeros(0x10000, np.uint16)
    for k, letter in enumerate(letters):
        columns[min(ord(letter), 0xFFFF)] = k + 1
    alpha = np.fromiter((chr(c).isalpha() for c in range(0x10000)), dtype=bool, count=0x10000)
    return Automaton(columns, alpha, np.array(steps, np.int32), np.array(ends, np.uint8))
