"""A suffix automaton of word numbers whose link tree remembers last occurrences.

Every state stands for the substrings that end at the same places. The path
from the state of a prefix up to the root holds all suffixes of that prefix.
Each position colours this path with itself; before it does, the colours met
tell where each suffix ended last. Colours change along a path at few places,
and link-cut access (splay trees over stretches of one colour) visits just
those: n positions cost O(n log n) steps in all.
"""

from __future__ import annotations

from collections.abc import Iterator


def build(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of all states, and the state of every prefix. State 0 is the root."""
    link, longest, follow, prefix, last = [-1], [0], [{}], [], 0
    for n, word in enumerate(words, 1):
        state = len(link)
        link.append(0)
        longest.append(n)
        follow.append({})
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at >= 0:
            target = follow[at][word]
            if longest[target] != longest[at] + 1:
                copy = len(link)
                link.append(link[target])
                longest.append(longest[at] + 1)
                follow.append(dict(follow[target]))
                link[target] = copy
                while at >= 0 and follow[at].get(word) == target:
                    follow[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        prefix.append(state)
        last = state
    return link, longest, prefix


class Colours:
    """Link-cut access on the link tree; each splay tree is a stretch of a path with one colour."""

    def __init__(self, link: list[int]):
        self.up = link[:]  # parent in the splay tree, or the node above the whole stretch
        self.above, self.below = [-1] * len(link), [-1] * len(link)
        self.colour = [-1] * len(link)  # kept at the top of each splay tree

    def _is_top(self, x: int) -> bool:
        up = self.up[x]
        return up < 0 or (self.above[up] != x and self.below[up] != x)

    def _rotate(self, x: int) -> None:
        up, above, below = self.up, self.above, self.below
        parent = up[x]
        grand = up[parent]
        if grand >= 0:
            if above[grand] == parent:
                above[grand] = x
            elif below[grand] == parent:
                below[grand] = x
        if above[parent] == x:
            inner = above[parent] = below[x]
            below[x] = parent
        else:
            inner = below[parent] = above[x]
            above[x] = parent
        if inner >= 0:
            up[inner] = parent
        up[parent], up[x] = x, grand

    def _splay(self, x: int) -> None:
        up, top = self.up, x
        while not self._is_top(top):
            top = up[top]
        colour = self.colour[top]
        while not self._is_top(x):
            parent = up[x]
            if not self._is_top(parent):
                grand = up[parent]
                straight = (self.above[grand] == parent) == (self.above[parent] == x)
                self._rotate(parent if straight else x)
            self._rotate(x)
        self.colour[x] = colour

    def recolour(self, state: int, colour: int) -> Iterator[tuple[int, int]]:
        """Colour the path from a state to the root; list its old stretches as (lowest state, colour)."""
        x, lower = state, -1
        while x >= 0:
            self._splay(x)
            if self.colour[x] >= 0:
                yield x, self.colour[x]
            if self.below[x] >= 0:  # the rest of the old stretch keeps its colour
                self.colour[self.below[x]] = self.colour[x]
            self.below[x] = lower
            lower, x = x, self.up[x]
        self._splay(state)
        self.colour[state] = colour


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """Every (end, period) such that the last two periods of words before end are the same.

    The period is the smallest one of those words. Ends come in order.
    """
    link, longest, prefix = build(words)
    colours = Colours(link)
    for end, state in enumerate(prefix, 1):
        for lowest, before in colours.recolour(state, end):
            if longest[lowest] >= end - before:
                yield end, end - before
