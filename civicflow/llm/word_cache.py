"""Results per distinct word, kept between batches within a bound."""

from __future__ import annotations

from collections.abc import Callable, Hashable


class WordCache:
    """Makes each word's value once while the word stays in use.

    Two generations of at most ``size`` words are held; a word of the older
    one that comes up again moves to the younger, the others are dropped when
    the younger is full.
    """

    def __init__(self, make: Callable[[list], dict], size: int = 300_000):
        self.make, self.size = make, size
        self.young: dict[Hashable, bytes] = {}
        self.old: dict[Hashable, bytes] = {}

    def covering(self, texts: list[list]) -> dict:
        """A mapping that has every word of the given texts."""
        words = set().union(*texts)
        new = words.difference(self.young)
        if len(self.young) + len(new) > self.size:
            self.old, self.young, new = self.young, {}, words
        self.young.update((w, self.old[w]) for w in new.intersection(self.old))
        self.young.update(self.make(list(new.difference(self.old))))
        return self.young
