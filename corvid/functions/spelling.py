"""Words one typing slip apart."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

# Words up to this length are found by what is left without one character,
# longer ones by their first or last END characters.
LONG = 65
END = 32


def one_edit_apart(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing one character, or swapping two
    neighbours, turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start, most = 0, min(len(a), len(b))
    while start < most and a[start] == b[start]:
        start += 1
    rest_a, rest_b = a[start:], b[start:]
    return (rest_a[1:] == rest_b[1:] or rest_a[1:] == rest_b or rest_a == rest_b[1:]
            or (rest_a[:2] == rest_b[1::-1] and rest_a[2:] == rest_b[2:]))


def slip_keys(word: str) -> set[str]:
    """Keys of which two words one slip apart share at least one."""
    keys = set()
    if len(word) <= LONG:
        keys |= {word} | {word[:k] + word[k + 1:] for k in range(len(word))}
    if len(word) >= LONG:
        keys |= {word[:END], word[-END:]}
    return keys


class SpellingIndex:
    """Finds known words one slip away.

    Only the words travel; every worker process builds the lookup table once,
    when it first searches."""

    def __init__(self, counts: dict[str, int]):
        self.counts, self.table = counts, None

    def __getstate__(self) -> dict:
        return {"counts": self.counts, "table": None}

    def near(self, word: str) -> Iterator[tuple[str, int]]:
        if self.table is None:
            self.table = defaultdict(list)
            for known in self.counts:
                for key in slip_keys(known):
                    self.table[key].append(known)
        found = {known for key in slip_keys(word) for known in self.table.get(key, ())}
        return ((known, self.counts[known]) for known in found if one_edit_apart(word, known))
