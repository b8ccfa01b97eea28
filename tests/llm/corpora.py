"""Small made-up texts for the corpus operators, and plain reference algorithms."""

from __future__ import annotations

import random


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words)]


def families(seed: int = 7, bases: int = 12, copies: int = 8, words: int = 60) -> list[str]:
    """Texts in families: each copy changes a few more words of its base, so that some fall just below a threshold."""
    rng = random.Random(seed)
    texts = []
    for _ in range(bases):
        base = prose(rng, words)
        for edits in range(copies):
            copy = list(base)
            for _ in range(edits // 2):
                copy[rng.randrange(words)] = prose(rng, 1)[0]
            texts.append(" ".join(copy))
    return texts


def component_roots(ids: list, linked) -> dict:
    """The least id that links reach from each id, by checking all pairs."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}
