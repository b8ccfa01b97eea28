import random

import numpy as np

from orbweave.llm.word_runs import Extensions, collapse_runs, find_runs


def plain_runs(words, repeats=4, least=6):
    """Every run, by comparing all words at each distance."""
    size, found = len(words), {}
    for period in range(1, size // repeats + 1):
        start = 0
        while start < size - period:
            end = start
            while end < size - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rng):
    words = []
    while len(words) < rng.randrange(1, 400):
        piece = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 25))]
        words += piece * rng.choice([1, 1, 2, 4, 9]) + piece[: rng.randrange(len(piece) + 1)]
    return np.array(words)


def test_extensions_equal_plain_comparison():
    rng = random.Random(3)
    for _ in range(30):
        words = made_up_words(rng)
        pairs = [(i, j) for i in rng.choices(range(len(words)), k=20) for j in rng.choices(range(len(words) + 1), k=20) if i != j]
        i, j = np.array(pairs or [(0, 1)]).T
        want = []
        for a, b in zip(i, j):
            n = 0
            while max(a, b) + n < len(words) and words[a + n] == words[b + n]:
                n += 1
            want.append(n)
        assert Extensions(words).lengths(i, j).tolist() == want


def test_runs_equal_plain_search():
    rng = random.Random(5)
    cases = [made_up_words(rng) for _ in range(150)] + [np.zeros(0, int), np.zeros(1, int), np.zeros(5, int), np.zeros(6, int), np.zeros(3000, int)]
    for words in cases:
        assert [tuple(r) for r in find_runs(words).tolist()] == plain_runs(words.tolist())


def test_collapsed_texts(spark):
    rows = [(1, "a b  a\tb a b a b c", "x"), (2, None, "x"), (3, "", "x"), (4, " no\u00a0repeat here ", "x"), (4, "z " * 50_000, "x"), (None, "Ha ha " * 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.n_words): ([tuple(run) for run in r.runs], r.text) for r in collapse_runs(docs).collect()}
    assert got == {
        (1, 9): ([(0, 8, 2)], "a b c"),
        (2, 0): ([], ""),
        (3, 0): ([], ""),
        (4, 2): ([], "no\u00a0repeat here"),
        (4, 50_000): ([(0, 50_000, 1)], "z"),
        (None, 6): ([], "Ha ha Ha ha Ha ha"),
    }
    assert collapse_runs(docs.limit(0)).count() == 0
