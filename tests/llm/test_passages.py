"""Repeated passages and runs of words against brute force over small tables."""

import random
from collections import Counter

import numpy as np
import pytest

from timeledger.llm import passages
from timeledger.llm.passages import remove_passages
from timeledger.llm.periods import find_runs


def without_passages(texts, width):
    texts = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(t[i : i + width]) for t in texts for i in range(len(t) - width + 1))
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - width + 1):
            if seen[tuple(t[i : i + width])] > 1:
                gone[i : i + width] = True
        yield len(t), int(gone.sum()), b" ".join(w for w, g in zip(t, gone, strict=True) if not g)


def rows_of(df):
    return Counter((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in df.collect())


def test_passages_of_odd_texts(docs, no_docs):
    rows = docs.collect()
    expected = without_passages([r.text for r in rows], 35)
    assert rows_of(remove_passages(docs)) == Counter((r.doc_id, *e) for r, e in zip(rows, expected, strict=True))
    assert remove_passages(no_docs).count() == 0


@pytest.mark.parametrize("many", [passages.MANY, 2])
def test_passages_in_random_mixtures(spark, monkeypatch, many):
    """With ``many`` at 2, almost all groups count as too large for one task."""
    monkeypatch.setattr(passages, "MANY", many)
    draw = random.Random(4)
    words = lambda n: draw.choices("one two three four five é".split(), k=n)
    shared = [words(n) for n in (11, 12, 13, 30, 90)] + [["ha"] * 40]
    texts = [" \n".join(w for _ in range(6) for w in draw.choice([words(9), *shared])[draw.randrange(4) :]) for _ in range(60)]
    found = remove_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), 12)
    assert rows_of(found) == Counter((i, *e) for i, e in enumerate(without_passages(texts, 12)))


def runs_of(words, least):
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - i >= max(least, 2 * period):
                runs.setdefault((i, end + period), period)
            i = max(end, i + 1)
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def phrases(draw):
    """Made-up texts that repeat in all ways: few letters, phrases in phrases, Fibonacci words, one long copy."""
    kind = draw.randrange(5)
    if kind == 0:
        return draw.choices("ab", k=draw.randrange(200))
    if kind == 1:
        parts = [(draw.choices("abc", k=draw.randrange(1, 30)) * 11)[: draw.randrange(200)] for _ in range(4)]
        return [w for part in parts for w in part]
    if kind == 2:
        phrase = [*"abc"] * draw.randrange(3, 20) + [*"ab"][: draw.randrange(3)]
        return (phrase * draw.randrange(2, 5))[draw.randrange(9) :] * draw.randrange(1, 3)
    if kind == 3:
        first, second = ["a"], ["a", "b"]
        while len(second) < 150:
            first, second = second, second + first
        return second
    words = [str(draw.randrange(50)) for _ in range(200)]
    period, start = draw.randrange(3, 60), draw.randrange(80)
    for i in range(start + period, start + 2 * period):
        words[i] = words[i - period]
    return words


def test_runs(spark, docs, no_docs):
    draw = random.Random(6)
    texts = [phrases(draw) for _ in range(400)]
    rows = [(i, "\t".join(t)) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    for i, words in enumerate(texts):
        expected = runs_of(words, 12)
        assert [tuple(r) for r in found[i].runs] == expected, words
        gone = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert bytes(found[i].collapsed).decode() == " ".join(w for k, w in enumerate(words) if k not in gone)
    odd = find_runs(docs).collect()
    assert len(odd) == docs.count()
    assert all(r.runs == [] and r.collapsed == b"" for r in odd if r.doc_id in (0, 1, 2))
    assert find_runs(no_docs).count() == 0
