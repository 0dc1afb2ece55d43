"""Copy operators against brute force over small tables."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from timeledger.llm import repeats, windows
from timeledger.llm.exact_dedup import drop_copies, find_copies
from timeledger.llm.repeats import drop_repeats, remove_repeats
from timeledger.llm.simhash import close_pairs, drop_near_copies, fingerprint, link_fingerprints, link_near_copies


def rows_of(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def squeezed(text):
    return (text or "").translate(dict.fromkeys(map(ord, " \t\n\v\f\r")))


def test_exact_copies(docs, no_docs, odd_texts):
    found = {r.doc_id: r for r in find_copies(docs).collect()}
    for i, text in enumerate(odd_texts):
        same = [j for j, other in enumerate(odd_texts) if squeezed(other) == squeezed(text)]
        keep = min(same, key=lambda j: (-len(odd_texts[j] or ""), j))
        assert (found[i].keep_id, found[i].kept, found[i].group_size) == (keep, keep == i, len(same) + (i == 4)), repr(text)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert len({squeezed(r.text) for r in docs.collect()}) == kept.count()
    assert find_copies(no_docs).count() == drop_copies(no_docs).count() == 0


def test_dropping_copies_keeps_the_rest_of_each_row(spark):
    """Made-up rows with a column named like one that is used on the way, and no repeated row."""
    texts = ["one two", "one  two", "onetwo", None, " ", "alone", "alonE", "x" * 99 + "y", "x" * 99 + "z", "x" * 99 + " z"]
    rows = [(i if i != 2 else None, text, f"p{i}") for i, text in enumerate(texts)]
    found = drop_copies(spark.createDataFrame(rows, "doc_id long, text string, prefix string"))
    assert sorted(r.prefix for r in found.collect()) == ["p1", "p4", "p5", "p6", "p7", "p9"]
    assert found.where("prefix = 'p1'").first().text == "one  two"


def brute_fingerprint(text, shingle=3):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "").encode()
    words = lower.split()
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(len(words) - shingle + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, no_docs, odd_texts):
    prints = [brute_fingerprint(t) for t in odd_texts]
    assert [fingerprint((t or "").encode(), 3) for t in odd_texts] == prints
    found = {r.doc_id: r for r in link_near_copies(docs).collect()}
    for i, value in enumerate(prints):
        reached, before = {i}, 0
        while len(reached) > before:
            before = len(reached)
            reached |= {j for j, p in enumerate(prints) if any((p ^ prints[k]).bit_count() <= 3 for k in reached)}
        assert (found[i].fingerprint, found[i].component_id) == (f"{value:016x}", min(reached)), repr(odd_texts[i])
    assert drop_near_copies(docs).columns == docs.columns
    assert link_near_copies(no_docs).count() == 0


def test_chains_miss_no_pair(spark):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))) for p in prints for _ in range(4)]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in set(prints)]
    links = link_fingerprints(spark.createDataFrame(signed, "fingerprint long"), 3).collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 6 for r in links)
    groups = {p: p for (p,) in signed}

    def root(p):
        while groups[p] != p:
            p = groups[p]
        return p

    for r in links:
        groups[root(r.a)] = root(r.b)
    for a, in signed:
        for b, in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                assert root(a) == root(b)


def test_only_close_fingerprints_pair():
    left, right = close_pairs(np.zeros(3, int), np.array([0, 0b111, 0b1111], np.uint64), 3)
    assert {*zip(left.tolist(), right.tolist(), strict=True)} <= {(0, 1), (1, 2)}


def without_repeats(texts, width):
    seen = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - width + 1):
            if seen[t[i : i + width]] > 1:
                gone[i : i + width] = True
        yield len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), np.frombuffer(t, np.uint8)[~gone].tobytes()


def test_repeats(docs, no_docs):
    rows = docs.collect()
    expected = without_repeats([(r.text or "").encode() for r in rows], 200)
    expected = Counter((r.doc_id, *e) for r, e in zip(rows, expected, strict=True))
    assert rows_of(remove_repeats(docs), "doc_id", "n_bytes", "n_removed", "n_spans", "kept") == expected
    assert drop_repeats(docs).columns == docs.columns
    assert remove_repeats(no_docs).count() == 0


def test_windows_are_hashed_in_little_memory():
    """Random bytes, made up for the test: 30 times their size is enough for all their windows."""
    data = np.random.default_rng(5).bytes(4_000_000)
    texts = [data[i : i + 250] for i in range(0, len(data), 250)]
    pieces = pa.table({"text": pa.array([*texts, texts[0]], pa.binary()), "first": pa.array([*range(len(texts)), 7], pa.int32())})
    windows.powers.cache_clear()
    tracemalloc.start()
    row, start, window = repeats.windows_of(pieces, 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * len(data)
    assert row.tolist() == np.repeat(np.arange(len(texts) + 1), 51).tolist()
    assert (start[:51] == np.arange(51)).all() and (start[-51:] == np.arange(7, 58)).all()
    # Only the piece that comes twice has windows that occur again.
    assert repeats.occur_again(window).tolist() == [*range(51), *range(len(row) - 51, len(row))]


@pytest.mark.parametrize("many", [repeats.MANY, 2])
def test_repeats_in_random_mixtures(spark, monkeypatch, many):
    """With ``many`` at 2, almost all anchors count as having too many spans for one task."""
    monkeypatch.setattr(repeats, "MANY", many)
    draw = random.Random(3)
    letters = lambda n: "".join(draw.choices("abcde é", k=n))
    passages = [letters(n) for n in (60, 79, 80, 81, 150, 400)] + ["ab" * 70]
    texts = ["".join(draw.choice([letters(30), *passages])[draw.randrange(9) :] for _ in range(8)) for _ in range(40)]
    found = remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), 80)
    expected = Counter((i, *e) for i, e in enumerate(without_repeats([t.encode() for t in texts], 80)))
    assert rows_of(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept") == expected


def test_only_cut_characters_go_with_a_passage(spark):
    """The texts are made up; one has replacement characters of its own, two share a passage that begins and ends inside characters."""
    passage = "".join(random.Random(5).choices("abcdefgh ", k=90))
    texts = ["clean \ufffd text\ufffd", f"left \ufffd é{passage}ĩ right", f"other ĩ{passage}Ĩ end"]
    found = drop_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), 80)
    assert {r.doc_id: r.text for r in found.collect()} == {0: texts[0], 1: "left \ufffd  right", 2: "other  end"}
