"""Token operators agree with the tokenizer libraries on every text."""

import base64
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from timeledger.llm.byte_bpe import decode_ids, encode_texts
from timeledger.llm.packing import pack_documents, plan_sequences
from timeledger.llm.token_counts import count_tokens, counting_automaton
from timeledger.llm.word_pieces import word_pieces
from timeledger.llm.wavelet import WaveletMatrix, count_ids, find_ids, read_tokens, tokens_at, write_tokens
from timeledger.sources.sinks import fresh_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def word_ids(vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_counts(docs, no_docs, odd_texts, vocabulary):
    from sentencepiece import SentencePieceProcessor

    path = vocabulary("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect()}
    for i, text in enumerate(odd_texts):
        assert found[i] == (len((text or "").encode()), len(model.encode(text or ""))), repr(text)
    assert count_tokens(no_docs, path).count() == 0


def test_counts_of_long_runs_take_few_rounds(vocabulary, monkeypatch):
    """Texts in which no chunk tells how far the tokens before it reach."""
    from sentencepiece import SentencePieceProcessor

    path = vocabulary("piece_bpe_32k.model")
    model, automaton = SentencePieceProcessor(model_file=path), counting_automaton(path)
    texts = ["x" * 300_000, "", "=-=" * 40_001, " " * 99_999 + "a", "é" * 70_000, "10" * 50_000 + " one"]
    raw = [text.encode() for text in texts]
    runs, run = [], automaton.run
    monkeypatch.setattr(automaton, "run", lambda *args: runs.append(1) or run(*args))
    found = automaton.count(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert found.tolist() == [len(model.encode(text)) for text in texts]
    assert len(runs) < 60  # the texts have over 3000 chunks


def test_byte_bpe(docs, no_docs, odd_texts, vocabulary):
    import tiktoken

    path = vocabulary("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in decode_ids(encode_texts(docs, path), path).collect()}
    for i, text in enumerate(odd_texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == encoding.encode_ordinary(text or ""), repr(text)
        assert bytes(found[i].decoded) == (text or "").encode()
    assert decode_ids(encode_texts(no_docs, path), path).count() == 0


def test_letters_and_accents(vocabulary, word_ids):
    """Every capital with every combining accent, and texts made up of any characters."""
    capitals = [chr(c) for c in (*range(65, 91), *range(0xC0, 0xDF))]
    texts = [f"{capital}{chr(accent)} x{capital}{chr(accent)}y" for capital in capitals for accent in range(0x300, 0x370)]
    draw = random.Random(2)
    kinds = [range(32, 127), range(0xC0, 0x250), range(0x300, 0x370), range(0x370, 0x2100), range(0x1F300, 0x1F700)]
    texts += ["".join(chr(draw.choice(draw.choice(kinds))) for _ in range(30)) for _ in range(3000)]
    encoded = [text.encode() for text in texts]
    offsets = np.cumsum([0, *map(len, encoded)])
    ids, ends = word_pieces(vocabulary("word_bpe_49k.json")).encode(np.frombuffer(b"".join(encoded), np.uint8), offsets)
    for text, start, end in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[start:end].tolist() == word_ids(text)[:-1], repr(text)


def test_packing(docs, no_docs, odd_texts, vocabulary, word_ids):
    path, capacity = vocabulary("word_bpe_49k.json"), 300
    rows = pack_documents(docs, path, capacity).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id is not None:
            ids = np.array(word_ids(odd_texts[r.doc_id])[r.start : r.start + r.length], "<u4")
            assert (len(ids), zlib.crc32(ids)) == (r.length, r.ids_crc32)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert sum(r.length for r in rows if r.doc_id == 7) == len(word_ids(odd_texts[7]))
    assert pack_documents(no_docs, path).count() == 0


def test_large_pieces_pair_up():
    assert plan_sequences({60: 3, 40: 3, 35: 2, 30: 1}, 100).sequences == 4


def test_token_files(spark, docs, no_docs, odd_texts, vocabulary, word_ids):
    target, none = fresh_path(spark, "tokens"), fresh_path(spark, "tokens")
    write_tokens(docs, target, vocabulary("word_bpe_49k.json"))
    rows = sorted(read_tokens(spark, target).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 4, 4, *range(5, len(odd_texts))]
    place = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (place, len(r.ids) // 4)
        place += r.n_tokens
        if r.doc_id is not None:
            assert np.frombuffer(r.ids, "<u4").tolist() == word_ids(odd_texts[r.doc_id])
    write_tokens(no_docs, none, vocabulary("word_bpe_49k.json"))
    assert read_tokens(spark, none).count() == 0


def test_token_files_can_be_searched(spark, docs, no_docs, vocabulary):
    target, none = fresh_path(spark, "tokens"), fresh_path(spark, "tokens")
    write_tokens(docs, target, vocabulary("word_bpe_49k.json"))
    rows = sorted(read_tokens(spark, target).collect(), key=lambda r: r.start)
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows]).tolist()
    places = [0, 7, len(ids) // 2, len(ids) - 1]
    assert {tuple(r) for r in tokens_at(spark, target, [*places, len(ids)]).collect()} == {(p, ids[p]) for p in places}
    asked = {1, ids[len(ids) // 2], 99_999}
    assert {tuple(r) for r in count_ids(spark, target, [*asked]).collect()} == {(i, ids.count(i)) for i in asked}
    found = sorted(tuple(r) for r in find_ids(spark, target, [*asked]).collect())
    assert found == sorted((i, p) for p, i in enumerate(ids) if i in asked)
    write_tokens(no_docs, none, vocabulary("word_bpe_49k.json"))
    assert [tuple(r) for r in count_ids(spark, none, [1]).collect()] == [(1, 0)]


def test_token_files_hold_large_ids(spark, docs, vocabulary):
    target = fresh_path(spark, "tokens")
    write_tokens(docs, target, vocabulary("word_bpe_49k.json"), end_id=70_000)
    assert {int(np.frombuffer(r.ids, "<u4")[-1]) for r in read_tokens(spark, target).collect()} == {70_000}
    with pytest.raises(ValueError):
        WaveletMatrix.build(np.array([1, 70_000]), 16)


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(1).integers(0, 40, 500)
    matrix = WaveletMatrix.build(ids, 6)
    assert matrix.values().tolist() == ids.tolist()
    for value in range(41):
        places = np.flatnonzero(ids == value)
        assert matrix.rank(value, 333) == (places < 333).sum()
        assert [matrix.select(value, n) for n in range(len(places))] == places.tolist()
    assert [matrix.access(i) for i in range(500)] == ids.tolist()
