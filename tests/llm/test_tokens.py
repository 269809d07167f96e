"""Token records and packing: exact round trips. Texts are made up."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citypulse.llm import encoding
from citypulse.llm.encoding import encoder, load
from citypulse.llm.packing import pack, plan
from citypulse.llm.token_files import frame, read_token_files, unframe, write_token_files

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
TEXTS = [None, "", " ", "\n\n  a  b ", "It's  1234\tÉtÉ 　x", "end<|endoftext|> of", "!\x1f! \x85.", "long words " * 3000, "zz"] * 3


def plain_ids(path, text, end):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_word_by_word_equals_whole_text(path):
    tokenizer, ours = Tokenizer.from_file(path), encoder(load(path))
    letters = st.sampled_from(list("aZé's19 .!,\n\t\r\x0b\x1c\x1f\x85  　́Σ<|>") + ["  ", "<|endoftext|>", "word", "\U0001f600"])

    @settings(max_examples=600, deadline=None)
    @given(st.lists(letters, max_size=14).map("".join))
    def same(text):
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == want

    same()


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_texts_encoded_together_equal_each_alone(path, monkeypatch):
    monkeypatch.setattr(encoding, "AT_ONCE", 40)
    tokenizer, ours = Tokenizer.from_file(path), encoding.WordEncoder(load(path), capacity=8)
    pieces = st.sampled_from(["a", "Zé", "word", "'s", "$$", "-", "_", "|", "<|endoftext|>", ".", "\u0301", "1", " ", " ", " ", "\n", "\t", "\x1f", "\u3000"])
    texts = st.lists(st.none() | st.lists(pieces, max_size=12).map("".join), max_size=6)

    @settings(max_examples=1000, deadline=None)
    @given(texts)
    def same(given_texts):
        want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in given_texts]
        got = ours.encode_all(pa.array(given_texts, pa.string()))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want

    same()


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_every_letter_and_digit_before_a_mark(path):
    tokenizer, ours = Tokenizer.from_file(path), encoder(load(path))
    words = [f"a{c}{mark}" for c in map(chr, range(0x110000)) if c.isalnum() for mark in ".?"]
    wanted = tokenizer.encode_batch(words, add_special_tokens=False)
    assert [w for w, e in zip(words, wanted, strict=True) if np.frombuffer(ours.encode(w), "<u4").tolist() != e.ids] == []


def test_records_come_back_in_key_order(spark, tmp_path):
    docs = spark.createDataFrame([((7 * i) % 27, t, "p") for i, t in enumerate(TEXTS)], "doc_id long, text string, path string")
    index = write_token_files(docs.repartition(5), f"file://{tmp_path}/t", BYTES)
    got = sorted(read_token_files(index.orderBy("length")).collect())
    start = 0
    for row, (key, text, _) in zip(got, sorted(docs.collect(), key=lambda r: r.doc_id), strict=True):
        ids = plain_ids(BYTES, text, 2)
        assert (row.id, row.start, row.ids, row.ids_crc32) == (key, start, ids, checksum(ids))
        start += len(ids)


def test_empty_and_damaged_records(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(none, f"file://{tmp_path}/none", BYTES)).count() == 0
    assert pack(none, WORDS).count() == 0
    record = frame(np.array([1, 70_000], "<u4"), 4)
    assert unframe(record).tolist() == [1, 70_000]
    for at in range(len(record)):
        # Deliberately corrupted.
        broken = record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :]
        with pytest.raises(ValueError):
            unframe(broken)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 90), max_size=40))
def test_plan_places_each_token_once(lengths):
    pieces = plan(lengths, size=16)
    tokens = sorted((d, t) for d, start, n, _, _ in pieces for t in range(start, start + n))
    assert tokens == [(d, t) for d, n in enumerate(lengths) for t in range(n)]
    held = {}
    for _, _, n, s, at in sorted(pieces, key=lambda p: (p[3], p[4])):
        assert at == held.get(s, 0) and n > 0
        held[s] = at + n
    assert all(n == 16 or n & (n - 1) == 0 for n in held.values())


def test_plan_balances_attention_cost():
    lengths = [900, 700, 500, 300] * 50 + [40] * 200
    cost = {}
    for _, _, n, s, _ in plan(lengths):
        cost[s] = cost.get(s, 0) + 4096 * n + n * n
    full = sorted(cost.values())[5:]
    assert max(full) < 1.15 * min(full)


def test_packed_pieces_hold_the_documents(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces = pack(docs, WORDS, size=256).collect()
    for key, text in enumerate(TEXTS):
        ids = plain_ids(WORDS, text, 1)
        own = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == key)
        assert sum(n for _, n, _ in own) == len(ids) == pieces[[p.doc_id for p in pieces].index(key)].doc_tokens
        assert all(c == checksum(ids[s : s + n]) for s, n, c in own)
