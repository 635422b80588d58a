"""Packed sequences hold every token once, and few of them have room left."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from spindex.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(packing.vocabulary_path())


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    letters = "abcdefghij éöß İıſ Σσς ǅ ñ ０１ 一二 ﬁ ̧́ .,;'!’“\t\n\r\x0b\x85  ​ <|startoftext|> </w> 'S 'll 12"
    texts: list[str | None] = [None, "", " ", "<|endoftext|>", "a<|startoftext|>b", "word</w>", "ΟΔΟΣ", "É É é", "don't I'LL 'S", "a.b,c ., ..", "x" * 3000, "İstanbul", "\0 a\0b"]
    for size in (1, 5, 50, 500):
        texts += ["".join(rng.choice(letters) for _ in range(size)) for _ in range(30)]
    return [*texts, *[" ".join(rng.choice(["the", "Haus,", "été.", "word", "Over"]) for _ in range(n)) for n in (3, 40, 800, 5000, 9000)]]


def test_words_encode_as_whole_texts(tokenizer):
    encoder = packing.WordEncoder(packing.vocabulary_path())
    for text in made_up_texts():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == want, repr(text)


def check_sequences(rows, size: int) -> int:
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= size
    return len(places)


def test_all_tokens_are_packed_once(spark, tokenizer):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, -1) for k, t in enumerate(texts)], "doc_id long, text string, length int").repartition(4)
    rows = packing.pack(docs, packing.vocabulary_path(), size=512).collect()
    check_sequences(rows, 512)
    want = []
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        want += [(k, n, at, len(part := ids[at:at + 512]), zlib.crc32(part.tobytes())) for n, at in enumerate(range(0, len(ids), 512))]
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == sorted(want)


@pytest.mark.parametrize("lengths", [
    [1], [4096] * 7, [2049] * 9, [2048] * 9, [1366] * 50, list(range(1, 4097)), [3000, 1096] * 40 + [5] * 3,
    [int(random.Random(k).lognormvariate(5, 1.2)) % 4096 + 1 for k in range(20000)],
    [min(4096, int(random.Random(k).expovariate(1 / 900)) + 1) for k in range(20000)],
])
def test_plan_places_every_piece_in_few_sequences(lengths):
    histogram = {n: lengths.count(n) for n in set(lengths)}
    slots = packing.plan(histogram, 4096)
    placed, spans = defaultdict(list), defaultdict(list)
    for s in slots:
        placed[s.length].append((s.first, s.count))
        for k in range(s.count):
            spans[s.sequence + k].append((s.offset, s.length))
    for length, count in histogram.items():
        at = 0
        for first, n in sorted(placed[length]):
            assert first == at
            at += n
        assert at == count
    for parts in spans.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    least = max(-(-sum(lengths) // 4096), sum(n > 2048 for n in lengths))
    assert len(spans) <= 1.01 * least + 8 or min(lengths) > 1365 and len(spans) <= -(-len(lengths) // (4096 // min(lengths)))


def test_nnls_finds_non_negative_solutions():
    rng = np.random.default_rng(8)
    a = rng.random((12, 30))
    x = np.where(rng.random(30) < 0.3, rng.random(30), 0)
    found = packing.nnls(a, a @ x)
    assert found.min() >= 0 and np.allclose(a @ found, a @ x, atol=1e-6)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = packing.pack(docs, packing.vocabulary_path()).collect()
    assert len(rows) == 3 and check_sequences(rows, 4096) == 1
    assert packing.pack(docs.limit(0), packing.vocabulary_path()).count() == 0


def test_vocabulary_folder_is_a_parameter():
    assert packing.vocabulary_path("/x") == os.path.join("/x", "word_bpe_49k.json")
