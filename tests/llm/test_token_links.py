"""Token links against whole-text encoding and plain counting."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from spindex.llm import token_links

ODD = [None, "", " ", "\n", "word", "  two  spaces ", "a\n\nb \n c\t\td", "Città è già così, perché?", "日本語 と 🎉🎉 emoji", "ﬁ Ⅳ ​ x y  z",
       "\r\nwindows\r\nlines;\r\n", "<s> </s> <unk> <|endoftext|> <0x41>", "▁ real bar", "tab\there\x0bvt\x1cfs \x1c x", "é combining", "it's we'll I'd 's",
       "x" * 300, "1234567 12.5% ---- ... !!!", "trailing space ", "\x00 zero \x85 next", "a　b 　 c"]


@pytest.fixture(scope="module")
def paths():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain(text: str | None, a, b):
    """Ids and byte ends from encoding the whole text at once."""
    if not text:
        return None
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in shown)}
    whole = " " + text
    out = []
    ids = a.encode(whole, add_special_tokens=False).ids
    out.append([(i, bytes(byte[c] for c in a.id_to_token(i))) for i in ids])
    raw = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
    out.append([(i, raw(b.id_to_piece(i))) for i in b.encode(text)])
    if any(b"".join(t for _, t in side) != whole.encode() for side in out):
        return None
    ends = []
    for side in out:
        at, rows = 0, []
        for i, t in side:
            rows.append((i, at, at + len(t)))
            at += len(t)
        ends.append(rows)
    return ends


def expected(docs, paths):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    found, count = [], Counter()
    for doc, text in docs:
        ends = plain(text, a, b)
        links = [(x[0], y[0]) for x in ends[0] for y in ends[1] if x[1] < y[2] and y[1] < x[2]] if ends else []
        count.update(set(links))
        found.append((doc, ends, links))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    rows = []
    for doc, ends, links in found:
        if not ends:
            rows.append((doc, 0, 0, 0, 0, 0, 0, ""))
            continue
        cuts = sorted({e for _, _, e in ends[0]} & {e for _, _, e in ends[1]})
        side = lambda s, lo, hi: ",".join(str(i) for i, _, e in s if lo < e <= hi)
        groups = ";".join(side(ends[0], lo, hi) + "|" + side(ends[1], lo, hi) for lo, hi in zip([0, *cuts], cuts))
        rows.append((doc, len(ends[0]), len(ends[1]), len(cuts), len(links), sum(count[p] == best[p[0]] for p in links),
                     sum(count[p] for p in links), hashlib.sha256(groups.encode()).hexdigest()))
    return sorted(rows)


def made_up_documents():
    rng = random.Random(3)
    bits = ["lorem", "perché", "Straße", "x1y2", " ", "  ", "\n", "\t", "\r", ".", ",", "🎉", "日", " ", "é", "'s", "Ⅳ", " ", "AB"]
    texts = ODD + ["".join(rng.choice(bits) + " " * rng.randrange(2) for _ in range(rng.randrange(60))) for _ in range(150)]
    return [(900 - k, t) for k, t in enumerate(texts)] + [(900, "repeated row"), (900, "repeated row")]


@pytest.mark.parametrize("most", [token_links.BROADCAST_PAIRS, 0])
def test_links_equal_plain_counting(spark, paths, monkeypatch, most):
    monkeypatch.setattr(token_links, "BROADCAST_PAIRS", most)
    docs = made_up_documents()
    rows = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, a string, row int").repartition(3)
    assert sorted(map(tuple, token_links.link_tokens(rows, *paths).collect())) == expected(docs, paths)


def test_no_documents(spark, paths):
    assert token_links.link_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
