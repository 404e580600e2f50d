"""Token alignment against a walk over both token lists of every text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardwatch.llm import alignment
from cardwatch.llm.bpe import byte_letters

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = [None, "", " ", "\n", "  double  space ", "tab\there\t", "<|endoftext|> hi <s> x <unk>", "▁under a", "é combining", "ﬁ ligature", "　wide　 a",
       "a\xa0 b \xa0c\xa0  d", " \n\n\nx \n y", "漢字\U0001f600 かな é à la", "<0x41>", "z" * 3000, "a\x00b c", "x\r\ny z", "it's 12 34,5 don't"]


def walked(texts: dict) -> dict:
    """Token counts, groups and linked pairs of each text."""
    a_file, b_file = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_file.encode_special_tokens = True
    byte = {c: b for b, c in enumerate(byte_letters())}
    bytes_a = lambda i: bytes(byte[c] for c in a_file.id_to_token(i))
    name = b_file.id_to_piece
    bytes_b = lambda i: bytes([int(name(i)[3:-1], 16)]) if b_file.is_byte(i) else name(i).replace("▁", " ").encode()
    out = {}
    for key, text in texts.items():
        a, b = a_file.encode(f" {text}", add_special_tokens=False).ids if text else [], b_file.encode(text) if text else []
        if not text or not b"".join(map(bytes_a, a)) == b"".join(map(bytes_b, b)) == f" {text}".encode():
            out[key] = 0, 0, [], []
            continue
        end_a, end_b = (np.cumsum([len(of(i)) for i in ids]).tolist() for of, ids in ((bytes_a, a), (bytes_b, b)))
        i = j = 0
        links, groups, left, right = [], [], [], []
        while i < len(a):
            links.append((a[i], b[j]))
            x, y = end_a[i], end_b[j]
            if x <= y:
                left.append(a[i])
                i += 1
            if y <= x:
                right.append(b[j])
                j += 1
            if x == y:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                left, right = [], []
        out[key] = len(a), len(b), groups, links
    return out


@pytest.mark.parametrize("block", [None, 4])
def test_alignment_equals_a_walk_over_both_token_lists(spark, monkeypatch, block):
    if block:  # several blocks of documents in each task
        monkeypatch.setattr(alignment, "BLOCK_DOCUMENTS", block)
    draw = random.Random(1)
    words = ["the", "The", "of", "walking", "thlyouble,", "elle", "été.", "12,5", "(see", "x=y;", "non-stop", "don't"]
    texts = dict(enumerate(ODD + [" ".join(draw.choice(words) for _ in range(draw.randint(1, 300))) for _ in range(40)]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id int, text string, pair int").repartition(3)
    found, pairs = alignment.align(docs, *FILES, keep_groups=True)
    expected = walked(texts)
    links, documents, best = Counter(), Counter(), Counter()
    for *_, of in expected.values():
        links.update(of)
        documents.update(set(of))
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    assert {(r.a, r.b): (r.documents, r.links, r.best) for r in pairs.collect()} == {p: (documents[p], n, n == best[p[1]]) for p, n in links.items()}
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, (n_a, n_b, groups, of) in expected.items():
        joined = ";".join(groups)
        assert tuple(rows[i]) == (i, n_a, n_b, len(groups), len(of), sum(links[p] == best[p[1]] for p in of), sum(links[p] for p in of),
                                  hashlib.sha256(joined.encode()).hexdigest() if groups else "", joined), texts[i]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text")], "doc_id long, text string")
    found, pairs = alignment.align(docs, *FILES)
    assert [r.count_sum for r in found.collect()] == [6, 6, 6] and {(r.documents, r.links) for r in pairs.collect()} == {(3, 3)}
    assert [t.count() for t in alignment.align(docs.limit(0), *FILES)] == [0, 0]
