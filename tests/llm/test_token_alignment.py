"""Alignment of two tokenizers against a plain Python version. All texts are made up for the test."""

from __future__ import annotations

import collections
import hashlib
import os

import pytest

pytest.importorskip("sentencepiece")

import sentencepiece
from tokenizers import Tokenizer

from txrisk.llm.bpe import byte_alphabet
from txrisk.llm.token_alignment import align_tokenizers, piece_bytes

TEXTS = [None, "", " ", "plain words meet plain words", "Donaudampfschifffahrtsgesellschaft und Straßenbahn", "a  b   c\n\n\td ",
         "aaaaaaaaaaaaaaaaaaaaaaa aaaaaaa", "<|endoftext|> <s> </s> <0x41> <unk>", "漢字 \U0001F600 é ▁ lost", "漢字 \U0001F600 é kept",
         "plain words meet plain words", "unbelievable tokenization of counterintuitive words " * 300, "1234567 12,345.67 == !!! ...", "x\u0000y"]


def plain_version(texts, folder):
    """Every link of every document, by comparing byte ranges one by one."""
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet, b_bytes = byte_alphabet(), piece_bytes(pieces)
    rows, docs = [], collections.Counter()
    for text in texts:
        data = f" {text}".encode()
        spans = []
        if text:
            a = bpe.encode(f" {text}", add_special_tokens=False).ids
            for ids, size in ((a, lambda i: len(bytes(alphabet[c] for c in bpe.id_to_token(i)))), (pieces.encode(text), lambda i: len(b_bytes[i]))):
                at, out = 0, []
                for i in ids:
                    out.append((i, at, at := at + size(i)))
                spans.append(out)
            if b"".join(b_bytes[i] for i, *_ in spans[1]) != data:
                spans = []
        a, b = spans or ([], [])
        links, start = [], 0
        for i, x, y in a:
            while b[start][2] <= x:
                start += 1
            k = start
            while k < len(b) and b[k][1] < y:
                links.append((i, b[k][0]))
                k += 1
        ends = sorted({y for *_, y in a} & {y for *_, y in b})
        groups = [",".join(str(i) for i, x, y in a if s <= x < e) + "|" + ",".join(str(i) for i, x, y in b if s <= x < e)
                  for s, e in zip([0, *ends], ends)] if len(a) < 500 else None
        docs.update(set(links))
        rows.append((len(a), len(b), len(ends), links, groups))
    top = collections.Counter()
    for (i, _), n in docs.items():
        top[i] = max(top[i], n)
    return [(n_a, n_b, n_groups, len(links), sum(docs[p] == top[p[0]] for p in links), sum(docs[p] for p in links),
             None if groups is None else hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for n_a, n_b, n_groups, links, groups in rows]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_links_equal_a_plain_version(spark, folder):
    table = spark.createDataFrame([(i, t, 7, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, pair string")
    got = {r["doc_id"]: tuple(r)[1:] for r in align_tokenizers(table).collect()}
    assert len(got) == len(TEXTS)
    for i, want in enumerate(plain_version(TEXTS, folder)):
        assert got[i][:6] == want[:6], TEXTS[i]
        assert want[6] is None or got[i][6] == want[6]
    assert got[8] == (0, 0, 0, 0, 0, 0, "") and got[9][0] > 0


def test_repeated_and_missing_ids_stay_apart(spark, folder):
    table = spark.createDataFrame([(1, "one"), (1, "two words"), (None, "one"), (None, None)], "doc_id long, text string")
    got = sorted((str(r["doc_id"]), r["n_a"]) for r in align_tokenizers(table).collect())
    assert got == [("1", 1), ("1", 2), ("None", 0), ("None", 1)]


def test_empty_table(spark, folder):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
