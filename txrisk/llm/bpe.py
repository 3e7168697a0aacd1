"""BPE encoding and decoding, with tree concatenation for long unsplit text.

Most text is cut at word boundaries. A run without any, such as encoded data or a
language written without spaces, may be arbitrarily long; it is halved down to short
leaves, a few threads encode the leaves, and neighbours are joined up the tree. At
a join, a growing window around the seam is encoded anew until its first and last
ids agree with both sides, which makes the whole equal to one encoding of the run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import id_and_text, read_documents, tokenizer_file
from txrisk.llm.tokens import WordEncoder, shared_encoder, slices

LEAF_CHARS = 1024
FIRST_WINDOW = 8
LEAF_THREADS = 4  # for the rare long piece, which would otherwise hold up its task


def byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in a byte-level vocabulary: visible Latin-1 ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TreeEncoder(WordEncoder):
    """A word encoder that encodes long unsplit pieces by halves."""

    def __init__(self, path: str, leaf: int = LEAF_CHARS):
        super().__init__(path)
        self.leaf, alphabet = leaf, byte_alphabet()
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("(" + "|".join(map(re.escape, special.values())) + ")") if special else None
        self.bytes = {i: bytes(alphabet[c] for c in t) for t, i in self.tokenizer.get_vocab(False).items() if i not in special}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        short = super().encode_pieces([p if len(p) <= self.leaf else "" for p in pieces])
        return [ids if len(p) <= self.leaf else self.encode_long(p) for p, ids in zip(pieces, short)]

    def encode_long(self, text: str) -> bytes:
        """Encode one long piece; special tokens in it stand alone."""
        parts = self.special.split(text) if self.special else [text]
        return b"".join(np.array(self._tree(p) if i % 2 == 0 else [self.tokenizer.token_to_id(p)], "<u4").tobytes()
                        for i, p in enumerate(parts) if p)

    def _tree(self, text: str) -> list[int]:
        count = 1
        while count * self.leaf < len(text):
            count *= 2
        cuts = [len(text) * i // count for i in range(count + 1)]
        leaves = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        share = -(-count // LEAF_THREADS)
        encode = lambda at: self.tokenizer.encode_batch_fast(leaves[at:at + share], add_special_tokens=False)
        with ThreadPoolExecutor(LEAF_THREADS) as threads:
            nodes = [e.ids for part in threads.map(encode, range(0, count, share)) for e in part]
        while len(nodes) > 1:
            nodes = [self.join(a, b) for a, b in zip(nodes[::2], nodes[1::2])]
        return nodes[0]

    def _inside_character(self, token: int) -> bool:
        return 0x80 <= self.bytes[token][0] < 0xC0

    def _ends_in_space(self, tokens: list[int]) -> bool:
        """Whether the last character, whose last byte ends the tokens, is white space of any script."""
        return b"".join(self.bytes[t] for t in tokens[-4:]).decode(errors="ignore")[-1:].isspace()

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of the text of ``left`` followed by that of ``right``."""
        size = FIRST_WINDOW
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            while a and self._inside_character(left[a]):
                a -= 1
            # The window must end in a whole, visible character: white space is split by what follows it.
            while b < len(right) and (self._inside_character(right[b]) or self._ends_in_space(right[max(0, b - 4):b])):
                b += 1
            window = b"".join(self.bytes[t] for t in left[a:] + right[:b]).decode()
            ids = self.tokenizer.encode(window, add_special_tokens=False).ids
            if (a == 0 or ids[0] == left[a]) and (b == len(right) or ids[-1] == right[b - 1]):
                return left[:a] + ids + right[b:]
            size *= 2


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Ids of every whole text: ``doc_id, ids`` (no ids for a null or empty text)."""
    path = tokenizer_file(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(TreeEncoder, path)
        for batch in slices(batches):
            found = encoder.encode(batch["text"].to_pylist())
            ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype("int32")
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    rows = id_and_text(docs)
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Text of every row of ``doc_id, ids``: adds ``text``."""
    path = tokenizer_file(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = shared_encoder(TreeEncoder, path).tokenizer
        for batch in slices(batches):
            flat = batch["ids"].flatten().to_numpy().tolist()  # far quicker than unpacking list by list
            ends = np.cumsum([0, *batch["ids"].value_lengths().fill_null(0).to_pylist()]).tolist()
            texts = library.decode_batch([flat[a:b] for a, b in zip(ends, ends[1:])], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")


def encode_and_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    done = decode_ids(encode_texts(read_documents(spark, tables_dir)))
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
