"""Token ids of whole texts with a byte-level BPE tokenizer.

The tokenizers library encodes; this module spares it repeated work. Its splitting
rule always starts a new piece at a space followed by a visible character, so a text
is encoded word by word and each distinct word only once per worker. New words are
encoded in runs, as one call for each would cost more than its work. The ids equal
those of one call over the whole text.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Spark runs a task per core already; the library's own threads would only compete with them.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

SLICE_ROWS = 256  # texts held as Python objects at a time
_CUT = re.compile(r" (?=[^\s])")
_WIDE_SPACE = re.compile(r" \s| $")
_MAX_WORDS, _MAX_WORD_CHARS, _RUN = 400_000, 48, 128


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into small ones, so that few texts are unpacked at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering frequent words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that begin with a space
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode pieces that the splitting rule keeps apart."""
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words, each with the space before it.

        Words without a space inside are encoded in runs; an id that begins with a space opens the next word.
        """
        single = [w for w in words if " " in w or len(w) > _MAX_WORD_CHARS]
        self.words.update(zip(single, self.encode_pieces([f" {w}" for w in single])))
        short = [w for w in words if " " not in w and len(w) <= _MAX_WORD_CHARS]
        runs = [short[i:i + _RUN] for i in range(0, len(short), _RUN)]
        found = self.tokenizer.encode_batch_fast([" " + " ".join(run) for run in runs], add_special_tokens=False)
        for run, encoding in zip(runs, found):
            ids = np.array(encoding.ids, "<u4")
            ends = [*(4 * np.flatnonzero(self.opens_word[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            self.words.update(zip(run, [data[a:b] for a, b in zip(ends, ends[1:])], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > _MAX_WORDS:
            self.words.clear()
        cut = [_CUT.split(t) if _WIDE_SPACE.search(t) else t.split(" ") for t in texts]
        heads = self.encode_pieces([parts.pop(0) for parts in cut])
        new = list(set(chain.from_iterable(cut)).difference(self.words))
        self._learn(new)
        ids = [head + b"".join(map(self.words.__getitem__, parts)) for head, parts in zip(heads, cut)]
        for w in new:
            if len(w) > _MAX_WORD_CHARS:
                del self.words[w]
        return ids


@functools.cache
def shared_encoder(kind: type[WordEncoder], path: str) -> WordEncoder:
    """The encoder of this worker process, which later tasks find with the words it knows."""
    return kind(path)
