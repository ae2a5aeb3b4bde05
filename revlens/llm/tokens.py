"""Fast whole-text tokenising: each distinct word is encoded once and then looked up."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words remembered by a Python worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 200_000
# Text bytes handled at a time; a longer text is handled alone.
SLICE_BYTES = 8 << 20

# Words that need no Unicode normalisation: printable ASCII without capitals, and small Latin letters.
PLAIN_WORD = re.compile("[!-@\\[-~ß-öø-ÿ]+")
# Pieces of a plain word that a word-level BPE vocabulary encodes one by one.
PLAIN_PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
# Byte-level vocabularies write each UTF-8 byte as a character; these bytes have no printable one of their own.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
PROBE = "it's 42 straßen, été?! they'll... (co-op) x_y ''d 7th naïve~"


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordMemory(dict):
    """Maps a lower-case word (bytes) to its token ids, as little-endian 32-bit integers.

    Plain words skip the tokenizer's normaliser and splitter and go to its BPE
    model piece by piece, if a probe text shows that this gives the same ids.
    """

    def __init__(self, tokenizer_json: str, limit: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer

        super().__init__()
        self.limit = limit
        self.pieces: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.direct = all(self.by_piece(w) == self.whole(w) for w in PROBE.split())

    def whole(self, word: str) -> bytes:
        return pack_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def by_piece(self, word: str) -> bytes:
        ids = b""
        for piece in PLAIN_PIECE.findall(word):
            known = self.pieces.get(piece)
            if known is None:
                letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
                known = self.pieces[piece] = pack_ids([t.id for t in self.model.tokenize(letters)])
            ids += known
        return ids

    def forget(self) -> None:
        self.clear()
        self.pieces.clear()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.forget()
        text = word.decode()
        plain = self.direct and PLAIN_WORD.fullmatch(text)
        ids = self[word] = self.by_piece(text) if plain else self.whole(text)
        return ids


@lru_cache(maxsize=2)
def word_memory(tokenizer_json: str) -> WordMemory:
    """The memory for a tokenizer file's content; it lives as long as the Python worker."""
    return WordMemory(tokenizer_json)


def encode_texts(texts: pa.Array, memory: WordMemory, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, each text followed by ``end_id``, and the n + 1 offsets of the texts."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().cast(pa.binary()).dictionary_encode()
    known = [memory[w] for w in coded.dictionary.to_pylist()]
    size = np.array([len(k) // 4 for k in known], np.int64)
    start = np.cumsum(size) - size
    code = coded.indices.to_numpy()
    sizes = size[code]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(start[code] - ends[:-1], sizes)
    at += np.arange(len(at))
    ids = np.frombuffer(b"".join(known), "<u4")[at]
    word_offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
    offsets = ends[word_offsets]
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the text of each slice stays near ``SLICE_BYTES``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def with_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(key, ids) for each row: the ids of the whole text, then ``end_id``.

    ``ids`` is binary, four little-endian bytes an id. The tokenizer must drop
    white space and ignore case (its file says so), since words are encoded one
    by one. A null text is empty, so it has the end id only.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        content = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_memory(content)
        for batch in batches:
            for part in slices(batch, 1):
                ids, offsets = encode_texts(part.column(1), memory, end_id)
                packed = pa.Array.from_buffers(pa.binary(), len(part), [
                    None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
                yield pa.RecordBatch.from_arrays([part.column(0), packed], names=["key", "ids"])
        memory.forget()  # workers outlive their tasks, and later jobs need the memory

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, ids binary")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
