"""Byte-level BPE through a sentencepiece model that is written straight from a rank file.

Every byte of a token is written as a printable character, so that any text is
a string of known characters. The token's score is its negative rank, which
makes sentencepiece merge in rank order, and normalisation is off. Nothing is
trained. Texts are split by a pattern first and each split is encoded alone;
decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.inputs import table
from revlens.llm.tokens import slices, tokenizer_file

# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PATTERN = regex.compile(SPLIT_PATTERN)
# Stretches of text that a Python worker remembers for each of two places, and the longest of them.
REMEMBERED_SPLITS = 150_000
REMEMBERED_LETTERS = 64
# White space beside a space or at the end of a text: splits then depend on more than one word.
CLOSE_SPACES = regex.compile(r"\s | \s|\s\Z")

# Letters and numbers that Unicode gained after version 16. The vocabulary's texts were split without knowing them.
LATER_LETTERS = (
    "\u0558 \u058b-\u058c \u088f \u0c5c \u0cdc \u208f \u209d-\u209f \ua7ce-\ua7cf \ua7d2 \ua7d4 \ua7dd \ua7e2 "
    "\ua7f1 \uab6c-\uab6d \U000107bb-\U000107bf \U00010940-\U00010959 \U00010ec5-\U00010ec7 "
    "\U00010ed9-\U00010eee \U00011b0a \U00011db0-\U00011ddb \U00011de0-\U00011de9 \U00011df1 \U0001246f "
    "\U00012475-\U0001247f \U00012550-\U00012686 \U00016ea0-\U00016eb8 \U00016ebb-\U00016ed3 "
    "\U00016ff2-\U00016ff3 \U00016ff4-\U00016ff6 \U000187f8-\U000187ff \U00018cd6-\U00018cda "
    "\U00018d09-\U00018d20 \U00018d80-\U00018df2 \U00018e00-\U00019191 \U000191a0-\U000191d2 "
    "\U0001b123-\U0001b128 \U0001b168 \U0001d6a6 \U0001df1f-\U0001df24 \U0001df2b-\U0001df81 "
    "\U0001df90-\U0001df96 \U0001dfcd-\U0001dfff \U0001e6c0-\U0001e6de \U0001e6e0-\U0001e6e2 "
    "\U0001e6e4-\U0001e6e5 \U0001e6e7-\U0001e6ed \U0001e6f0-\U0001e6f4 \U0001e6fe-\U0001e6ff "
    "\U0002b73a-\U0002b73f \U0002b81e \U0002cea2-\U0002cead \U000323b0-\U00033479 \U0003d000-\U0003fc3f").replace(" ", "")
LATER = regex.compile(f"[{LATER_LETTERS}]")
LATER_PATTERN = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{{L}}--[{LATER_LETTERS}]]+| ?[\p{{N}}--[{LATER_LETTERS}]]+"
                              rf"| ?(?:[^\s\p{{L}}\p{{N}}]|[{LATER_LETTERS}])+|\s+(?!\S)|\s+", regex.V1)

# Bytes 33-126 and 161-255 but 173 stand for themselves; the others for characters from 256 on.
LETTERS = {b: b for b in range(256)} | {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


def spell(token: bytes) -> str:
    """A token as printable characters, one for each byte."""
    return token.decode("latin-1").translate(LETTERS)


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file, by rank."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [tokens[i] for i in range(len(tokens))]


def serialise(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of ``tokens``."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.normalizer_spec.name = "identity"
    for option in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
        setattr(model.normalizer_spec, option, False)
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=spell(token), score=-rank)
    model.pieces.add(piece="<unknown>\n", score=0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.unk_id = len(tokens)
    return model.SerializeToString()


def split(text: str) -> list[str]:
    """The stretches of a text that are encoded one by one."""
    return (LATER_PATTERN if LATER.search(text) else PATTERN).findall(text)


class Splits(dict):
    """Maps a stretch of text to its ids as little-endian 32-bit integers, encoding it when first seen."""

    def __init__(self, model: bytes, prefix: str = ""):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.prefix = prefix
        self.processor = SentencePieceProcessor(model_proto=model)

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= REMEMBERED_SPLITS:
            self.clear()
        splits = [spell(s.encode()) for s in split(self.prefix + stretch)]
        ids = []
        for s in splits:
            whole = self.processor.piece_to_id(s)  # a split that is itself a token is not merged anew
            ids += [whole] if whole != self.processor.unk_id() else self.processor.encode(s)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(stretch) <= REMEMBERED_LETTERS:
            self[stretch] = packed
        return packed


@lru_cache(maxsize=2)
def memories(model: bytes) -> tuple[Splits, Splits]:
    """Splits at the start of a text, and those after a space."""
    return Splits(model), Splits(model, " ")


def encode_text(text: str, model: bytes) -> bytes:
    """Ids of a whole text, packed as four little-endian bytes each.

    A space begins a split of its own unless other white space is beside it,
    so most texts can be taken apart at spaces and looked up word by word.
    """
    first, later = memories(model)
    if CLOSE_SPACES.search(text):
        return b"".join(map(first.__getitem__, split(text)))
    head, *rest = text.split(" ")
    return first[head] + b"".join(map(later.__getitem__, rest))


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) for each row: the ids of its whole text, four little-endian bytes each.

    A null or empty text has no ids. Null and repeated keys are kept, an empty
    table gives an empty result, and other columns are not read.
    """
    model = serialise(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                ids = [encode_text(t or "", model) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``bytes``, the text that ``ids`` stand for, by looking up every id."""
    tokens = read_ranks(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = np.array(tokens, object)
        for batch in batches:
            texts = [b"".join(lookup[np.frombuffer(i.as_buffer(), "<u4")].tolist()) for i in batch.column("ids")]
            yield batch.append_column("bytes", pa.array(texts, pa.binary()))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, bytes binary")


def round_trip(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode each whole text in one step, and return digests of both sides.

    (key, n_tokens, ids_sha256, decoded_sha256): the number of ids, the digest of
    the ids in decimal joined by commas, and that of the decoded bytes. Rows are
    treated as by ``encode``; neither ids nor texts leave the task.
    """
    tokens = read_ranks(ranks_path)
    model = serialise(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                found = []
                for whole in part.column(1):
                    ids = np.frombuffer(encode_text(whole.as_py() or "", model), "<u4").tolist()
                    found.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                  sha256(b"".join(map(tokens.__getitem__, ids))).hexdigest()))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*found))],
                                                 names=["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, n_tokens long, ids_sha256 string, "
                                "decoded_sha256 string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded and decoded again, as digests."""
    return (round_trip(table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
            .withColumnRenamed("key", "doc_id"))
