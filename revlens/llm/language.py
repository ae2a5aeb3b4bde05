"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. A letter trigram binds its
letters: their vectors, shifted by their position, are multiplied. A text is
the sum of its trigrams' vectors, a language the sum of its texts', and a text
gets the language whose vector has the greatest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.inputs import table
from revlens.llm.tokens import slices

DIMENSIONS = 1024
UNKNOWN = "und"
# Texts bundled at a time, and distinct trigrams whose vectors are held at a time.
GROUP_TEXTS = 64
HELD_TRIGRAMS = 4096


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=20_000)
def letter_vector(letter: int) -> np.ndarray:
    """The vector of a letter; 0 stands for all that lies between words."""
    return np.random.default_rng([7, letter]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def trigrams(text: str | None) -> np.ndarray:
    """Codes of a text's letter trigrams, with one gap around each word; none without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = np.where(letter_table()[points], points, 0)
    letters = np.concatenate([[0], letters, [0]])
    letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])].astype(np.int64)
    return letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:]


def bundle(codes: list[np.ndarray], group: list[int], groups: int) -> np.ndarray:
    """Sum of the trigram vectors of each group; exact, so the order of texts never matters."""
    if not sum(map(len, codes)):
        return np.zeros((groups, DIMENSIONS))
    seen, place = np.unique(np.concatenate(codes), return_inverse=True)
    owner = np.repeat(group, [len(c) for c in codes])
    counts = np.bincount(owner * len(seen) + place, minlength=groups * len(seen)).reshape(groups, -1)
    letters, spelled = np.unique(np.stack([seen >> 42, seen >> 21 & 0x1FFFFF, seen & 0x1FFFFF]), return_inverse=True)
    vectors = np.stack([letter_vector(int(x)) for x in letters])
    first, second, third = spelled.reshape(3, -1)
    twice, once = np.roll(vectors, 2, 1), np.roll(vectors, 1, 1)
    kind = np.float32 if counts.sum(1).max() < 1 << 24 else np.float64  # whole numbers stay exact
    total = np.zeros((groups, DIMENSIONS))
    for i in range(0, len(seen), HELD_TRIGRAMS):
        some = slice(i, i + HELD_TRIGRAMS)
        bound = twice[first[some]] * once[second[some]] * vectors[third[some]]
        total += counts[:, some].astype(kind) @ bound.astype(kind)
    return total


def learn(labelled: DataFrame, text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """Profile of each language in ``labelled``: the summed vectors of all its texts.

    Tasks send one partial sum for each language; the driver gets one vector a
    language. Rows without a language are passed over.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, 0):
                names = sorted(set(part.column(1).to_pylist()))
                for i in range(0, len(part), GROUP_TEXTS):
                    some = part.slice(i, GROUP_TEXTS)
                    group = [names.index(x) for x in some.column(1).to_pylist()]
                    sums = bundle([trigrams(t) for t in some.column(0).to_pylist()], group, len(names))
                    for name, v in zip(names, sums):
                        totals[name] = totals.get(name, 0) + v
        for name, v in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * DIMENSIONS, "at": np.arange(DIMENSIONS, dtype=np.int32),
                                              "value": v.astype(np.int64)})

    rows = labelled.select(F.col(text).alias("text"), F.col(language).cast("string").alias("lang")).where("lang is not null")
    sums = rows.mapInArrow(partial, "lang string, at int, value long").groupBy("lang", "at").agg(F.sum("value").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for r in sums.collect():
        profiles.setdefault(r["lang"], np.zeros(DIMENSIONS))[r["at"]] = r["value"]
    return dict(sorted(profiles.items()))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each row with lang_pred and score, from its whole text.

    ``score`` is the cosine with the language's profile, 0 if negative. A text
    without letters, a null text, or any text if there are no profiles, is
    ``und`` with score 0. Equal cosines go to the first language by name. Nulls
    and repeated rows are kept, columns named like the two new ones are left
    out, and columns not in ``keep`` are not read. Only the texts go to Python.
    """
    names = list(profiles)
    units = np.stack([v / max(np.linalg.norm(v), 1e-12) for v in profiles.values()]) if names else None

    def predict(texts: pa.Array) -> pa.Array:
        found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for i in range(0, len(texts) if names else 0, GROUP_TEXTS):
            codes = [trigrams(t) for t in texts.slice(i, GROUP_TEXTS).to_pylist()]
            vectors = bundle(codes, list(range(len(codes))), len(codes))
            cosines = vectors @ units.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)[:, None]
            for at in np.flatnonzero([len(c) > 0 for c in codes]):
                best = cosines[at].argmax()
                found[i + at], scores[i + at] = names[best], cosines[at, best].clip(0, 1)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    carried = [c for c in keep if c not in ("lang_pred", "score")]
    found = F.arrow_udf(predict, "lang_pred string, score double")(F.col(text))
    return docs.select(*carried, found.alias("_found")).select(*carried, "_found.lang_pred", "_found.score")


def held_out(key: Column) -> Column:
    """The third of all documents that profiles are never learned from."""
    return F.crc32(key.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents, learned from two thirds of them."""
    docs = table(spark, root, "documents")
    found = identify(docs, learn(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
