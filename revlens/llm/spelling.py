"""Spelling variants: rare words that differ by one letter from a much more frequent word.

Near words are found by generating each word's edits and probing Bloom filters
of the vocabulary, one filter for each word length. Only edits that pass are
shuffled to an exact join with the vocabulary, which removes false positives.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.inputs import stored
from revlens.llm.tokens import slices

MIN_LETTERS = 6
MIN_OCCURRENCES = 5
# How many times as frequent the main form has to be.
DOMINANCE = 5

# Words are runs of A-Z, a-z and U+00C0 to U+00FF; in Latin-1 each letter is one byte. Only A-Z become small.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
ALPHABET = np.array(sorted(set(LETTERS) - {32}), np.uint64)

# All filters together take at most this many bytes. A vocabulary that outgrows them has more false positives.
FILTER_BYTES = 8 << 20
WORD_BITS = 16
# Words of this length and longer share a filter.
LONGEST = 40
# Distinct words that a task adds up before it sends them.
HELD_WORDS = 200_000
# Edits hashed at a time.
EDITS = 1 << 20
BASE = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[bytes]:
    """The words of a whole text in Latin-1, in text order."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word of at least ``MIN_LETTERS`` letters occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def sums() -> pa.RecordBatch:
            found = [(w.decode("latin-1"), n) for w, n in held.items() if len(w) >= MIN_LETTERS]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()),
                                               pa.array([n for _, n in found], pa.int64())], names=["word", "n"])

        for batch in batches:
            for part in slices(batch, 0):
                for whole in part.column(0):
                    held.update(words_of(whole.as_py()))
                    if len(held) > HELD_WORDS:
                        yield sums()
        yield sums()

    counted = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def powers(n: int) -> np.ndarray:
    """BASE to the power 0 to n - 1, modulo 2^64."""
    return np.concatenate([np.ones(1, np.uint64), np.full(n - 1, BASE, np.uint64)]).cumprod(dtype=np.uint64)


def places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash in a filter of 64-bit blocks, and the four bits that it sets there."""
    h = hashes ^ hashes >> np.uint64(32)
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    bits = np.zeros(h.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (h >> np.uint64(shift) & np.uint64(63))
    return (h >> np.uint64(24)) % np.uint64(blocks), bits


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of words of one length: their places in the list and their letters, one row a word."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        step = max(1, EDITS // (int(size) * len(ALPHABET)))
        for i in range(0, len(at), step):
            some = at[i:i + step]
            yield some, np.frombuffer(b"".join(words[j] for j in some), np.uint8).reshape(-1, size)


def filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter for each word length, built by all tasks; the driver gets ``FILTER_BYTES`` at most."""
    lengths = vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("l")).count().collect()
    scale = min(1, FILTER_BYTES * 8 / max(1, WORD_BITS * sum(r["count"] for r in lengths)))
    blocks = {r["l"]: int(r["count"] * WORD_BITS * scale) // 64 + 1 for r in lengths}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in by_length([w.encode("latin-1") for w in batch.column(0).to_pylist()]):
                size = min(letters.shape[1], LONGEST)
                hashes = (letters * powers(letters.shape[1])).sum(1, dtype=np.uint64)
                block, bits = places(hashes, blocks[size])
                yield pa.RecordBatch.from_pydict({"l": np.full(len(bits), size, np.int32), "block": block.astype(np.int64),
                                                  "bits": bits.view(np.int64)})

    built = {size: np.zeros(n, np.uint64) for size, n in blocks.items()}
    found = (vocabulary.select("word").mapInArrow(run, "l int, block long, bits long")
             .groupBy("l", "block").agg(F.bit_or("bits").alias("bits"))).toArrow()
    size, block, bits = (found[c].to_numpy() for c in ("l", "block", "bits"))
    for s in built:
        built[s][block[size == s]] = bits[size == s].view(np.uint64)
    return built


def likely_edits(letters: np.ndarray, known: dict[int, np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """(row, edit) for edits of words of one length that the filters may hold.

    Edits replace one letter by a later one of the alphabet or delete one, so
    each pair of near words comes up once, from one of its two words.
    """
    size = letters.shape[1]
    power = powers(size)
    terms = letters * power
    total = terms.sum(1, dtype=np.uint64)

    def passing(hashes: np.ndarray, length: int) -> np.ndarray:
        blocks = known.get(min(length, LONGEST))
        if blocks is None:
            return np.zeros(hashes.shape, bool)
        block, bits = places(hashes, len(blocks))
        return blocks[block] & bits == bits

    step = max(1, EDITS // (len(letters) * len(ALPHABET)))
    for first in range(0, size, step):
        here = letters[:, first:first + step, None]
        hashes = total[:, None, None] + (ALPHABET - here) * power[first:first + step, None]
        for row, at, letter in np.argwhere(passing(hashes, size) & (ALPHABET > here)):
            word = letters[row].tobytes()
            yield row, word[:first + at] + bytes([ALPHABET[letter]]) + word[first + at + 1:]
    if size > MIN_LETTERS:
        before = terms.cumsum(1, dtype=np.uint64) - terms
        moved = letters[:, 1:] * power[:-1]
        after = np.zeros(letters.shape, np.uint64)
        after[:, :-1] = moved[:, ::-1].cumsum(1, dtype=np.uint64)[:, ::-1]
        other = np.ones(letters.shape, bool)
        other[:, 1:] = letters[:, 1:] != letters[:, :-1]  # deleting either of two equal neighbours gives the same word
        for row, at in np.argwhere(passing(before + after, size - 1) & other):
            word = letters[row].tobytes()
            yield row, word[:at] + word[at + 1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words of (word, n) that are one letter apart, in both directions."""
    known = filters(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for at, letters in by_length([w.encode("latin-1") for w in words]):
                found = [(e.decode("latin-1"), words[at[row]], counts[at[row]]) for row, e in likely_edits(letters, known)]
                if found:
                    yield pa.RecordBatch.from_pydict(dict(zip(("word", "other", "other_n"), map(list, zip(*found)))))

    edits = vocabulary.select("word", "n").mapInArrow(run, "word string, other string, other_n long")
    ways = F.array(F.struct(F.col("word"), F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                   F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return edits.join(vocabulary.select("word", "n"), "word").select(F.inline(ways))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the end of the chain of forms.

    Each round doubles how far a word sees. Frequencies grow along a chain by
    ``DOMINANCE`` at every step, so a few rounds reach every end.
    """
    seen = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = seen.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(seen.join(further, "root", "left"), "roots")
        seen = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return seen


def variants(docs: DataFrame, text: str = "text", min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each frequent enough word of the texts.

    ``form`` is the word's most frequent near word (ties: the first in
    code-point order) if it occurs at least ``DOMINANCE`` times as often, else
    null; ``root`` follows forms to the last. Null and empty texts and tables
    hold no words; repeated rows count each time. Only the column ``text`` is read.
    """
    vocabulary = stored(count_words(docs, text).where(F.col("n") >= min_occurrences), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near"))).alias("best"))
    dominant = -F.col("best.minus") >= DOMINANCE * F.col("n")
    found = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(dominant, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominant, -F.col("best.minus")).alias("form_n")), "forms")
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
