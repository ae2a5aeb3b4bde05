"""Passages that occur more than once, found by sorting suffixes.

A string of ``WINDOW`` bytes repeats if it also starts anywhere else. Each such
window has an anchor, the gram in it with the least hash, so equal windows have
equal anchors at the same place. A gram is about a sixth of a window long, as
shorter ones are common phrases and bring together texts with little else in
common. Only the text around anchors that occur more than once is compared: the
suffixes that begin there are put in order by multikey quicksort to a shallow
depth and by blind tries where they agree for longer. In that order, suffixes
with a long common prefix are neighbours, and how far they also agree to the
left tells which windows repeat.

A gram that very many texts share is divided: its windows are split by where
the anchor lies in them, which gives them a longer text in common to group by.

Passages of many words are found in the same way, in texts that are written as
one hash of eight bytes for each word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.inputs import discard, stored, table
from revlens.llm.tokens import slices

WINDOW = 400
SHALLOW = 32  # bytes ordered by quicksort before tries take over
GROUP = 256  # contexts that one group may hold
CHUNK = 1 << 16  # windows scanned at a time
PLACE = np.uint64((1 << 20) - 1)
WORD = 8  # bytes that stand for a word
# Letters of scripts that put no spaces between words: Thai to Lao, Burmese, Khmer, kana and Han.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORDS = re.compile(f"[{UNSPACED}]|[^ \t\n\v\f\r{UNSPACED}]+")
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                              0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def anchors(raw: bytes, window: int = WINDOW) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (at, first, last, gram): each anchor, the first and last window it belongs to, and its gram's hash."""
    data = np.frombuffer(raw, np.uint8)
    doublings = min(len(MIX), max(0, (window // 6).bit_length() - 1))
    for begin in range(0, len(data) - window + 1, CHUNK):
        gram = data[begin:begin + CHUNK + window - 1].astype(np.uint64) + np.uint64(1)
        for i, factor in enumerate(MIX[:doublings]):
            gram = (gram[:-(1 << i)] ^ (gram[:-(1 << i)] >> np.uint64(31))) * factor + gram[1 << i:]
        gram = (gram ^ (gram >> np.uint64(29))) * MIX[1]
        least = (gram & ~PLACE) | np.arange(len(gram), dtype=np.uint64)
        width, span = window - (1 << doublings) + 1, 1
        windows = len(gram) - width + 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        at = (np.minimum(least[:windows], least[width - span:width - span + windows]) & PLACE).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
        last = np.concatenate([first[1:], [windows]]) - 1
        yield at[first] + begin, first + begin, last + begin, gram[at[first]].astype(np.int64)


def digest(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")).bit_length() + 7) // 8


def blind_trie(order: list[int], texts: list[bytes]) -> list[int]:
    """Order texts with a trie that stores branching depths and bytes only.

    A text first follows the branches blindly to some leaf; comparing it with
    that one text shows where it has to branch off.
    """
    def byte(i: int, depth: int) -> int:
        return texts[i][depth] if depth < len(texts[i]) else -1

    same: dict[bytes, list[int]] = {}
    for i in order:
        same.setdefault(texts[i], []).append(i)
    first, *others = (equal[0] for equal in same.values())
    root: list | int = first  # a leaf, or [depth, {byte: child}]
    for i in others:
        node = root
        while isinstance(node, list):
            node = node[1].get(byte(i, node[0]), next(iter(node[1].values())))
        depth = common(texts[i], texts[node])
        at, above = root, None
        while isinstance(at, list) and at[0] < depth:
            above, at = at, at[1][byte(i, at[0])]
        if isinstance(at, list) and at[0] == depth:
            at[1][byte(i, depth)] = i
            continue
        branch = [depth, {byte(node, depth): at, byte(i, depth): i}]
        if above is None:
            root = branch
        else:
            above[1][byte(i, above[0])] = branch
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            out += same[texts[node]]
    return out


def sort_suffixes(texts: list[bytes]) -> list[int]:
    """Deep-shallow sorting: quicksort on eight bytes at a time up to ``SHALLOW``, then blind tries."""
    out: list[int] = []
    stack = [(list(range(len(texts))), 0)]
    while stack:
        order, depth = stack.pop()
        if len(order) < 2:
            out += order
        elif depth >= SHALLOW:
            out += blind_trie(order, texts)
        else:
            key = {i: texts[i][depth:depth + 8] for i in order}
            pivot = key[order[len(order) // 2]]
            stack += [([i for i in order if key[i] > pivot], depth), ([i for i in order if key[i] == pivot], depth + 8),
                      ([i for i in order if key[i] < pivot], depth)]
    return out


def repeated_spans(contexts: list[bytes], anchor: list[int], window: int) -> Iterator[tuple[int, int, int]]:
    """(context, from, to) for stretches made of windows around the anchor that another context has too."""
    right = [c[a:] for c, a in zip(contexts, anchor)]
    left = [c[:a][::-1] for c, a in zip(contexts, anchor)]
    order = sort_suffixes(right)
    shared = [0, *(common(right[a], right[b]) for a, b in zip(order, order[1:]))]
    rank = {i: r for r, i in enumerate(sorted(range(len(left)), key=left.__getitem__))}
    stack = [(0, len(order))]
    while stack:
        begin, end = stack.pop()
        ahead = min(shared[begin + 1:end])  # all of these suffixes agree so far
        near = sorted(order[begin:end], key=rank.__getitem__)
        behind = [0, *(common(left[a], left[b]) for a, b in zip(near, near[1:])), 0]
        for i, x in enumerate(near):
            back = max(behind[i], behind[i + 1])
            if back + ahead >= window:
                yield x, anchor[x] - back, anchor[x] + ahead
        cuts = [begin, *(i for i in range(begin + 1, end) if shared[i] == ahead), end]
        stack += [(a, b) for a, b in zip(cuts, cuts[1:]) if b - a > 1]


SPAN = "key {kind}, start long, stop long"
ITEM = "key {kind}, first long, last long, at long"


def find_anchors(rows: DataFrame, kind: str, window: int, codes: Callable[[pa.Array], list[bytes]] | None = None) -> DataFrame:
    """(group, mark, item) for every anchor: its gram, a digest of the text that its windows cover, and its place.

    ``codes`` makes the bytes that are searched from the column ``raw``, which holds them itself by default.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                raws = (r.as_py() for r in part.column(1)) if codes is None else codes(part.column(1))
                for i, raw in enumerate(raws):
                    for at, first, last, gram in anchors(raw, window):
                        marks = [digest(raw[a:b]) for a, b in zip(first.tolist(), (last + window).tolist())]
                        key = part.column(0).take(pa.array(np.full(len(at), i)))
                        yield pa.RecordBatch.from_arrays([pa.array(x) if not isinstance(x, pa.Array) else x for x in (
                            gram, marks, key, first, last, at)], names=["group", "mark", "key", "first", "last", "at"])

    return rows.select("key", "raw").mapInArrow(run, f"group long, mark long, {ITEM.format(kind=kind)}")


def settle(items: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Split items into spans known to repeat and those still to be compared.

    Items with equal group and mark have equal texts, so all their windows
    repeat. One of each is kept to be compared with the others of its group;
    ``kinds`` says how many different texts the group has.
    """
    rest = [c for c in items.columns if c not in ("group", "mark")]
    kept = items.groupBy("group", "mark").agg(F.count("*").alias("copies"), F.first(F.struct(*rest)).alias("item"))
    kinds = items.groupBy("group").agg(F.count("*").alias("n"), F.min("mark").alias("low"), F.max("mark").alias("high"))
    again = kept.where("copies > 1").select("group", "mark")
    spans = items.join(again, ["group", "mark"], "left_semi").select(
        "key", F.col("first").alias("start"), (F.col("last") + window).alias("stop"))
    mixed = kinds.where("low < high").select("group")
    different = kept.join(mixed, "group", "left_semi").select("group", "item.*")
    return spans, different


def halve(items: DataFrame, kind: str, window: int) -> DataFrame:
    """Split each item's windows in two by how far the anchor lies in them, and group by what each half shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, r in enumerate(batch.drop_columns(["key"]).to_pylist()):
                size = r["size"] // 2
                for low in (r["low"], r["low"] + size):
                    first, last = max(r["first"], r["at"] - low - size + 1), min(r["last"], r["at"] - low)
                    if first <= last:
                        text = r["context"][first - r["first"]:last + window - r["first"]]
                        core = text[r["at"] - low - first:r["at"] + window - low - size + 1 - first]
                        out.append((digest(core + low.to_bytes(4, "little")), digest(text), i, first, last, r["at"], low, size, text))
            columns = list(zip(*out)) if out else [[]] * 9
            arrays = [pa.array(c, pa.int64()) for c in columns[:8]] + [pa.array(columns[8], pa.binary())]
            arrays[2] = batch.column("key").take(arrays[2])
            yield pa.RecordBatch.from_arrays(arrays, names=["group", "mark", "key", "first", "last", "at", "low", "size", "context"])

    return items.select("key", "first", "last", "at", "low", "size", "context").mapInArrow(
        run, f"group long, mark long, {ITEM.format(kind=kind)}, low long, size long, context binary")


def compare_groups(items: DataFrame, kind: str, window: int) -> DataFrame:
    """Spans of each item that repeat in another item of its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.column("items"):
                rows = cell.values
                first = rows.field("first").to_numpy()
                anchor = (rows.field("at").to_numpy() - first).tolist()
                found = list(repeated_spans(rows.field("context").to_pylist(), anchor, window))
                if found:
                    which, start, stop = (np.array(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays([rows.field("key").take(pa.array(which)), pa.array(first[which] + start),
                                                      pa.array(first[which] + stop)], names=["key", "start", "stop"])

    groups = items.groupBy("group").agg(F.collect_list(F.struct("key", "first", "at", "context")).alias("items"))
    return groups.select("items").mapInArrow(run, SPAN.format(kind=kind))


def repeated(rows: DataFrame, window: int = WINDOW, texts: DataFrame | None = None) -> DataFrame:
    """(key, start, stop) of stretches of ``raw`` that consist of repeated windows; they may overlap.

    If ``raw`` holds word codes, ``texts`` (key, raw) may give the texts that they
    come from: their first reading then takes one Python step a task, not two.
    """
    kind = rows.schema["key"].dataType.simpleString()
    anchored = find_anchors(rows, kind, window) if texts is None else find_anchors(texts, kind, window, word_codes)
    items = stored(anchored, "anchors")
    spans, different = settle(items, window)
    found = [stored(spans, "repeated-spans")]
    live = different.join(rows, "key").select(
        "group", "key", "first", "last", "at", F.lit(0).cast("long").alias("low"),
        F.lit(1 << (window - 1).bit_length()).cast("long").alias("size"),
        F.expr(f"substring(raw, cast(first + 1 as int), cast(last - first + {window} as int))").alias("context"))
    while True:
        live = stored(live, "contexts")
        discard(items)
        sizes = live.groupBy("group").agg(F.count("*").alias("n"))
        crowded = sizes.where(F.col("n") > GROUP).select("group")
        found.append(stored(compare_groups(live.join(crowded, "group", "left_anti"), kind, window), "repeated-spans"))
        large = live.join(crowded, "group", "left_semi")
        if large.isEmpty():
            discard(live)
            break
        items = stored(halve(large, kind, window), "halves")
        discard(live)
        spans, live = settle(items, window)
        found.append(stored(spans, "repeated-spans"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def without_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text",
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Cut every byte that lies in a repeated string of ``window`` bytes.

    Returns the columns ``keep`` of each input row with n_bytes, n_removed,
    n_spans (maximal stretches cut) and kept (binary, what is left). Strings are judged
    on the input, within and across documents, and all their occurrences go. A
    null text is empty. Repeated rows repeat each other's text. Null keys are
    like others, an empty table gives an empty result, columns named like the
    new ones are left out, and columns not in ``keep`` are not read.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    carried = [c for c in keep if c not in ("n_bytes", "n_removed", "n_spans", "kept")]
    rows = docs.select(F.struct(F.col(key).alias("id"), F.xxhash64(raw).alias("seal")).alias("key"), raw.alias("raw"),
                       F.struct(*carried).alias("rest"))
    spans = repeated(rows.select("key", "raw"), window).groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                cut = [cut_spans(r.as_py(), s.as_py() or []) for r, s in zip(part.column(1), part.column(2))]
                columns = list(zip(*cut)) if cut else [[]] * 4
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                                 names=["rest", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["rest"].dataType.simpleString()
    return (rows.join(spans, "key", "left").select("rest", "raw", "spans")
            .mapInArrow(run, f"rest {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
            .select("rest.*", "n_bytes", "n_removed", "n_spans", "kept"))


def cut_spans(raw: bytes, spans: list[dict]) -> tuple[int, int, int, bytes]:
    """Length, bytes cut, stretches cut and what is left after cutting the spans."""
    kept, end, stretches = [], 0, 0
    begin = -1
    for s in sorted(spans, key=lambda s: s["start"]):
        if s["start"] > end or begin < 0:
            kept.append(raw[end:s["start"]])
            begin = s["start"]
            stretches += 1
        end = max(end, s["stop"])
    kept.append(raw[end:])
    left = b"".join(kept)
    return len(raw), len(raw) - len(left), stretches, left


def word_codes(texts: pa.Array) -> list[bytes]:
    """Each text as the hashes of its words, as ``WORDS`` finds them."""
    spaced = pc.replace_substring_regex(pc.fill_null(texts, ""), f"([{UNSPACED}])", r" \1 ")
    split = pc.ascii_split_whitespace(spaced)
    coded = split.flatten().cast(pa.binary()).dictionary_encode()
    known = coded.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), "<u8", len(known))
    code = coded.indices.to_numpy()
    real = np.array([len(w) > 0 for w in known], bool)[code]
    ends = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
    found = hashes[code[real]]
    return [found[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]


def cut_words(text: str, spans: list[dict]) -> str:
    """The text without the words that lie wholly in ``spans`` of its word codes, and without the space after them."""
    starts = [m.start() for m in WORDS.finditer(text)] + [len(text)]
    kept, end = [], 0
    for first, last in sorted((-(-s["start"] // WORD), s["stop"] // WORD) for s in spans):
        kept.append(text[end:max(end, starts[first])])
        end = max(end, starts[last])
    return "".join(kept) + text[end:]


def without_passages(docs: DataFrame, words: int = 51, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every passage of ``words`` words or more that occurs more than once, within or across documents.

    Returns the rows of ``docs`` with ``text`` cut and a column ``cut``, which
    says whether anything was and replaces one of that name. Words are what white space separates; a letter of a
    script without spaces counts as one. All occurrences of a passage go, and white space
    does not have to agree. Null texts stay null, and null keys are like others.
    Repeated rows count as one document: each is cut alike, and they are not
    passages of each other. An empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c != "cut"]
    rows = docs.select(F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("seal")).alias("key"),
                       F.col(text).alias("text"), F.struct(*columns).alias("rest"))
    kind = rows.schema["key"].dataType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(word_codes(part.column(1)), pa.binary())],
                                                 names=["key", "raw"])

    def cut(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts:
            for part in slices(batch, 1):
                left = [t if s is None else cut_words(t, s) for t, s in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(left, pa.string()), pc.is_valid(part.column(2))],
                                                 names=["rest", "left", "cut"])

    coded = rows.select("key", "text").mapInArrow(code, f"key {kind}, raw binary")
    spans = repeated(coded, WORD * words, rows.select("key", F.col("text").alias("raw"))).groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    whole = rows.schema["rest"].dataType.simpleString()
    return (rows.join(spans, "key", "left").select("rest", "text", "spans")
            .mapInArrow(cut, f"rest {whole}, left string, cut boolean")
            .select(*(F.col("left").alias(c) if c == text else F.col("rest")[c].alias(c) for c in columns), "cut"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without their repeated 400-byte strings."""
    return without_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
