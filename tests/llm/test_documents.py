"""Document operators against brute force on invented documents with odd rows."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import byte_bpe, exact_dedup, language, near_dedup, packing, range_coder, repeats, sharding, token_files
from revlens.llm.tokens import tokenizer_file
from revlens.session import fresh_dir


def by_id(df, key="doc_id"):
    rows = {r[key]: r for r in df.collect()}
    return rows


def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    found.encode_special_tokens = True
    return found


def test_shards_have_equal_bytes_and_gapless_places(spark, documents, made_documents):
    rows = by_id(sharding.shard_records(documents, 4, fresh_dir(spark, "map")), "key")
    assert len(rows) == len(made_documents)
    places, shards_of_text = defaultdict(list), defaultdict(set)
    for i, text in enumerate(made_documents):
        raw = (text or "").encode()
        assert (rows[i]["size"], rows[i]["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
        places[rows[i]["shard"]].append(rows[i]["place"])
        shards_of_text[text or ""].add(rows[i]["shard"])
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert all(len(s) == 1 for s in shards_of_text.values())


def test_rebalancing_moves_few_slots():
    sizes = [{"slot": i, "part": 0, "parts": 1, "rows": 1, "bytes": 50 + i % 7} for i in range(4000)]
    first = sharding.assign_slots(sizes, 8)
    grown = sharding.rebalance(first, 9)
    load = Counter()
    for r in grown:
        load[r["shard"]] += r["bytes"]
    assert max(load.values()) - min(load.values()) <= 0.02 * sum(load.values()) / 9
    was = {r["slot"]: r["shard"] for r in first}
    assert sum(was[r["slot"]] != r["shard"] for r in grown) < 4000 / 9 * 1.1


def test_a_stored_map_serves_a_grown_table(spark, documents, made_documents):
    folder = fresh_dir(spark, "map")
    few = documents.where("doc_id < 40")
    first = by_id(sharding.shard_records(few, 3, folder), "key")
    records = sharding.shard_columns(documents, "doc_id", "text", sharding.SLOTS)
    kept = by_id(sharding.place(records, sharding.read_map(spark, folder, 0)), "key")
    assert len(kept) == len(made_documents) and all(kept[k]["shard"] == r["shard"] for k, r in first.items())
    rows = by_id(sharding.reshard_records(documents, 4, folder, 0), "key")
    places, load = defaultdict(list), Counter()
    for r in rows.values():
        places[r["shard"]].append(r["place"])
        load[r["shard"]] += r["size"]
    assert len(rows) == len(made_documents) and set(places) == {0, 1, 2, 3}
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    largest = max(r["size"] for r in rows.values())
    assert max(load.values()) <= max(largest, 1.2 * sum(load.values()) / 4)
    again = by_id(sharding.place(records, sharding.read_map(spark, folder, 1)), "key")
    assert {k: r["shard"] for k, r in again.items()} == {k: r["shard"] for k, r in rows.items()}


def test_a_text_copied_everywhere_is_spread(spark):
    same = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one text").alias("text"))
    counts = [r["count"] for r in sharding.shard_records(same, 4, fresh_dir(spark, "map")).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) < 1500


@pytest.mark.parametrize("weak_hash", [False, True])
def test_exact_duplicates(documents, made_documents, weak_hash, monkeypatch):
    if weak_hash:  # nearly all blocks then clash, and contents must tell them apart
        found = exact_dedup.name_documents
        monkeypatch.setattr(exact_dedup, "name_documents",
                            lambda docs, size: found(docs, size, lambda b: F.pmod(F.xxhash64(b), F.lit(3))))
    groups = defaultdict(list)
    for i, text in enumerate(made_documents):
        groups[text or ""].append(i)
    rows = by_id(exact_dedup.exact_duplicates(documents, block_bytes=64))
    assert len(rows) == len(made_documents)
    for i, text in enumerate(made_documents):
        same = groups[text or ""]
        assert tuple(rows[i]) == (i, max(same), len(same), i == max(same), hashlib.sha256((text or "").encode()).hexdigest())


def test_a_repeated_row_is_returned_once(documents):
    twice = documents.where("doc_id in (0, 5)").unionByName(documents.where("doc_id = 5"))
    rows = by_id(exact_dedup.exact_duplicates(twice))
    assert rows[5]["group_size"] == 2 and len(rows) == 2


@pytest.mark.parametrize("window,group", [(400, 256), (64, 4)])
def test_repeated_passages(documents, made_documents, window, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", group)
    raws = [(t or "").encode() for t in made_documents]
    seen = Counter(r[i:i + window] for r in raws for i in range(len(r) - window + 1))
    rows = by_id(repeats.without_repeats(documents, window, keep=("doc_id", "start")))
    for i, raw in enumerate(raws):
        cut = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - window + 1):
            if seen[raw[at:at + window]] > 1:
                cut[at:at + window] = True
        spans = int((np.diff(np.concatenate([[0], cut])) == 1).sum())
        left = bytes(np.frombuffer(raw, np.uint8)[~cut[:-1]])
        assert tuple(rows[i]) == (i, "s", len(raw), int(cut.sum()), spans, left)


@pytest.mark.parametrize("group", [256, 4])
def test_repeated_passages_of_words(documents, made_documents, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", group)
    split = [(t or "").split() for t in made_documents]
    seen = Counter(tuple(w[i:i + 51]) for w in split for i in range(len(w) - 50))
    rows = by_id(repeats.without_passages(documents))
    for i, words in enumerate(split):
        gone = {at + j for at in range(len(words) - 50) if seen[tuple(words[at:at + 51])] > 1 for j in range(51)}
        assert (rows[i]["text"] or "").split() == [w for j, w in enumerate(words) if j not in gone]
        assert rows[i]["cut"] == bool(gone) and (gone or rows[i]["text"] == made_documents[i])


def test_words_of_scripts_without_spaces():
    text = "ab  漢字 cd漢\nカe "
    codes = repeats.word_codes(pa.array([None, text]))
    assert [len(c) // 8 for c in codes] == [0, len(repeats.WORDS.findall(text))] == [0, 7]
    assert repeats.cut_words(text, [{"start": 8, "stop": 25}]) == "ab  cd漢\nカe "


def test_suffixes_are_sorted():
    rng = np.random.default_rng(2)
    texts = [bytes(rng.integers(97, 99, rng.integers(0, 80)).astype(np.uint8)) for _ in range(300)]
    texts += [b"a" * 70 + t for t in texts] + texts[:20]
    assert [texts[i] for i in repeats.sort_suffixes(texts)] == sorted(texts)


def test_near_duplicates(documents, made_documents):
    sets = []
    for text in made_documents:
        words = (text or "").encode().lower().split()
        n = min(3, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    least = list(range(len(sets)))
    for _ in range(3):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    rows = by_id(near_dedup.near_duplicates(documents, 3, 0.85))
    assert [tuple(rows[i]) for i in range(len(sets))] == [
        (i, len(sets[i]), least[i], least[i] == i) for i in range(len(sets))]


def test_near_duplicates_without_usable_ids(spark, no_documents):
    """Invented texts: near copies whose ids are null or shared by other texts."""
    words = [[f"{c}{i}" for i in range(60)] for c in "abcd"]
    texts = [(None, words[0]), (None, [*words[0], "more"]), (None, words[1]), (7, words[2]), (7, [*words[2], "more"]),
             (7, words[3]), (7, [*words[1], "more"])]
    docs = spark.createDataFrame([(i, " ".join(t), None, None, None, "k", "r", "s") for i, t in texts], no_documents.schema)
    found = near_dedup.near_duplicates(docs.withColumn("name", F.col("text")), key="name").collect()
    assert len({r["component_id"] for r in found}) == 4
    ids = near_dedup.near_duplicates(docs).where("doc_id is null").collect()
    assert sorted(str(r["component_id"]) for r in ids) == ["7", "None", "None"]
    left = [r["text"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(left) == 4 and {t.split()[0] for t in left} == {"a0", "b0", "c0", "d0"}


def test_near_duplicates_in_a_crowd(spark, monkeypatch):
    """Invented documents of one template: few of the pairs are alike enough, and regions are too small to hold them."""
    monkeypatch.setattr(near_dedup, "REGION", 3)
    template = [f"t{i}" for i in range(180)]
    texts = [[*template, *(f"own{i}x{j}" for j in range(22))] for i in range(150)]
    texts += [[*t[:-16], *(f"new{i}x{j}" for j in range(16))] for i, t in enumerate(texts[:40])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    rows = by_id(near_dedup.near_duplicates(docs, 1, 0.85))
    assert [rows[i]["component_id"] for i in range(190)] == [*range(150), *range(40)]


def test_crowded_texts_give_few_shingles(spark, monkeypatch):
    """Invented texts: a large group of near copies and one other text that is alike enough to one of them."""
    words = [f"w{i}" for i in range(100)]
    texts = [[*words, f"own{i}"] for i in range(40)]
    other = [*texts[7][4:], "new"]
    rows = [(i, 0, " ".join(t)) for i, t in enumerate(texts)] + [(40, 40, " ".join(other)), (41, 41, "quite another text")]
    tables = {}
    monkeypatch.setattr(near_dedup, "stored", lambda df, name: tables.setdefault(name, df.localCheckpoint()))
    pairs = near_dedup.crowd_pairs(spark.createDataFrame(rows, "node long, component long, text string").repartition(3), 1, 0.9)
    assert (7, 40) in {tuple(r) for r in pairs.collect()}
    assert tables["crowd-shingles"].count() < 12 * len(rows)  # of about 100 in each text


def test_byte_bpe_equals_tiktoken(documents, made_documents):
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(path))}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = by_id(byte_bpe.decode(byte_bpe.encode(documents, path), path), "key")
    for i, text in enumerate(made_documents):
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == known.encode_ordinary(text or "")
        assert rows[i]["bytes"] == (text or "").encode()


def test_digests_of_the_round_trip_with_new_letters(spark, documents, made_documents):
    """Random strings around letters that Unicode gained lately, which the vocabulary's splitter does not know."""
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(path))}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(8)
    odd = "a B9 \n'sé!\u0558\ua7ce\U00010940\U00011de3\U00016ff5\u4e00"
    texts = ["".join(rng.choice(odd) for _ in range(rng.randrange(1, 30))) for _ in range(400)] + made_documents
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(byte_bpe.round_trip(docs, path), "key")
    for i, text in enumerate(texts):
        ids = known.encode_ordinary(text or "")
        digests = [hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), (text or "").encode())]
        assert tuple(found[i]) == (i, len(ids), *digests)


def test_token_file_round_trip(spark, documents, made_documents):
    path, known, start = fresh_dir(spark, "tokens"), tokenizer(), 0
    token_files.write_token_file(documents, path, tokenizer_file("word_bpe_49k.json"), 2)
    rows = by_id(token_files.read_token_file(spark, path), "key")
    for i, text in enumerate(made_documents):
        ids = known.encode(text or "", add_special_tokens=False).ids + [2]
        assert (rows[i]["start"], np.frombuffer(rows[i]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_range_coder_finds_damage():
    ids = np.random.default_rng(1).zipf(1.4, 9000).clip(max=60_000).astype("<u4")
    coded = range_coder.encode(ids)
    assert (range_coder.decode(coded) == ids).all()
    damaged = bytearray(coded.payload)
    damaged[coded.sizes[0] + 5] ^= 1
    with pytest.raises(ValueError, match="block 1 "):
        range_coder.decode(coded._replace(payload=bytes(damaged)))
    frequencies = np.frombuffer(coded.frequencies, "<u4").copy()
    frequencies[[1, 2]] = frequencies[[2, 1]]
    with pytest.raises(ValueError, match="block 0 "):
        range_coder.decode(coded._replace(frequencies=frequencies.tobytes()))


def best_fit(lengths, room):
    """Number of sequences if each piece, longest first, goes where it fits most tightly."""
    left = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, space in enumerate(left) if space >= length]
        if fits:
            left[min(fits, key=left.__getitem__)] -= length
        else:
            left.append(room - length)
    return len(left)


def test_packing_fills_sequences(documents, made_documents):
    known, sequences, total = tokenizer(), defaultdict(list), 0
    whole = [known.encode(t or "", add_special_tokens=False).ids + [0] for t in made_documents]
    for r in packing.pack_documents(documents, tokenizer_file("word_bpe_49k.json"), room=256).collect():
        ids = whole[r["key"]][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r["ids_crc32"] and r["start"] == 256 * r["piece"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        total += r["length"]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    pieces = [length for places in sequences.values() for _, length in places]
    assert sum(pieces) == total and len(sequences) <= 1.01 * best_fit(pieces, 256)


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    unseen = language.held_out(F.col("doc_id"))
    found = language.identify(docs.where(unseen), language.learn(docs.where(~unseen)), keep=("doc_id", "lang"))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_of_texts_without_letters(documents, made_documents):
    rows = by_id(language.identify(documents, language.learn(documents)))
    for i, text in enumerate(made_documents):
        letters = any(c.isalpha() for c in text or "")
        assert rows[i]["lang_pred"] == ("xx" if letters else "und") and 0 <= rows[i]["score"] <= 1


def test_empty_tables(spark, no_documents):
    words, ranks = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    path = fresh_dir(spark, "tokens")
    token_files.write_token_file(no_documents, path, words, 2)
    for result in (sharding.shard_records(no_documents, 4, fresh_dir(spark, "map")), exact_dedup.exact_duplicates(no_documents),
                   repeats.without_repeats(no_documents), near_dedup.near_duplicates(no_documents),
                   byte_bpe.encode(no_documents, ranks), token_files.read_token_file(spark, path),
                   packing.pack_documents(no_documents, words), language.identify(no_documents, language.learn(no_documents))):
        assert result.isEmpty()
