"""The stages of the corpus pipeline on invented documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_what_is_clean(spark, documents, made_documents):
    docs, left = documents.unionByName(documents.where("doc_id = 3")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert docs.schema == before.schema
        left[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    letters = [i for i, t in enumerate(made_documents) if any(c.isalpha() for c in t or "")]
    assert sorted(left["language"]) == sorted([*letters, 3])
    assert len(left["exact copies"]) == len({made_documents[i] for i in letters})
    assert sum(i in range(125, 137) for i in left["near copies"]) == 1
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert texts[2] == made_documents[2] and len(texts[123]) < len(made_documents[123])
    assert {r["doc_id"] for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()} == set(texts)


def test_documents_without_labels_stay(spark, documents, made_documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    rows = corpus_pipeline.identify_language(spark, unlabelled, "").collect()
    assert sorted(r["doc_id"] for r in rows) == [i for i, t in enumerate(made_documents) if any(c.isalpha() for c in t or "")]
    assert all(r["lang"] is None for r in rows)


def test_a_shared_passage_of_51_short_words_goes(spark, no_documents):
    """Invented texts: 51 shared words fill far less than 400 bytes, 50 are too few."""
    long, short = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("p", 51), ("q", 50)))
    rows = [(i, f"start{i} {long} middle{i} {short} end{i}", "xx", None, None, "k", "r", "s") for i in range(2)]
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, no_documents.schema), "")
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {i: f"start{i} middle{i} {short} end{i}" for i in range(2)}


def test_no_documents(spark, no_documents):
    docs = no_documents
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
    assert docs.isEmpty()


def test_stages_leave_columns_of_any_name_alone(spark, documents):
    """Columns named like those that the stages use keep their values."""
    names = ("score", "lang_pred", "cut", "row", "kept", "spans", "unnamed")
    docs = documents.where("doc_id < 20 or doc_id between 120 and 127").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
    rows = docs.collect()
    assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)
