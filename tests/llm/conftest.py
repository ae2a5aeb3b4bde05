import random

import pytest

KINDS = "doc_id long, text string, lang string, source string, n_chars long, key string, rank string, start string"


@pytest.fixture(scope="session")
def made_documents():
    """Invented documents: words of random letters with copies, shared passages, nulls, empty and very long texts."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghijklmnoé") for _ in range(rng.randrange(1, 9))) for _ in range(2000)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    texts = [text(rng.randrange(1, 200)) for _ in range(120)]
    passage = text(120)
    texts += [texts[0], texts[0], texts[1] + " more", f"{text(30)} {passage} {text(9)}", f"{text(5)}\n{passage}"]
    near = text(150).split()
    for i in range(12):
        changed = list(near)
        changed[i * 5] = "other"
        texts.append(" ".join(changed))
    texts += [None, None, "", " \n\t ", "!!! 42", "a", "a b", "A  b", text(60_000), "to " * 3000, "x" * 9000]
    return texts


@pytest.fixture(scope="session")
def documents(spark, made_documents):
    """The invented documents with further columns whose names the operators use themselves; one row is repeated."""
    rows = [(i, t, None if i % 5 == 0 else "xx", None, None, "k", "r", "s") for i, t in enumerate(made_documents)]
    return spark.createDataFrame(rows, KINDS).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], KINDS)
