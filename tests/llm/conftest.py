import pytest

from transitlens.llm.setup import prepare


@pytest.fixture(scope="session")
def corpus_spark(spark):
    prepare(spark)
    return spark


@pytest.fixture(scope="session")
def docs(corpus_spark):
    """Small odd documents, made up for the tests: copies, near copies, nulls, empty and very long
    texts, repeated rows, and columns named like those that the operators make."""
    words = [f"w{i * i % 97}x{i}" for i in range(400)]
    base = " ".join(words[:120]) + "."
    rows = [
        (1, base, "en", "a"), (2, base.replace(" ", "\n"), "en", "a"), (3, base.replace("w0x0", "other"), "en", "b"),
        (4, None, None, None), (5, "", "en", "b"), (6, " \t\n", "en", None), (7, "12 34 !", "en", "a"),
        (8, " ".join(words[200:]) + ". " + base, "en", "c"), (9, "ab" * 30_000, "en", "c"), (10, "one two three", None, "a"),
        (11, "one two three", "en", "a"), (None, "a row without an id", "en", "a"), (12, "twice twice twice", "en", "a"),
        (12, "twice twice twice", "en", "a"), (13, " ".join(words[130:330]), "en", "b"),
    ]
    rows = [(*r, "clash", 1, b"x", 2) for r in rows]
    return corpus_spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, found string, n int, digest binary, fingerprint int").repartition(3)
