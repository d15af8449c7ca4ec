"""The classifier's accuracy on texts it has not seen; all texts are made up here."""

import random

import pytest

from unitlens.llm.text_classifier import classify_texts, fit_classifier, text_words

SCHEMA = "doc_id long, text string, kind string, probabilities int"


def made_up(n: int, seed: int) -> list[tuple]:
    """Prose of common syllables; shouted, marked or endlessly repeated words are junk."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(draw.choices(["an", "the", "ri", "so", "len"], k=draw.randint(1, 4))) for _ in range(draw.randint(5, 80))]
        kind = "good" if i % 3 else "junk"
        if kind == "junk":
            words = [[w.upper() + "!!" for w in words], [w + "###" for w in words], [words[0]] * len(words)][i // 3 % 3]
        rows.append((i, " ".join(words), kind, 7))
    return rows


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_classifier(spark.createDataFrame(made_up(600, 1) + [(None, "no kind", None, 0)], SCHEMA), "kind")


def test_unseen_texts_are_told_apart(spark, classifier):
    assert classifier.classes == ("good", "junk")
    rows = classify_texts(spark.createDataFrame(made_up(300, 2), SCHEMA), classifier).withColumn("p", classifier.probability("good")).collect()
    assert sum((row.p >= 0.5) == (row.kind == "good") for row in rows) >= 0.97 * len(rows)


def test_odd_texts_have_probabilities(spark, classifier):
    texts = [None, "", " \n", "x" * 200_000, "word " * 50_000, "é漢字 \x00", None]
    docs = spark.createDataFrame([(None, text, None, 1) for text in texts], SCHEMA)
    found = [row.probabilities for row in classify_texts(docs, classifier).collect()]
    assert len(found) == len(texts) and all(abs(sum(p) - 1) < 1e-6 for p in found)
    assert found[0] == found[1] == found[2] == found[6]
    assert classify_texts(docs.limit(0), classifier).count() == 0
    nothing = fit_classifier(docs, "kind")
    assert nothing.classes == () and {row.p for row in classify_texts(docs, nothing).select(nothing.probability("good").alias("p")).collect()} == {0.0}


def test_the_sample_is_bounded_and_repeatable(spark):
    table = spark.createDataFrame(made_up(600, 3), SCHEMA)
    first, again = (fit_classifier(table.repartition(n), "kind", max_rows=50) for n in (1, 7))
    assert (first.table == again.table).all() and text_words("a a a b") == ["a", "\n", "\n", "b"]
