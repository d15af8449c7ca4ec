"""Text classifier with subword embeddings.

Every word is a set of features: the word itself and its runs of three and four characters, each
hashed into a table of learned vectors.  A word that repeats the one before it counts as a repeat
mark, so that repetition is learned whatever is repeated.  A document is the mean of its words'
feature vectors, and a softmax layer turns that mean into class probabilities.  Both are trained
by stochastic gradient descent on a bounded sample of labelled texts.

The output layer is linear, so it is applied to the table once: a document's score is then the
mean of its features' class scores, and a word's share of it is computed once per task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

WORD = re.compile(r"[^ \t-\r]+")
REPEAT = "\n"  # never part of a word
SHORTEST, LONGEST = 3, 4
BUCKETS, SIZE = 1 << 16, 8
EPOCHS, RATE = 4, 0.4
KNOWN_WORDS, TEXTS_AT_ONCE = 1 << 18, 512


def text_words(text: str | None) -> list[str]:
    words = WORD.findall(text or "")
    return words[:1] + [REPEAT if word == before else word for before, word in zip(words, words[1:])]


def _places(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of many words at once: the word that each belongs to, and its place in the table.

    ``<`` and ``>`` mark a word's ends.
    """
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.frombuffer("".join([f"<{word}>" for word in words]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(starts + sizes, sizes) - np.arange(len(letters))
    factor = np.uint64(0x9E3779B97F4A7C15)
    whole = np.add.reduceat((letters + np.uint64(1)) * (left.astype(np.uint64) * factor | np.uint64(1)), starts)
    owners, places = [np.arange(len(words))], [_places(whole)]
    for n in range(SHORTEST, LONGEST + 1):
        at = np.flatnonzero(left >= n)
        run = np.full(len(at), n, np.uint64)
        for i in range(n):
            run = (run + letters[at + i]) * factor
        owners.append(owner[at])
        places.append(_places(run))
    return np.concatenate(owners), np.concatenate(places)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and their shares of it."""
    counts = Counter(text_words(text))
    owners, places = word_features(list(counts))
    shares = np.bincount(places, np.fromiter(counts.values(), np.float64, len(counts))[owners], BUCKETS)
    features = np.flatnonzero(shares)
    return features.astype(np.int32), (shares[features] / max(shares.sum(), 1)).astype(np.float32)


@F.arrow_udf(T.StructType([T.StructField("features", T.ArrayType(T.IntegerType())), T.StructField("shares", T.ArrayType(T.FloatType()))]))
def _features(texts: pa.Array) -> pa.Array:
    features, shares = zip(*[text_features(text.as_py()) for text in texts]) if len(texts) else ((), ())
    return pa.StructArray.from_arrays([pa.array(features, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                                      names=["features", "shares"])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Classifier:
    """Class scores of every feature, and those of a text without words."""

    classes: tuple
    table: np.ndarray
    bias: np.ndarray

    def probability(self, label, column: str = "probabilities") -> Column:
        """The probability of one class, from the column that ``classify_texts`` adds; 0 for a class never seen."""
        return F.element_at(column, self.classes.index(label) + 1) if label in self.classes else F.lit(0.0)


def train(documents: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence, seed: int = 1) -> Classifier:
    """Feature vectors and output layer, learned one text at a time with a falling rate."""
    classes = tuple(sorted(set(labels)))
    targets = [classes.index(label) for label in labels]
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    output, bias = np.zeros((len(classes), SIZE), np.float32), np.zeros(len(classes), np.float32)
    steps = EPOCHS * len(documents)
    for step, which in enumerate(np.concatenate([random.permutation(len(documents)) for _ in range(EPOCHS)])):
        features, shares = documents[which]
        own = vectors.take(features, axis=0)
        mean = shares @ own
        error = softmax(output @ mean + bias)
        error[targets[which]] -= 1
        error *= RATE * (1 - step / steps)
        back = error @ output
        output -= np.outer(error, mean)
        bias -= error
        # Each feature moves by its share, scaled up so that common words don't drown the rest.
        vectors[features] = own - np.outer(shares * min(len(features), 100), back)
    return Classifier(classes, vectors @ output.T, bias)


def fit_classifier(labelled: DataFrame, label: str, key: str = "doc_id", text: str = "text", max_rows: int = 4096) -> Classifier:
    """A classifier of ``label`` from about ``max_rows`` whole texts at most.

    Rows are sampled by a hash of their key, evenly over the table, so every run has the same sample; its features are
    drawn from the texts in tasks, and only they are gathered.  Rows with a null label are left out, and a null text
    counts as empty.
    """
    rows = labelled.filter(F.col(label).isNotNull()).withColumn("place", F.xxhash64(key))
    share = min(1.0, max_rows / max(rows.count(), 1))
    sample = rows.filter(F.pmod("place", F.lit(1 << 20)) < int(share * (1 << 20)))
    found = sample.select("place", F.xxhash64(text).alias("content"), F.col(label).alias("label"), _features(text).alias("f")).toArrow()
    found = found.sort_by([("place", "ascending"), ("content", "ascending"), ("label", "ascending")])
    documents = [(f["features"].values.to_numpy(), f["shares"].values.to_numpy()) for f in found["f"]]
    return train(documents, found["label"].to_pylist())


def classify_texts(docs: DataFrame, classifier: Classifier, text: str = "text", into: str = "probabilities") -> DataFrame:
    """``docs`` with an array column: the probability of each of the classifier's classes, in their order.

    Whole texts count.  Null, empty and blank texts get the probabilities of a text without words.  An older
    column named ``into`` is replaced.  A classifier that never saw a class gives empty arrays.
    """
    classes = len(classifier.classes)

    def totals(words: list[str]) -> np.ndarray:
        """Per word, its features' summed class scores and their number."""
        owners, places = word_features(words)
        columns = [np.bincount(owners, column[places], len(words)) for column in classifier.table.T]
        return np.column_stack([*columns, np.bincount(owners, minlength=len(words))])

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        sums = np.empty((0, classes + 1))
        for texts in batches:
            found = []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                if len(known) > KNOWN_WORDS:
                    known, sums = {}, sums[:0]
                split = [text_words(text) for text in texts[start:start + TEXTS_AT_ONCE].to_pylist()]
                new = list({word for words in split for word in words if word not in known})
                known.update(zip(new, range(len(known), len(known) + len(new))))
                sums = np.vstack([sums, totals(new)])
                found += [sums[[known[word] for word in words]].sum(axis=0) for words in split]
            rows = np.array(found).reshape(len(texts), classes + 1)
            scores = rows[:, :classes] / np.maximum(rows[:, classes:], 1) + classifier.bias
            yield pa.array(list(softmax(scores)) if classes else [[]] * len(texts), pa.list_(pa.float64()))

    return docs.withColumn(into, probabilities(text))
