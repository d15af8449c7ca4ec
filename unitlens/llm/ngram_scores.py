"""Language-model scores of texts by deleted interpolation.

Tokens are words and one end per text; words that training never saw are one token kind
together.  A token is predicted from the two tokens before it: the estimates from triples, from
pairs and from the word alone are mixed, with weights that depend on how often the context was
seen.  A word alone is as likely as its share of the training tokens mixed with the chance of its
spelling, which predicts each byte from up to ``ORDERS - 1`` bytes before it in the word.  All
weights come from expectation-maximisation on a part of the training texts whose counts were
left out ("deleted") for that step.

Texts lie in blocks, packed where they are read: only packed texts are stored and shuffled.  Each
block sends the distinct words, pairs, triples and byte runs of its texts with their counts, cut
into ranges of keys; each range adds them up and answers every block.  So a key travels once per
block however common it is, no task holds the counts of the whole corpus, and the statistics grow
with it.  Words go as 64-bit hashes.  Pairs and triples, which are most of what is sent, keep as
many bits of theirs as tell the runs of a corpus of this size apart: one in some ten thousand may
be taken for another.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

END = b"\n"  # no word holds it
ORDERS = 5
BUCKETS = 64  # one per binary length of a count
STEPS = 6
FOLDS, HELD_OUT, DELETED = 7, 2, 3
PARTS = range(3)  # training texts, the deleted part of them, held-out texts
BLOCK_BYTES = 8 << 20
TEXTS_AT_ONCE = 256  # whose words are Python objects at one time
SPARE_BITS = 14  # of a hash of several words, beyond the bits that number all bytes of the corpus
WORDS, PAIRS, TRIPLES, BYTES = range(4)
ALL_WORDS, ALL_BYTES = ORDERS, ORDERS + 1  # stand in for an order in the keys of totals


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased words and an end.  Of bytes, only A to Z change case and only ASCII white space parts words."""
    return [*(text or "").encode().lower().split(), END]


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of ordered pairs of hashes."""
    x = (first ^ (first >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + second
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _run_keys(order: int, runs: np.ndarray) -> np.ndarray:
    """Keys of byte runs: one to one, and spread over the highest bits, as many as runs and orders take."""
    return (runs | (order << 8 * ORDERS)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) << np.uint64(61 - 8 * ORDERS)


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Of every byte of every word and the space after it: the run of ``ORDERS`` bytes that it ends, and the word's number.

    Spaces stand for what lies before the word.
    """
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    spaces = np.flatnonzero(data == 32)
    since = np.arange(len(data)) - np.repeat(spaces, np.diff(spaces, append=len(data)))
    since[spaces[1:]] = np.diff(spaces)
    runs = data.copy()
    for back in range(1, ORDERS):
        runs |= np.where(since >= back, np.roll(data, back), 32) << 8 * back
    return runs[1:], np.repeat(np.arange(len(words)), np.diff(spaces))


class Weights(NamedTuple):
    """Of triples and pairs by bucket, of byte orders by bucket, and of shares, spelling and unseen words."""

    triples: np.ndarray
    pairs: np.ndarray
    orders: np.ndarray
    shares: np.ndarray


class Evidence(NamedTuple):
    """What the counts say about the tokens of a block."""

    word: np.ndarray  # of each token: its number among the distinct words
    by_triple: np.ndarray
    by_pair: np.ndarray
    triple_bucket: np.ndarray
    pair_bucket: np.ndarray
    share: np.ndarray  # of each distinct word
    by_order: np.ndarray  # of each distinct byte run; the last row: all bytes alike
    run_bucket: np.ndarray
    run: np.ndarray  # of each byte of the distinct words
    run_word: np.ndarray


def _bucket(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1].astype(np.uint8)


class Block:
    """The distinct keys of some texts by kind, sorted, with their counts."""

    def __init__(self, texts: pa.ChunkedArray, bits: int = 64):
        """``bits``: how many each hash of a pair or triple keeps."""
        found, sizes = [], []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = [tokens(text.as_py()) for text in texts.slice(start, TEXTS_AT_ONCE)]
            sizes += map(len, some)
            found.append(pa.array(chain.from_iterable(some), pa.binary()))
        numbered = pa.chunked_array(found).dictionary_encode().combine_chunks()
        self.word, index = numbered.indices.to_numpy(), numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.end, self.starts = self.word[-1], np.cumsum([0, *sizes[:-1]])
        hashes = np.frombuffer(b"".join([blake2b(word, digest_size=8).digest() for word in index]), np.uint64)
        # The end of the text before stands before the first word.
        pair = _joined(hashes[np.roll(self.word, 1)], hashes[self.word])
        context = np.roll(pair, 1)
        context[self.starts] = _joined(hashes[[self.end]], hashes[[self.end]])
        triple = _joined(context, hashes[self.word])
        kept = np.uint64((1 << 64) - (1 << (64 - bits)))
        words, self.rank = np.unique(hashes, return_inverse=True)
        pairs, self.pair = np.unique(pair & kept, return_inverse=True)
        triples, self.triple = np.unique(triple & kept, return_inverse=True)
        runs, self.run_word = spelled([b"" if word == END else word for word in index])
        self.run, self.runs = pd.factorize(runs, sort=True)  # few distinct ones: hashing beats sorting
        times = np.bincount(self.word)
        run_times = np.bincount(self.run, times[self.run_word])
        keys = [_run_keys(order, self.runs & ((1 << 8 * (order + 1)) - 1)) for order in range(ORDERS)]
        keys += [_run_keys(ALL_WORDS, np.zeros(1, np.int64)), _run_keys(ALL_BYTES, np.zeros(1, np.int64))]
        byte_keys, self.place = np.unique(np.concatenate(keys), return_inverse=True)
        run_counts = np.concatenate([np.tile(run_times, ORDERS), [len(self.word), run_times.sum()]])
        self.keys = [words, pairs, triples, byte_keys]
        self.counts = [np.bincount(self.rank, times), np.bincount(self.pair), np.bincount(self.triple), np.bincount(self.place, run_counts)]

    def evidence(self, totals: list[np.ndarray]) -> Evidence:
        """``totals``: the training counts of ``keys``."""
        seen = totals[WORDS][self.rank]
        pair, triple = totals[PAIRS][self.pair], totals[TRIPLES][self.triple]
        # Every token but an end is followed by another, so its count is also that of the context.
        before, before_pair = seen[np.roll(self.word, 1)], np.roll(pair, 1)
        before_pair[self.starts] = seen[self.end]
        runs = totals[BYTES][self.place]
        all_words, all_bytes = runs[-2:]
        by_order = runs[:-2].reshape(ORDERS, -1)
        contexts = [np.full(len(self.runs), all_bytes)]
        for order in range(1, ORDERS):
            context = (self.runs >> 8) & ((1 << 8 * order) - 1)
            place = np.searchsorted(self.keys[BYTES], _run_keys(order - 1, context))
            inside = totals[BYTES][np.minimum(place, len(totals[BYTES]) - 1)]
            contexts.append(np.where(context & 255 == 32, all_words, inside))
        return Evidence(
            self.word, (triple / np.maximum(before_pair, 1)).astype(np.float32), (pair / np.maximum(before, 1)).astype(np.float32),
            _bucket(before_pair), _bucket(before), seen / max(all_words, 1),
            np.vstack([by_order / np.maximum(contexts, 1), np.full((1, len(self.runs)), 1 / 256)]), _bucket(contexts[-1]),
            self.run.astype(np.int32), self.run_word.astype(np.int32))


def _alone(found: Evidence, weights: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each distinct word: the two parts of its chance without context (unseen words: as one kind), and the logarithm of its spelling's."""
    mixed = np.log((weights.orders[found.run_bucket].T * found.by_order).sum(axis=0))
    spelling = np.bincount(found.run_word, mixed[found.run], len(found.share))
    known = found.share > 0
    return (np.where(known, weights.shares[0] * found.share, weights.shares[2]),
            np.where(known, weights.shares[1] * np.exp(np.maximum(spelling, -700)), 0), spelling)


def _chances(found: Evidence, weights: Weights, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each token: what triples, pairs and the word alone add to its chance."""
    triple, pair = weights.triples[found.triple_bucket], weights.pairs[found.pair_bucket]
    return triple * found.by_triple, (1 - triple) * pair * found.by_pair, (1 - triple) * (1 - pair) * alone[found.word]


def _expectations(found: Evidence, weights: Weights) -> np.ndarray:
    """How much each part of the mixtures explains of the block's tokens."""
    share, spelling, _ = _alone(found, weights)
    parts = np.array(_chances(found, weights, share + spelling))
    parts /= parts.sum(axis=0)
    triples = [np.bincount(found.triple_bucket, x, BUCKETS) for x in (parts[0], parts[1] + parts[2])]
    pairs = [np.bincount(found.pair_bucket, x, BUCKETS) for x in parts[1:]]
    times = np.bincount(np.asarray(found.run), np.bincount(found.word, minlength=len(share))[found.run_word], found.by_order.shape[1])
    orders = weights.orders[found.run_bucket].T * found.by_order
    orders *= times / orders.sum(axis=0)
    by_order = [np.bincount(found.run_bucket, x, BUCKETS) for x in orders]
    alone, known = np.bincount(found.word, parts[2], len(share)), found.share > 0
    by_share = alone * share / (share + spelling)
    return np.concatenate([*triples, *pairs, *by_order, [by_share[known].sum(), (alone - by_share)[known].sum(), alone[~known].sum()]])


def _fitted(sums: np.ndarray) -> Weights:
    triples, pairs, orders = np.split(sums[:-3].reshape(-1, BUCKETS) + 1e-3, [2, 4])
    shares = sums[-3:] + 1e-3
    # A context that was never seen says nothing.
    seen = np.arange(BUCKETS) > 0
    return Weights(seen * triples[0] / triples.sum(axis=0), seen * pairs[0] / pairs.sum(axis=0), (orders / orders.sum(axis=0)).T, shares / shares.sum())


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers, byte by byte of their places, so that high zeros take no room."""
    return pa.compress(np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _zstd() -> pa.Codec:
    return pa.Codec("zstd", compression_level=3)


def _packed_texts(part: int, rows: list[pa.Table]) -> pa.RecordBatch:
    texts, sink = pa.concat_tables(rows).combine_chunks(), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression=_zstd())) as stream:
        stream.write_table(texts)
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["part", "texts"])


def _unpacked_texts(texts: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(texts.as_buffer()).read_all()


def _pack(block_bytes: int):
    """Rows of one part each, packed together until their texts fill ``block_bytes``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, filled = [[] for _ in PARTS], [0 for _ in PARTS]
        for batch in batches:
            for part in PARTS:
                rows = pa.Table.from_batches([batch]).filter(pc.field("part") == part).select(["key", "text"])
                if not len(rows):
                    continue
                ends = filled[part] + np.cumsum(pc.fill_null(pc.binary_length(rows.column("text")), 0).to_numpy().astype(np.int64))
                start = 0
                for last in np.unique(np.searchsorted(ends, np.arange(block_bytes, ends[-1] + 1, block_bytes))).tolist():
                    yield _packed_texts(part, [*waiting[part], rows.slice(start, last + 1 - start)])
                    waiting[part], start = [], last + 1
                if start < len(rows):
                    waiting[part].append(rows.slice(start))
                filled[part] = int(ends[-1]) % block_bytes
        yield from (_packed_texts(part, rows) for part, rows in zip(PARTS, waiting) if rows)
    return pack


def _ask(ranges: int, bits: int):
    cuts = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def ask_for(number: pa.Scalar, part: pa.Scalar, texts: pa.Scalar) -> pa.Table:
        block, rows = Block(_unpacked_texts(texts).column("text"), bits), []
        for kind, (keys, counts) in enumerate(zip(block.keys, block.counts)):
            edges = [0, *np.searchsorted(keys, cuts), len(keys)]
            rows += [(kind, i, b - a, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(counts[a:b]))
                     for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        names = ["kind", "range", "size", "keys", "counts"]
        return pa.table({"block": pa.repeat(number, len(rows)), "part": pa.repeat(part, len(rows)), **dict(zip(names, map(pa.array, zip(*rows))))})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, part, texts in zip(batch.column("block"), batch.column("part"), batch.column("texts")):
                yield from ask_for(number, part, texts).to_batches()
    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Totals of each block's keys over all training texts, and without the deleted part for blocks of that part."""
    sizes, parts = asked.column("size").to_pylist(), asked.column("part").to_numpy()
    keys = np.concatenate([np.cumsum(_unpacked(x.as_py(), n), dtype=np.uint64) for x, n in zip(asked.column("keys"), sizes)])
    counts = np.concatenate([_unpacked(x.as_py(), n) for x, n in zip(asked.column("counts"), sizes)])
    part = np.repeat(parts, sizes)
    distinct, place = np.unique(keys, return_inverse=True)
    kept = np.bincount(place, counts * (part == 0), len(distinct))
    total = kept + np.bincount(place, counts * (part == 1), len(distinct))
    places = np.split(place, np.cumsum(sizes)[:-1])
    once = np.arange(len(sizes)) == 0
    return pa.table({
        "block": asked.column("block"), "kind": asked.column("kind"), "range": asked.column("range"), "size": asked.column("size"),
        "total": pa.array([_packed(total[x]) for x in places], pa.binary()),
        "kept": pa.array([_packed(kept[x]) if p == 1 else None for x, p in zip(places, parts)], pa.binary()),
        "range_keys": pa.array(once * int((total > 0).sum())), "range_count": pa.array(once * int(total.sum()))})


def _totals(told: pa.Table, name: str) -> list[np.ndarray]:
    told = told.sort_by([("kind", "ascending"), ("range", "ascending")])
    kinds = told.column("kind").to_numpy()
    found = [_unpacked(x.as_py(), n.as_py()).astype(np.float64) for x, n in zip(told.column(name), told.column("size"))]
    return [np.concatenate([x for x, k in zip(found, kinds) if k == kind]) for kind in (WORDS, PAIRS, TRIPLES, BYTES)]


def _gather(bits: int):
    def gather(packed: pa.Table, told: pa.Table) -> pa.Table:
        texts = _unpacked_texts(packed.column("texts")[0])
        found = Block(texts.column("text"), bits).evidence(_totals(told, "kept"))
        # Expectations are sums over tokens in any order; with like ones side by side they take half the room.
        order = np.lexsort((found.by_triple, found.word, found.by_pair, found.pair_bucket))
        alike = {name: getattr(found, name)[order] for name in ("word", "by_triple", "by_pair", "triple_bucket", "pair_bucket")}
        data = pickle.dumps(tuple(found._replace(**alike)))
        return pa.table({"evidence": pa.array([_zstd().compress(data, asbytes=True)], pa.binary()), "size": pa.array([len(data)])})
    return gather


def _expect(weights: Weights):
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, size in zip(batch.column("evidence"), batch.column("size")):
                found = Evidence(*pickle.loads(pa.decompress(data.as_py(), size.as_py(), "zstd", asbytes=True)))
                sums = _expectations(found, weights)
                yield pa.RecordBatch.from_arrays([pa.array(sums), pa.array(np.arange(len(sums)))], names=["value", "place"])
    return expect


def _fit(evidence: DataFrame) -> Weights:
    weights = _fitted(np.append(np.ones((4 + ORDERS + 1) * BUCKETS), [0.7, 0.1, 0.2]))
    for _ in range(STEPS):
        sums = evidence.mapInArrow(_expect(weights), "value double, place bigint").groupBy("place").agg(F.sum("value")).collect()
        if sums:
            weights = _fitted(np.array([value for _, value in sorted(sums)]))
    return weights


def _score(weights: Weights, smoothed: int, bits: int):
    def score(packed: pa.Table, told: pa.Table) -> pa.Table:
        texts = _unpacked_texts(packed.column("texts")[0])
        block, totals = Block(texts.column("text"), bits), _totals(told, "total")
        found = block.evidence(totals)
        share, by_spelling, spelling = _alone(found, weights)
        price = np.log10(sum(_chances(found, weights, share + by_spelling)))
        seen = totals[WORDS][block.rank][block.word]
        known, base = seen > 0, np.log10((seen + 1) / smoothed)
        by_text = {"n_tokens": np.ones(len(seen), np.int64), "n_known": known.astype(np.int64), "base_score": base, "score": price,
                   "known_base_score": base * known, "known_score": price * known,
                   "spelled_score": price + np.where(known, 0, spelling[block.word] / np.log(10))}
        return pa.table({"key": texts.column("key"), "held_out": pa.repeat(packed.column("part")[0].as_py() == 2, len(texts)),
                         **{name: pa.array(np.add.reduceat(x, block.starts)) for name, x in by_text.items()}})
    return score


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``held_out``, token counts and log10 probabilities.

    Rows whose CRC-32 of the key leaves 2 modulo 7 are held out of all learning, those that
    leave 3 are the deleted part; a null key is never held out.  ``base_score`` is the
    add-one unigram score, ``score`` the model's; both take unseen words as one kind, and the
    ``known_`` columns leave them out.  ``spelled_score`` also charges each unseen word its
    spelling, so it is the one to rank texts by.  A null text counts as empty: one end token.
    """
    fold = F.coalesce(F.crc32(F.col(key).cast("string")) % FOLDS, F.lit(0))
    part = F.when(fold == HELD_OUT, 2).when(fold == DELETED, 1).otherwise(0)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks, bits = max(-(-size // BLOCK_BYTES), partitions), min(int(size).bit_length() + SPARE_BITS, 64)
    packed = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"), part.alias("part")).coalesce(blocks)
              .mapInArrow(_pack(max(-(-size // blocks), 1)), "part int, texts binary")
              .withColumn("block", F.monotonically_increasing_id()).checkpoint())
    rows = packed.repartition(partitions, "block")
    # Texts read by fewer tasks than could run at once are dealt out first.
    few = packed.rdd.getNumPartitions() < docs.sparkSession.sparkContext.defaultParallelism
    asked = (rows if few else packed).mapInArrow(
        _ask(blocks, bits), "block bigint, part int, kind bigint, range bigint, size bigint, keys binary, counts binary")
    told = asked.groupBy("kind", "range").applyInArrow(
        _answer, "block bigint, kind bigint, range bigint, size bigint, total binary, kept binary, range_keys bigint, range_count bigint").checkpoint()
    distinct, total = told.filter(F.col("kind") == WORDS).agg(F.sum("range_keys"), F.sum("range_count")).first()
    evidence = (rows.filter("part = 1").groupBy("block").cogroup(told.filter("kept is not null").groupBy("block"))
                .applyInArrow(_gather(bits), "evidence binary, size bigint").checkpoint())
    schema = (f"key {docs.schema[key].dataType.simpleString()}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, "
              "score double, known_base_score double, known_score double, spelled_score double")
    return (rows.groupBy("block").cogroup(told.groupBy("block"))
            .applyInArrow(_score(_fit(evidence), (total or 0) + (distinct or 0) + 1, bits), schema)
            .withColumn("train_tokens", F.lit(total or 0).cast("bigint")))
