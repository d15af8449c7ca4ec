"""Sampled SentencePiece segmentations, the same for a row every time, decoded without loss.

Every way to cut a text into pieces is a path through its piece lattice.  Filtering
forward sums the probability of all paths up to each character; sampling backward from the
end then draws a path with exactly its probability.  The random numbers come from the
row's key and the place in the text, so they do not depend on partitions or retries.

No piece of the vocabulary runs over a space or a line break from the left, so texts are
cut there first, and a task filters each distinct part once per batch for all its places.

The model's scores are ranks, not probabilities; a piece of rank r gets 1 / (r + 2), the
usual fall of word frequencies, to the power ``sharpness``.  Characters without a piece
become one byte piece per UTF-8 byte.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

SPACE = "▁"
# Stands for a space sign that is itself in the text; no valid text holds a lone surrogate.
LITERAL_SPACE_SIGN = "\ud800"
PART = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
BATCH_CHARS = 1 << 20
KNOWN_EDGES = 3 << 20


class Pieces:
    """The pieces of a SentencePiece model file: texts, weights and byte pieces."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.ids):
            raise ValueError("a piece runs over a space or a line break")
        self.log_weight = np.zeros(len(ids))
        self.log_weight[plain] = [-np.log(2 - model.get_score(i)) for i in plain]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.spelled = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.spelled |= {int(i): bytes([b]) for b, i in enumerate(self.bytes)}


def _uniform(keys: np.ndarray) -> np.ndarray:
    x = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


def sampler(pieces: Pieces, sharpness: float) -> Callable[[list[str], np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function of texts and their keys that gives all piece ids in one array, and each text's number of ids."""
    import ahocorasick
    matcher = ahocorasick.Automaton()
    single = np.full(0x110000, -1, np.int32)
    for piece, i in pieces.ids.items():
        if len(piece) > 1:
            matcher.add_word(piece, i)
        else:
            single[ord(piece)] = i
    matcher.make_automaton()
    length = np.ones(len(pieces.log_weight), np.int32)
    length[list(pieces.ids.values())] = [len(piece) for piece in pieces.ids]
    log_weight = sharpness * pieces.log_weight
    byte_weight = sharpness * -np.log(len(log_weight))

    def lattice(parts: list[str]) -> list[np.ndarray]:
        """Edges grouped by their end: start, piece, probability given the end in units of 2 ** -32.

        Then the first and last edge of every place, and the end and begin of every part.
        """
        joined = "\n".join(parts) + "\n"
        pairs = np.fromiter(chain.from_iterable(matcher.iter(joined)), np.int32).reshape(-1, 2)
        end, piece = pairs[:, 0] + 1, pairs[:, 1]
        start, weight = end - length[piece], log_weight[piece]
        sizes = np.fromiter(map(len, parts), np.int32, len(parts))
        stop = np.cumsum(sizes + 1, dtype=np.int32) - 1
        # One edge for every character: its own piece, or -1 - code point for its bytes.
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.int32)
        inside = np.ones(len(joined), bool)
        inside[stop] = False
        inside = np.flatnonzero(inside).astype(np.int32)
        codes = codes[inside]
        alone = single[codes]
        end, start = np.concatenate([end, inside + 1]), np.concatenate([start, inside])
        piece = np.concatenate([piece, np.where(alone < 0, -1 - codes, alone)])
        weight = np.concatenate([weight, np.where(alone < 0, byte_weight, log_weight[alone])])
        depth = end - np.repeat(stop - sizes, sizes + 1)[end - 1]
        order = np.argsort(depth.astype(np.int64) * len(joined) + end, kind="stable")
        end, start, piece, weight, depth = (x[order] for x in (end, start, piece, weight, depth))
        total = np.zeros(len(joined) + 1)  # log of the summed weights of all paths to a place
        units = np.empty(len(end), np.uint32)
        heads = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1]]))
        levels = np.concatenate([np.flatnonzero(np.concatenate([[True], depth[1:] != depth[:-1]])), [len(end)]])
        for lo, hi in zip(levels, levels[1:]):
            own = heads[slice(*np.searchsorted(heads, [lo, hi]))]
            counts = np.diff(own, append=hi)
            x = total[start[lo:hi]] + weight[lo:hi]
            top = np.maximum.reduceat(x, own - lo)
            summed = top + np.log(np.add.reduceat(np.exp(x - np.repeat(top, counts)), own - lo))
            total[end[own]] = summed
            units[lo:hi] = np.minimum(np.rint(np.exp(x - np.repeat(summed, counts)) * 2.0 ** 32), 2 ** 32 - 1)
        first, last = np.zeros((2, len(joined) + 1), np.int32)
        first[end[heads]], last[end[heads]] = heads, np.append(heads[1:], len(end)) - 1
        return [start, piece, units, first, last, stop, stop - sizes]

    # Parts seen so far and their edges; once there are many, only those of the batch are added.
    index: dict[str, int] = defaultdict(count().__next__)
    known: list[np.ndarray] = []

    def extended(old: list[np.ndarray], new: list[np.ndarray]) -> list[np.ndarray]:
        """Two lattices as one: places and edges of the second follow those of the first."""
        if not old:
            return new
        edges, places = len(old[0]), len(old[3])
        shifts = (places, 0, 0, edges, edges, places, places)
        return [np.concatenate([a, b + b.dtype.type(shift)]) for a, b, shift in zip(old, new, shifts)]

    def sample(texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nonlocal known
        found, sizes, seen = [], [], len(index)
        for text in texts:
            parts = PART.findall(SPACE + text.replace(SPACE, LITERAL_SPACE_SIGN).replace(" ", SPACE)) if text else []
            found.append(np.fromiter(map(index.__getitem__, parts), np.int64, len(parts)))
            sizes.append(len(parts))
        if not any(sizes):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        new = list(islice(index, seen, None))
        both = extended(known, lattice(new)) if new else known
        start, piece, units, first, last, stop, begin = both
        if len(start) <= KNOWN_EDGES:
            known = both
        else:
            for part in new:
                del index[part]
            index.default_factory = count(len(index)).__next__
        which, sizes = np.concatenate(found), np.array(sizes)
        place = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seeds = np.repeat(keys.view(np.uint64), sizes) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        at, open_, steps = stop[which], np.arange(len(which)), []
        while len(open_):
            seeds[open_] += np.uint64(0xD1342543DE82EF95)
            edge, end = first[at[open_]], last[at[open_]]
            rest = (_uniform(seeds[open_]) * 2.0 ** 32).astype(np.int64) - units[edge]
            beyond = np.flatnonzero((rest >= 0) & (edge < end))
            while len(beyond):
                edge[beyond] += 1
                rest[beyond] -= units[edge[beyond]]
                beyond = beyond[(rest[beyond] >= 0) & (edge[beyond] < end[beyond])]
            steps.append((open_, piece[edge]))
            at[open_] = start[edge]
            open_ = open_[at[open_] > begin[which[open_]]]
        counts = np.zeros(len(which), np.int64)
        for owners, _ in steps:
            counts[owners] += 1
        ends, ids = np.cumsum(counts), np.empty(int(counts.sum()), np.int64)
        for i, (owners, drawn) in enumerate(steps):
            ids[ends[owners] - 1 - i] = drawn
        text_of = np.repeat(np.repeat(np.arange(len(texts)), sizes), counts)
        ids, text_of = spell_bytes(ids, text_of)
        return ids, np.bincount(text_of, minlength=len(texts))

    def spell_bytes(ids: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece, given as -1 - code point, become their byte pieces."""
        codes, which = np.unique(ids[ids < 0], return_inverse=True)
        spelled = [chr(-1 - c).replace(LITERAL_SPACE_SIGN, SPACE).encode() for c in codes.tolist()]
        width = np.ones(len(ids), np.int64)
        width[ids < 0] = np.array([len(s) for s in spelled], np.int64)[which] if spelled else 1
        places = np.cumsum(width) - width
        out = np.repeat(ids, width).astype(np.int32)
        table = np.zeros((len(spelled), 4), np.int32)
        for row, s in zip(table, spelled):
            row[:len(s)] = pieces.bytes[list(s)]
        for i in range(4):
            longer = width[ids < 0] > i
            out[places[ids < 0][longer] + i] = table[which[longer], i]
        return out, np.repeat(text_of, width)

    return sample


def sampled_pieces(text: Column, key: Column, pieces: Pieces, sharpness: float = 1.0) -> Column:
    """The ids of one sampled segmentation; null for a null text, none for an empty one."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sample = sampler(pieces, sharpness)
        for texts, keys in batches:
            keys, sizes = keys.to_numpy(zero_copy_only=False), np.cumsum([len(text.as_py() or "") for text in texts])
            parts, start = [], 0
            while start < len(texts):
                stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BATCH_CHARS)))
                chunk = texts[start:stop]
                ids, counts = sample([text or "" for text in chunk.to_pylist()], keys[start:stop])
                parts.append(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(ids, pa.int32()),
                                                      mask=chunk.is_null()))
                start = stop
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
    return encode(text, key)


def decoded(ids: Column, pieces: Pieces) -> Column:
    """The text of piece ids, exactly as it was encoded."""
    spelled = F.split(F.lit(",".join(pieces.spelled.get(i, b"").hex() for i in range(len(pieces.log_weight)))), ",")
    text = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: spelled[i]), "")), "UTF-8")
    return F.substring(text, 2, 2147483647)


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text",
                 seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """``docs`` with ``pieces``, a sampled segmentation of ``text``, replacing a column of that name.

    Rows with the same key and text get the same pieces; another ``seed`` gives others.
    """
    drawn = sampled_pieces(F.col(text), F.xxhash64(F.lit(seed), F.col(key)), Pieces(model_file), sharpness)
    return docs.withColumn("pieces", drawn)


def decode_texts(encoded: DataFrame, model_file: str, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``encoded`` with the column ``text`` decoded from ``pieces``."""
    return encoded.withColumn(text, decoded(F.col(pieces), Pieces(model_file)))
