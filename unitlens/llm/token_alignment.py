"""Alignment of two tokenizers' tokens over the same text.

Both tokenizations spell the same bytes.  Cumulative end offsets, kept as a dictionary from
offset to token index, are intersected as hash sets; the common offsets in order cut both id
lists into groups.  Two tokens that end at the same byte are linked, and the corpus-wide count
of each linked id pair tells how one vocabulary translates into the other.

Of two linked tokens the shorter is a suffix of the longer.  A vocabulary of n tokens with m
bytes each thus has at most n * m partners, so the table of counts is bounded by the two
vocabularies (below a million pairs for usual ones) however large the corpus is.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from unitlens.llm.token_counts import byte_characters

# A single space between two words starts a token in both tokenizers, so the words on its two
# sides are tokenized apart, and equal words are aligned once.
WORD_STARTS = re.compile(r"(?<=\S) (?=\S)")
# How byte-level definitions cut a text before merging.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_WORDS, KNOWN_CHARS = 1 << 17, 64
# Texts aligned at a time; their groups are longer than the texts themselves.
BATCH_ROWS = 64
GROUPS = T.StructType([T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()), T.StructField("n_groups", T.LongType()),
                       T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(T.LongType()))])


def common_ends(a_sizes: Iterable[int], b_sizes: Iterable[int]) -> tuple[list[int], list[int], list[int]]:
    """The bytes where a token of both lists ends, and how many tokens of each precede them; sizes are the tokens' bytes."""
    a_ends, b_ends = dict(zip(accumulate(a_sizes), count(1))), dict(zip(accumulate(b_sizes), count(1)))
    common = sorted(a_ends.keys() & b_ends.keys())
    return common, list(map(a_ends.__getitem__, common)), list(map(b_ends.__getitem__, common))


def text_aligner(definition: str, model: bytes) -> Callable[[list[str | None]], list[tuple]]:
    """A function that gives each text's numbers of tokens and groups, the groups as text, and the links' bytes."""
    import tiktoken
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b, parts = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model), json.loads(definition)["model"]
    a.encode_special_tokens = True
    byte = {character: value for value, character in enumerate(byte_characters())}
    a_bytes = {i: bytes(byte[c] for c in token) for token, i in parts["vocab"].items()}
    # Where merges are numbered like the tokens they make, tiktoken makes the same merges, and faster.
    merges = ["".join(merge.split(" ") if isinstance(merge, str) else merge) for merge in parts["merges"]]
    in_order = [parts["vocab"].get(token) for token in merges] == list(range(256, 256 + len(merges)))
    ranks = {token: i for i, token in a_bytes.items() if i < 256 + len(merges)}
    quick = tiktoken.Encoding("a", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={}) if in_order else None

    def a_encode(word: str) -> list[int]:
        # The libraries may know different versions of Unicode; up to here all agree on what a letter is.
        if quick and max(word) < "\u0250":
            return quick.encode_ordinary(word)
        return a.encode(word, add_special_tokens=False).ids

    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    b_bytes = [bytes([int(piece[3:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
    if any("▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError("pieces must not hold a space after another character")
    # By token id; unused ids have no bytes.
    a_spelled = [a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)]
    a_sizes, b_sizes = list(map(len, a_spelled)), list(map(len, b_bytes))
    a_names, b_names = list(map(str, range(len(a_sizes)))), list(map(str, range(len(b_sizes))))
    known: dict[str, tuple | None] = {}

    def align(words: list[str], a_lists: list[list[int]], b_lists: list[list[int]]) -> Iterator[tuple]:
        """Words that both tokenizers spell, with their alignment; one after the other they are one text."""
        spelled = [(" " + word).encode() for word in words]
        a_ids, b_ids = list(chain.from_iterable(a_lists)), list(chain.from_iterable(b_lists))
        ends, a_cuts, b_cuts = common_ends(map(a_sizes.__getitem__, a_ids), map(b_sizes.__getitem__, b_ids))
        places, word_ends = dict(zip(ends, count(1))), list(accumulate(map(len, spelled)))
        whole = b"".join(map(a_spelled.__getitem__, a_ids)) == b"".join(map(b_bytes.__getitem__, b_ids)) == b"".join(spelled)
        if not (whole and places.keys() >= set(word_ends)):
            good = [row for row, text in zip(zip(words, a_lists, b_lists), spelled)
                    if text == b"".join([a_spelled[i] for i in row[1]]) == b"".join([b_bytes[i] for i in row[2]])]
            if good:
                yield from align(*map(list, zip(*good)))
            return
        a_text, b_text = list(map(a_names.__getitem__, a_ids)), list(map(b_names.__getitem__, b_ids))
        groups = [(a_text[i] if j - i == 1 else ",".join(a_text[i:j])) + "|" + (b_text[k] if m - k == 1 else ",".join(b_text[k:m]))
                  for i, j, k, m in zip(chain([0], a_cuts), a_cuts, chain([0], b_cuts), b_cuts)]
        last = [np.array(ids, np.int64)[np.array(cuts, np.int64) - 1] for ids, cuts in ((a_ids, a_cuts), (b_ids, b_cuts))]
        links, start = (last[0] << 32 | last[1]).tobytes(), 0
        for word, a, b, stop in zip(words, a_lists, b_lists, map(places.__getitem__, word_ends)):
            yield word, (len(a), len(b), stop - start, ";".join(groups[start:stop]), links[8 * start:8 * stop])
            start = stop

    def aligned(texts: list[str | None]) -> list[tuple]:
        if len(known) > KNOWN_WORDS:
            known.clear()
        split = [WORD_STARTS.split(text) if text else [] for text in texts]
        new = list({word for words in split for word in words if word not in known})
        a_lists = [a_encode(" " + word) for word in new]
        known.update(dict.fromkeys(new))
        if new:
            known.update(align(new, a_lists, b.encode(new, num_threads=1)))
        out = []
        for words in split:
            found = [known[word] for word in words]
            if not found or None in found:
                out.append((0, 0, 0, "", b""))
                continue
            a_counts, b_counts, n_groups, groups, links = zip(*found)
            out.append((sum(a_counts), sum(b_counts), sum(n_groups), ";".join(groups), b"".join(links)))
        for word in new:
            if len(word) > KNOWN_CHARS:
                del known[word]
        return out

    return aligned


def align_texts(docs: DataFrame, a_file: str, b_file: str, text: str = "text", into: str = "alignment") -> DataFrame:
    """``docs`` with a struct column: ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``.

    ``a_file`` is a byte-level definition of the ``tokenizers`` library, ``b_file`` a ``sentencepiece`` model that
    adds a space before the text; the first tokenizer gets that space too.  ``groups`` reads ``a1,a2|b1;a3|b2,b3``.
    A link is a pair of tokens that end together, as first id * 2**32 + second id.  Special tokens written in a text
    are plain text.

    Texts that are null or empty, or that a tokenizer does not spell byte for byte, have no tokens: zeros, an empty
    text and no links.  Repeated rows are aligned each; an older column named ``into`` is replaced; an empty table
    stays empty.
    """
    with open(a_file, encoding="utf-8") as file:
        definition = file.read()
    with open(b_file, "rb") as file:
        model = file.read()
    kept = docs.drop(into)
    place = next(i for i, name in enumerate(kept.columns) if name.lower() == text.lower())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = text_aligner(definition, model)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                *plain, links = zip(*aligned(part.column(place).to_pylist()))
                ends = np.cumsum([0, *map(len, links)], dtype=np.int32) // 8
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(links), np.int64)))
                column = pa.StructArray.from_arrays([*map(pa.array, plain, kinds), lists], names=GROUPS.names)
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*batch.schema.names, into])

    return kept.mapInArrow(align, T.StructType([*kept.schema.fields, T.StructField(into, GROUPS)]))


def link_counts(links: DataFrame, column: str = "links") -> DataFrame:
    """How often each id pair is linked in the whole corpus: ``link``, ``a_id``, ``b_id`` and ``count``."""
    counted = links.select(F.explode(column).alias("link")).groupBy("link").count()
    return counted.select("link", F.shiftright("link", 32).alias("a_id"), F.col("link").bitwiseAND(0xFFFFFFFF).alias("b_id"), "count")


def rate_links(docs: DataFrame, counts: DataFrame, column: str = "links", into: str = "rating") -> DataFrame:
    """``docs`` with a struct column: ``n_links``, ``n_best`` (links whose pair is the commonest of its second id,
    ties included) and ``count_sum`` (the pairs' counts added up).

    ``counts`` comes from ``link_counts`` over these or more documents.  It is bounded by the vocabularies and
    therefore sent to every task.
    """
    counted = counts.select("link", "b_id", "count").toArrow().sort_by("link")
    link, b_id, times = (counted[name].to_numpy() for name in ("link", "b_id", "count"))
    highest = np.zeros(b_id.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b_id, times)
    best = times == highest[b_id]

    @F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n_links", "n_best", "count_sum")]))
    def rate(lists: pa.Array) -> pa.Array:
        # One text's links at a time: those of a whole batch would fill much memory more than once.
        rows = (np.searchsorted(link, own.values.to_numpy()) if own.is_valid else [] for own in lists)
        sums = [[len(places), best[places].sum(), times[places].sum()] if len(places) else [0, 0, 0] for places in rows]
        return pa.StructArray.from_arrays([pa.array(values, pa.int64()) for values in np.array(sums, np.int64).reshape(-1, 3).T],
                                          names=["n_links", "n_best", "count_sum"])

    return docs.withColumn(into, rate(column))
