"""Exact token counts from a byte-pair vocabulary compiled to a counting transducer.

The transducer reads a word character by character; each transition carries the change in
the number of tokens.  It rests on one property of byte-pair merges: a prefix ends in the
one token that fits the last token of what stands before it, so a state needs only the last
tokens at the places where a longer token could still start.  States are built when a text
first reaches them.

Texts are cut into chunks.  A chunk's map gives its count for whatever stands before and
after it: the open word at its start, the tokens of its closed words, the open word at its
end.  Maps compose in any grouping, so they are combined pairwise, as in a prefix scan, and
no step holds more than a chunk's words.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

END = "</w>"
CHUNK_CHARS = 1 << 16
KNOWN_WORDS, KNOWN_STATES = 1 << 20, 1 << 19


class CountingTransducer:
    """Counts the tokens of a word (in byte characters) of a vocabulary with word ends."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.vocabulary = vocabulary
        tokens = (token.removesuffix(END) for token in vocabulary)
        self.beginnings = {token[:i] for token in tokens for i in range(1, len(token))}
        self.fits: dict[tuple[str | None, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        # A state: the characters a longer token could start in, and for each place among
        # them the last token before it and the tokens since, counted back from the end.
        start = ("", ((None, 0),))
        self.states, self.numbers = [start], {start: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.stops: list[dict[str, int]] = [{}]

    def _merged(self, symbols: list[str]) -> list[str]:
        never = len(self.ranks)
        while len(symbols) > 1:
            ranks = [self.ranks.get(pair, never) for pair in zip(symbols, symbols[1:])]
            if (rank := min(ranks)) == never:
                break
            at = ranks.index(rank)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _follows(self, before: str | None, token: str) -> bool:
        """Whether merging leaves ``token`` whole after ``before``."""
        if (known := self.fits.get((before, token))) is None:
            bare = token.removesuffix(END)
            symbols = [*(before or ""), *bare[:-1], bare[-1] + token[len(bare):]]
            known = self.fits[before, token] = self._merged(symbols) == ([before] if before else []) + [token]
        return known

    def _last_token(self, state: int, symbol: str, end: str) -> tuple[str, int]:
        """The token that ends with ``symbol``, and the change in the number of tokens."""
        recent, places = self.states[state]
        text = recent + symbol
        for i in range(len(text)):
            token = text[i:] + end
            if token in self.vocabulary and self._follows(places[i][0], token):
                return token, places[i][1] + 1
        raise ValueError(f"no token ends with {symbol!r}")

    def _move(self, state: int, symbol: str) -> tuple[int, int]:
        token, change = self._last_token(state, symbol, "")
        recent, places = self.states[state]
        text, skipped = recent + symbol, 0
        while text and text not in self.beginnings:
            text, skipped = text[1:], skipped + 1
        after = tuple((before, count - change) for before, count in places[skipped:]) + ((token, 0),)
        target = self.numbers.setdefault((text, after), len(self.states))
        if target == len(self.states):
            self.states.append((text, after))
            self.moves.append({})
            self.stops.append({})
        self.moves[state][symbol] = target, change
        return target, change

    def count(self, word: str) -> int:
        state = total = 0
        for symbol in word[:-1]:
            state, change = self.moves[state].get(symbol) or self._move(state, symbol)
            total += change
        if (change := self.stops[state].get(word[-1])) is None:
            change = self.stops[state][word[-1]] = self._last_token(state, word[-1], END)[1]
        if len(self.states) > KNOWN_STATES:
            self.reset()
        return total + change


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return [chr(b) if b in set(plain) else chr(256 + others.index(b)) for b in range(256)]


def token_counter(definition: str) -> Callable[[str | None], int]:
    """A function that counts the tokens of a text, from a tokenizer's JSON definition."""
    import regex
    from tokenizers import Tokenizer
    parts = json.loads(definition)
    normalise = Tokenizer.from_str(definition).normalizer.normalize_str
    words = regex.compile(next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
    special = regex.compile("|".join(regex.escape(token["content"]) for token in parts["added_tokens"]))
    transducer = CountingTransducer(parts["model"]["vocab"], [tuple(m) for m in parts["model"]["merges"]])
    characters = byte_characters()

    class Known(dict):
        def __missing__(self, word: str) -> int:
            if len(self) > KNOWN_WORDS:
                self.clear()
            self[word] = total = transducer.count("".join([characters[b] for b in word.encode()]))
            return total

    known = Known()

    def normalised(part: str) -> str:
        """As the definition asks; for Latin-1 texts that is lower case, as white space never joins a word."""
        try:
            part.encode("latin-1")
        except UnicodeEncodeError:
            return normalise(part)
        return part.lower()

    def closed(text: str) -> int:
        return sum(map(known.__getitem__, words.findall(text)))

    def chunk_map(chunk: str) -> tuple[str, int | None, str]:
        """Open word, tokens of the closed words, open word; without a space, one open word alone."""
        first, last = chunk.find(" "), chunk.rfind(" ")
        return (chunk, None, "") if first < 0 else (chunk[:first], closed(chunk[first:last]), chunk[last:])

    def compose(a: tuple, b: tuple) -> tuple:
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + closed(a[2] + b[0]) + b[1], b[2]

    def count(text: str | None) -> int:
        total = 0
        for part in special.split(text or ""):
            part = normalised(part)
            maps = [chunk_map(part[i:i + CHUNK_CHARS]) for i in range(0, len(part), CHUNK_CHARS)] or [("", None, "")]
            while len(maps) > 1:
                maps = [compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
            head, inner, tail = maps[0]
            total += closed(head) + (inner or 0) + closed(tail)
        return total + len(special.findall(text or ""))

    return count


def token_count(text: Column, definition: str) -> Column:
    """The number of tokens of a text; 0 for null."""
    @F.arrow_udf(T.LongType())
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = token_counter(definition)
        for texts in batches:
            yield pa.array([count(text.as_py()) for text in texts], pa.int64())
    return counts(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Tokens are those of the ``tokenizers`` library without added begin or end tokens;
    special tokens written in a text count as one each.  Null counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"))
            .withColumn("n_tokens", token_count(F.col(text), definition)).withColumn("over_limit", F.col("n_tokens") > limit))
