"""Aligned tokens against whole texts given to both tokenizers."""

import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from unitlens.llm.token_alignment import align_texts, common_ends, link_counts, rate_links

TEXTS = ["plain words, plain words", " two  spaces\n\n new lines \t tab ", "don't re-do 12345 x=f(a)[0]; naïve 漢字 😀", None, "", " ", "a",
         "<|endoftext|> <s> </s> <unk> <0x41> [0]", "a ▁ sign of the pieces", "x" * 3000 + " " + "ab " * 500, "word word wide \x1c odd \x00 zero",
         "trailing space ", "plain words, plain words"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(text, a, b):
    """Groups of the whole text in one piece, by comparing all ends."""
    if not text:
        return []
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    letters = {c: i for i, c in enumerate([chr(x) if 33 <= x < 127 or 161 <= x < 173 or x > 173 else None for x in range(256)]) if c}
    letters |= {chr(256 + n): x for n, x in enumerate(x for x in range(256) if chr(x) not in letters)}
    a_parts = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if b"".join(a_parts) != (" " + text).encode() or b"".join(b_parts) != (" " + text).encode():
        return []
    a_ends = [len(b"".join(a_parts[:i + 1])) for i in range(len(a_parts))]
    b_ends = [len(b"".join(b_parts[:i + 1])) for i in range(len(b_parts))]
    groups, last = [], 0
    for end in [e for e in a_ends if e in b_ends]:
        groups.append(([i for i, e in zip(a_ids, a_ends) if last < e <= end], [i for i, e in zip(b_ids, b_ends) if last < e <= end]))
        last = end
    return groups


def test_common_ends_of_two_spellings():
    assert common_ends([2, 1, 2], [3, 1, 1]) == ([3, 5], [2, 3], [1, 3])


def test_alignment_matches_whole_texts(spark, files):
    a, b = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    docs = spark.createDataFrame([(i, text, "old", 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, alignment string, links int")
    aligned = align_texts(docs, *files)
    assert aligned.columns == ["doc_id", "text", "links", "alignment"] and align_texts(docs.limit(0), *files).count() == 0
    expected = {i: brute_force(text, a, b) for i, text in enumerate(TEXTS)}
    assert [i for i, text in enumerate(TEXTS) if text and not expected[i]] == [8]  # the sign stands for a space
    for row in aligned.collect():
        groups, found = expected[row.doc_id], row.alignment
        assert found.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert (found.n_a, found.n_b, found.n_groups) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups))
    links = aligned.select("doc_id", "alignment.links")
    counts = link_counts(links)
    all_links = Counter((x[-1], y[-1]) for groups in expected.values() for x, y in groups)
    assert {(r.a_id, r.b_id): r["count"] for r in counts.collect()} == all_links
    for row in rate_links(links, counts).collect():
        own = [(x[-1], y[-1]) for x, y in expected[row.doc_id]]
        best = [link for link in own if all_links[link] == max(n for other, n in all_links.items() if other[1] == link[1])]
        assert tuple(row.rating) == (len(own), len(best), sum(all_links[link] for link in own))
