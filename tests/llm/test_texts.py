"""Text operators on small tables built here, against brute-force versions; all personal data is made up."""

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from unitlens.llm import (license_scan, near_duplicates, ngram_scores, piece_sampling, pseudonyms, quality_ledger,
                          sharding, source_mixing, token_counts)

ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one"), (None, "null key"), (6, "x" * 5000), (7, "é漢字 😀 ▁ \x00")]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very long and repeated texts, a null key, and columns named like outputs."""
    return spark.createDataFrame([(k, t, "s", 1) for k, t in ODD], "doc_id long, text string, source string, kept int")


def variants(seed: int = 3) -> list[tuple[int, str]]:
    """Texts in families: copies of a base with more and more words changed."""
    draw = random.Random(seed)
    rows = []
    for family in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(60)]
        for changes in (0, 0, 1, 2, 4, 9):
            words = list(base)
            for _ in range(changes):
                words[draw.randrange(60)] = f"v{draw.randrange(9999)}"
            rows.append((len(rows), " ".join(words)))
    return rows


def test_measures_and_rules(spark, odd):
    text = "a b c d a b c\nx y\nx y\n# |"
    assert quality_ledger.measure(text) == (13, 13, 2, 4, 1, 6, 0)
    assert quality_ledger.measure(None) == (0,) * 7
    ledger = quality_ledger.rule_ledger(odd)
    assert ledger.count() == len(ODD) and ledger.filter(quality_ledger.passes("2")).count() == 0
    assert {r.rule: r.failing for r in quality_ledger.ablation(ledger, "base").collect()}["short"] == len(ODD)
    good = spark.createDataFrame([(9, " ".join(f"word{i}" for i in range(80)))], "doc_id long, text string")
    assert quality_ledger.keep_good(good).collect() == good.collect()
    assert quality_ledger.keep_good(odd.limit(0)).count() == 0


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_duplicates_match_brute_force(spark, shingle):
    rows = variants()
    sets = {k: set(zip(*[t.split()[i:] for i in range(shingle)])) for k, t in rows}
    root = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=shingle).collect()
    assert {r.key: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(sets[k]), root[k], root[k] == k) for k in sets}


def test_near_duplicates_of_odd_rows(odd):
    found = {r.key: r.component_id for r in near_duplicates.near_duplicates(odd).collect()}
    assert found == {k: 4 if k == 5 else k for k, _ in ODD}
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_shingles_of_odd_texts(monkeypatch):
    """Random letters, white space of all kinds and repeated words; the words of a text are hashed in one call."""
    calls, digest, draw = [], near_duplicates._digest, random.Random(6)
    monkeypatch.setattr(near_duplicates, "_digest", lambda words: calls.append(words) or digest(words))
    texts = ["".join(draw.choices("aAbé漢İ \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\x00", k=draw.randrange(40))) for _ in range(500)]
    codes = {}
    for text in [*texts, "\ud800 a", None, ""]:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        pairs = {tuple(words[i:i + 2]) for i in range(max(len(words) - 1, min(len(words), 1)))}
        hashes = near_duplicates.shingle_hashes(text, 2).tolist()
        assert len(hashes) == len(pairs) and hashes == sorted(hashes)
        codes.setdefault(frozenset(pairs), hashes)
        assert codes[frozenset(pairs)] == hashes
    assert len({tuple(hashes) for hashes in codes.values()}) == len(codes) and len(calls) <= len(texts) + 1


def test_pseudonyms_keep_formats_and_links(spark, odd):
    text = "card 4111 1111 1111 1111, ip 10.2.3.4, born 1987-03-12, call +1 (212) 555-0100, mail a.b@c.example.org"
    rows = spark.createDataFrame([(1, text), (2, "x 4111111111111111 4111111111111112 300.1.1.1")], "doc_id long, text string")
    one, two = (r for r in pseudonyms.pseudonymise_texts(rows, "key", count="n").orderBy("doc_id").collect())
    assert (one.n, two.n) == (5, 1)
    assert two.text.endswith("4111111111111112 300.1.1.1")
    assert one.text[5:24].replace(" ", "") == two.text.split()[1] != "4111111111111111"
    assert pseudonyms.pseudonymise_texts(odd, "key").select("text").collect() == odd.select("text").collect()


def test_date_pseudonyms_are_a_permutation(spark):
    days = spark.range(20000).select(F.date_format(F.expr("date_add(date'1950-01-01', cast(id as int))"), "yyyy-MM-dd").alias("text"))
    assert pseudonyms.pseudonymise_texts(days, "key").filter("to_date(text) is not null").distinct().count() == 20000


def test_mixing_meets_its_target_and_loses_nothing(spark, odd):
    rows = [(i, "some words in a text " * (1 + i % 5), "large" if i % 4 else f"s{i % 12}") for i in range(2000)]
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), entropy=0.9).collect()
    assert {r.doc_id for r in mixed} == set(range(2000))
    tokens = Counter()
    for r in mixed:
        tokens[r.source] += len(r.text.split())
    shares = [n / sum(tokens.values()) for n in tokens.values()]
    assert abs(-sum(p * math.log(p) for p in shares) / math.log(len(shares)) - 0.9) < 0.01
    assert source_mixing.mix_sources(odd).count() == len(ODD)


def test_shards_fit(spark, odd):
    docs = spark.createDataFrame([(i, "x" * (i % 97)) for i in range(3000)], "doc_id long, text string")
    shards = sharding.assign_shards(docs, 1000).groupBy("shard").agg(F.sum("n_bytes").alias("n"), F.max("shard_bytes").alias("told"))
    assert shards.agg(F.sum("n")).first()[0] == sum(i % 97 for i in range(3000))
    assert shards.filter("n > 1000 or n <> told").count() == 0
    assert sharding.assign_shards(odd, 10).count() == len(ODD)


def test_licences(spark, odd):
    parts = license_scan.SENTENCES
    bsd = "/*\n * " + "\n * ".join(parts[i].replace(", ", ",\n * ") for i in ("bsd-grant", "bsd-source", "bsd-binary")) + "\n */"
    texts = ["Words.\nReleased under the MIT License.", bsd, "MIT License\n\n" + parts["mit-grant"] + "\n\n" + parts["mit-notice"], "no licence here"]
    found = license_scan.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.licences for r in found] == [["MIT"], ["BSD-2-Clause"], ["MIT"], []]
    assert license_scan.scan_licences(odd).filter("size(licences) = 0").count() == len(ODD)


def test_token_counts_match_the_library(odd):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    count, draw = token_counts.token_counter(open(file, encoding="utf-8").read()), random.Random(5)
    for letters in ("abcdefghij thereing'sdlmv", "é漢1 \t\n\x1c\xa0—'ll😀ΣİА́_-", "aaab"):
        for _ in range(500):
            text = "".join(draw.choices(letters, k=draw.randrange(40))) + "<|endoftext|>" * (draw.random() < 0.1)
            assert count(text) == len(library.encode(text, add_special_tokens=False).ids), text
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd, file).collect()} == {
        k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in ODD}


def test_sampled_pieces_are_lossless_and_repeatable(odd):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    once = piece_sampling.encode_texts(odd, model)
    assert piece_sampling.decode_texts(once, model).select("text").collect() == odd.select("text").collect()
    again = {r.doc_id: r.pieces for r in piece_sampling.encode_texts(odd.repartition(3), model).collect()}
    assert {r.doc_id: r.pieces for r in once.collect()} == again


def test_scores(spark):
    rows = variants(7) + [(100, None), (101, ""), (102, "Unseen")]
    found = {r.key: r for r in ngram_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    counts = Counter()
    for key, text in rows:
        if zlib.crc32(str(key).encode()) % 7 != 2:
            counts.update(ngram_scores.tokens(text))
    smoothed = counts.total() + len(counts) + 1
    for key, text in rows:
        base = sum(math.log10((counts[t] + 1) / smoothed) for t in ngram_scores.tokens(text))
        assert abs(found[key].base_score - base) < 1e-9 * abs(base) + 1e-9
        assert found[key].train_tokens == counts.total()
    assert all(r.score < 0 for r in found.values())


def test_scores_shuffle_only_packed_texts(spark):
    scored = ngram_scores.score_texts(spark.createDataFrame(variants(7), "doc_id long, text string"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "texts#" in plan and "text#" not in plan


def test_packed_texts_keep_every_row():
    rows = [(key, None if key % 11 == 0 else "é" * (key * 37 % 90), key % 3) for key in range(500)] + [(500, "long " * 400, 1)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("key", "text", "part"), row)) for row in rows[i:i + 70]]) for i in range(0, 501, 70)]
    blocks = [(block.column("part")[0].as_py(), ngram_scores._unpacked_texts(block.column("texts")[0]).to_pylist())
              for block in ngram_scores._pack(1000)(iter(batches))]
    assert sorted((row["key"], row["text"], part) for part, block in blocks for row in block) == rows
    assert all(sum(len((row["text"] or "").encode()) for row in block[:-1]) < 1000 for _, block in blocks)


def test_blocks_number_every_word(monkeypatch):
    """Null, empty and repeated texts among others, numbered a few texts at a time."""
    texts = [None, "", " \t", "One one", "one ONE", *[text for _, text in variants(8)], "é\xa0É \x00", None]
    whole = ngram_scores.Block(pa.chunked_array([texts]))
    monkeypatch.setattr(ngram_scores, "TEXTS_AT_ONCE", 3)
    block = ngram_scores.Block(pa.chunked_array([texts[:7], texts[7:]]))
    words = [word for text in texts for word in ngram_scores.tokens(text)]
    numbers = {}
    assert block.word.tolist() == [numbers.setdefault(word, len(numbers)) for word in words] == whole.word.tolist()
    assert [words[start - 1] for start in block.starts[1:]] == [ngram_scores.END] * (len(texts) - 1) and words[block.starts[-1]] == ngram_scores.END
    assert sorted(block.counts[ngram_scores.WORDS].tolist()) == sorted(Counter(words).values())
    assert all((a == b).all() for a, b in zip(block.keys + block.counts, whole.keys + whole.counts))


def test_scores_know_word_order(spark):
    draw = random.Random(1)
    chain = {f"w{i}": [f"w{draw.randrange(60)}" for _ in range(2)] for i in range(60)}
    rows = []
    for key in range(600):
        words = [f"w{draw.randrange(60)}"]
        while len(words) < 40:
            words.append(draw.choice(chain[words[-1]]))
        rows.append((key, " ".join(words)))
    held_out = [key for key, _ in rows if zlib.crc32(str(key).encode()) % 7 == 2]
    mixed = [key for key in range(600, 1200) if zlib.crc32(str(key).encode()) % 7 == 2][:len(held_out)]
    rows += [(new, " ".join(draw.sample(words := rows[old][1].split(), len(words)))) for old, new in zip(held_out, mixed)]
    found = {r.key: r for r in ngram_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for old, new in zip(held_out, mixed):
        assert abs(found[old].base_score - found[new].base_score) < 1e-6
        assert found[old].score > found[new].score + 10


def test_spelling_keeps_every_context_apart():
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghijklmnopqrst", k=6)) for _ in range(4000)]
    block = ngram_scores.Block(pa.chunked_array([[" ".join(words)]]))
    found = block.evidence(block.counts)
    padded = [" " * 4 + word + " " for word in [*words, ""]]
    runs = Counter(word[i:i + 5] for word in padded for i in range(len(word) - 4))
    contexts = Counter()
    for run, n in runs.items():
        contexts[run[:4]] += n
    assert len(contexts) > 9000
    for run, share in zip(block.runs.tolist(), found.by_order[4]):
        run = run.to_bytes(5, "big").decode()
        assert abs(share - runs[run] / contexts[run[:4]]) < 1e-9


def test_random_strings_score_below_prose(spark):
    """The junk is made up here."""
    draw = random.Random(4)
    words = [a + b + c for a in ("re", "con", "de", "in") for b in ("port", "form", "struct", "tain", "sist") for c in ("", "s", "ed", "ing")]
    rows = [(key, " ".join(draw.choices(words, k=50))) for key in range(400)]
    held_out = [key for key in range(400, 500) if zlib.crc32(str(key).encode()) % 7 == 2]
    rows += [(key, " ".join("".join(draw.choices("bcdfgxzqj0123", k=7)) for _ in range(50))) for key in held_out]
    found = {r.key: r for r in ngram_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prose = min(r.spelled_score for key, r in found.items() if key < 400)
    for key in held_out:
        assert found[key].n_known == 1 and found[key].spelled_score < prose
        assert found[key].known_score > found[key].score > found[key].spelled_score


def test_every_known_licence_sentence_is_found(spark):
    known = [(f"Some words.\n{s}\nMore words", i) for i, s in license_scan.SENTENCES.items()]
    known += [(f"Some words.\n{form.format(name)}\nMore words", f"names-{licence}")
              for licence, names in license_scan.NAMES.items() for name in names for form in license_scan.NAMING]
    found = license_scan.scan_licences(spark.createDataFrame(known, "text string, id string")).collect()
    assert [(r.text, r.licence_sentences) for r in found if r.licence_sentences != [r.id]] == []


def test_licence_sentences_keep_order_and_repeats(spark):
    two = [license_scan.SENTENCES[i] for i in ("bsd-grant", "bsd-source", "bsd-binary")]
    three = [*two, license_scan.SENTENCES["bsd-endorse"]]
    wrapped = [two[0].replace("without ", "without\n"), *two[1:]]
    texts = ["\n".join(two) + "\n\n" + "\n".join(three), "Copyright (c) 2020 X\n" + "\n".join(two), "Copyright (c) 2020 X\n" + "\n".join(wrapped)]
    found = license_scan.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.licences for r in found] == [["BSD-2-Clause", "BSD-3-Clause"], ["BSD-2-Clause"], ["BSD-2-Clause"]]
    assert [len(r.licence_sentences) for r in found] == [7, 3, 3]


def test_one_row_of_each_class_stays(spark):
    base = [f"w{i}" for i in range(60)]
    one, near, other, third = " ".join(base), " ".join(base[:-1] + ["new"]), " ".join(base[::-1]), " ".join(base[::2] * 2)
    rows = [(1, one), (1, one), (2, near), (3, other), (3, third), (4, third), (None, third), (None, "a b c"), (None, "a b c"), (None, "d e f"),
            (5, ""), (5, ""), (None, None), (None, None)]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, left)) == Counter([(1, one), (3, other), (3, third), (None, "a b c"), (None, "d e f"), (5, ""), (5, ""), (None, None), (None, None)])


def test_mixed_documents_come_in_the_order_of_their_passes(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "small" if i % 10 == 0 else "large") for i in range(200)], "doc_id long, text string, source string")
    order = [r.doc_id for r in corpus_pipeline.mix(spark, docs, "").collect()]
    placed = source_mixing.mix_sources(docs).collect()
    assert len(order) > 200 and max(r.mix_pass for r in placed) > 0
    assert order == [r.doc_id for r in sorted(placed, key=lambda r: (r.mix_pass, r.mix_block, r.mix_row))]


def test_sharding_and_mixing_take_any_column_names(spark):
    columns = ["text", "source", "hash", "depth", "prefix", "entry", "doc", "bytes", "n_bytes", "shard", "passes", "block"]
    docs = spark.createDataFrame([(f"text {i}", f"s{i % 2}", *[i] * 10) for i in range(40)], columns)
    shards = sharding.assign_shards(docs, 40)
    assert [c for c in shards.columns if c not in ("n_bytes", "shard", "shard_bytes")] == [c for c in columns if c not in ("n_bytes", "shard")]
    assert shards.select("hash", "depth").exceptAll(docs.select("hash", "depth")).count() == 0 and shards.count() == 40
    assert sharding.assign_shards(docs.limit(0)).count() == 0
    again = source_mixing.mix_sources(source_mixing.mix_sources(docs))
    assert len(set(again.columns)) == len(again.columns) and again.select("text").distinct().count() == 40


def test_standard_licence_notices_are_found(spark):
    parts = license_scan.SENTENCES
    bsd = "\n".join(parts[i] for i in ("bsd-grant", "bsd-source", "bsd-binary"))
    endorse = parts["bsd-endorse"]
    gnu = ("# {} you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n"
           "# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.\n#\n# It comes without warranty.")
    texts = {
        bsd + "\n" + endorse.replace("the copyright holder", "Example Inc."): "BSD-3-Clause",  # names made up for the test
        bsd + "\n3. " + endorse.replace("the copyright holder", "the University of\n   Somewhere"): "BSD-3-Clause",
        gnu.format("This program is free software:", "", ",", "3"): "GPL-3",
        gnu.format("Tool X is free software;", "", ";", "2"): "GPL-2",
        gnu.format("This library is free software;", "Lesser ", ";", "2.1"): "LGPL-2.1",
        gnu.format("This program is free software:", "Affero ", ",", "3"): "AGPL-3",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
        " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */": "MPL-2.0",
        " * This program and the accompanying materials are made\n * available under the terms of the Eclipse Public License 2.0\n"
        " * which is available at https://www.eclipse.org/legal/epl-2.0/\n *\n * SPDX: none": "EPL-2.0",
        "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)": "BSL-1.0",
        "This software is provided 'as-is', without any warranty.\n\n" + parts["zlib-grant"] + "\n\n1. The origin must not be misrepresented.": "Zlib",
        "SPDX-License-Identifier: BSL-1.0": "BSL-1.0",
        "// SPDX-License-Identifier: GPL-3.0-or-later\nint main() {}": "GPL-3",
    }
    found = {r.text: r.licences for r in license_scan.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert found == {text: [licence] for text, licence in texts.items()}


def test_phone_pseudonyms_are_phone_numbers(spark):
    numbers = [f"{200 + i % 800}-{i % 900 + 100}-{i:04d}" for i in range(4000)]
    rows = pseudonyms.pseudonymise_texts(spark.createDataFrame([(n,) for n in numbers], "text string"), "key").collect()
    assert len({r.text for r in rows}) == len(numbers) and not {r.text for r in rows} & set(numbers)
    assert all(re.fullmatch(pseudonyms.PATTERNS["phone"], r.text) for r in rows)
    # The same number in brackets gets the same digits; one with an impossible area code stays of its kind.
    pair = spark.createDataFrame([("234-567-8901",), ("(234) 567-8901",), ("(034) 567-8901",)], "text string")
    plain, bracketed, other = (re.sub(r"\D", "", r.text) for r in pseudonyms.pseudonymise_texts(pair, "key").collect())
    assert plain == bracketed and other[0] in "01"


def test_pseudonym_key_comes_from_the_session(spark):
    assert pseudonyms.session_key(spark) != pseudonyms.session_key(spark)
    spark.conf.set(pseudonyms.KEY_SETTING, "made up for the test")
    assert pseudonyms.session_key(spark) == "made up for the test"
    spark.conf.unset(pseudonyms.KEY_SETTING)
