"""Licences of texts by sentence rules.

A text is cut into sentences; each is normalised and looked up among known licence
sentences.  What remains is a short sequence of sentence identifiers, which ordered rules
turn into licences: a rule takes the sentences it names, in order and side by side, so the
long rules come first and what they took is gone for the shorter ones.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

# Licence -> the names that sentences give it.
NAMES = {
    "MIT": ["the MIT License", "the MIT Licence", "MIT License", "MIT"],
    "ISC": ["the ISC License", "ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache License 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License", "BSD-3-Clause"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"],
    "EPL-2.0": ["the Eclipse Public License, Version 2.0", "the Eclipse Public License 2.0", "EPL-2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0", "BSL-1.0"],
    "Zlib": ["the zlib License", "Zlib"],
    "Unlicense": ["the Unlicense"],
} | {
    f"{short}-{version}": [f"the GNU {kind}General Public License, version {version}", f"the GNU {kind}General Public License v{version}",
                           f"the GNU {kind}General Public License version {version}", f"the {short} v{version}", f"{short}-{version}",
                           *(f"{short}-{version if '.' in version else version + '.0'}{later}" for later in ("", "-only", "-or-later"))]
    for short, kind, versions in (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",)))
    for version in versions
} | {
    f"CC-{terms}-{version}": [f"CC {terms} {version}", f"CC-{terms}-{version}", f"a Creative Commons {words} {version} International License"]
    for terms, words in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                         ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                         ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
    for version in ("2.0", "2.5", "3.0", "4.0")
} | {"CC0-1.0": ["CC0 1.0", "CC0-1.0", "the Creative Commons Zero License"]}

# Sentences that name a licence outright.
NAMING = ("Licensed under {}.", "Released under {}.", "Distributed under {}.", "Published under {}.", "Available under {}.",
          "This work is licensed under {}.", "This project is licensed under {}.", "This software is licensed under {}.",
          "This file is licensed under {}.", "This program is licensed under {}.", "SPDX-License-Identifier: {}", "License: {}")

# Licence -> sentences of its standard notice for the head of a file; what stands before "you can" varies.
NOTICES = {
    f"{short}-{version}": [f"you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the "
                           f"Free Software Foundation, {terms}." for terms in (
                               f"either version {version} of the License, or (at your option) any later version", f"version {version} of the License", f"version {version}")]
    for short, kind, versions in (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",)))
    for version in versions
} | {
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-2.0": [f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {version} which {place}"
                for version in ("2.0", "v2.0", "v. 2.0") for place in (
                    "is available at https://www.eclipse.org/legal/epl-2.0", "is available at http://www.eclipse.org/legal/epl-2.0",
                    "accompanies this distribution, and is available at https://www.eclipse.org/legal/epl-2.0")],
}

# Identifier -> sentence of a licence's own text.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
}

# Rules in order: sentence identifiers side by side -> licence.
RULES = [
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("apache-grant", "apache-copy"), "Apache-2.0"),
    (("apache-grant",), "Apache-2.0"),
    (("mit-grant",), "MIT"),
    (("isc-grant",), "ISC"),
    (("zlib-grant",), "Zlib"),
    (("unlicense-grant",), "Unlicense"),
]
GAP = r"[^\p{L}\p{N}]+"


def _openings(sentences: list[str]) -> str:
    return "|".join(sorted({GAP.join(re.findall(r"[a-z0-9]+", s.lower())[:2]) for s in sentences}))


# How a known sentence begins, after any list mark; what begins otherwise is not looked up.
OPENING = rf"(?i)(?:{GAP})?(?:(?:\d+|[a-c]){GAP})?(?:{_openings([*SENTENCES.values(), *(s for notice in NOTICES.values() for s in notice), *(form.format('') for form in NAMING)])})"
# A colon ends a sentence unless it stands between "License" and a licence's name.
NAMED = "|".join(sorted({re.sub(r"[^A-Za-z0-9]+", lambda _: GAP, name) for names in NAMES.values() for name in names}))
COLON = rf"(?!(?<=licen[sc]e:|license-identifier:)\s+(?:{NAMED}))"
# A full stop inside a name ("Example Inc. nor the names") or a version ("v. 2.0") does not end one either.
STOP = rf"(?<!\sv\.)(?!\s+(?-i:nor)\b){COLON}"
SENTENCE = rf"(?i)\n[\s*#/]*\n|(?<=[.:!?]|is free software[;,]){STOP}\s+"
LINE = rf"(?i)(?<!license:|identifier:)\n|(?<=[.;:!?]){STOP}\s+"


def normalised(sentence: Column) -> Column:
    """Lower case, letters and digits only, one space between words; list marks at the start go.

    Where a sentence names the owner of the software, any name counts as "the copyright holder".
    """
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    words = F.regexp_replace(words, r"^(?:\d+|[a-c]) (?=redistribution|neither)", "")
    return F.regexp_replace(words, "^neither the names? (?:of )?.+ nor the names of (?:its|their|other) contributors may",
                            "neither the name of the copyright holder nor the names of its contributors may")


def _known(docs: DataFrame) -> Column:
    """A map from normalised sentence to identifier, as one constant."""
    sentences = [(text, name) for name, text in SENTENCES.items()]
    sentences += [(form.format(name), f"names-{licence}") for licence, names in NAMES.items() for name in names for form in NAMING]
    sentences += [(text, f"names-{licence}") for licence, notice in NOTICES.items() for text in notice]
    rows = docs.sparkSession.createDataFrame(sentences, "sentence string, id string").select(normalised(F.col("sentence")), "id").collect()
    return F.create_map(*(F.lit(x) for pair in dict(map(tuple, rows)).items() for x in pair))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``licence_sentences`` (identifiers in the order of the text) and ``licences`` (sorted, once each).

    Null, empty and licence-free texts get two empty arrays; every row stays.
    """
    known = _known(docs)

    def looked_up(part: Column) -> Column:
        return F.when(part.rlike("^" + OPENING), F.element_at(known, normalised(part)))

    def identifiers(parts: Column, otherwise=None) -> Column:
        """Of each part its identifier, or else what ``otherwise`` finds inside it."""
        pairs = F.transform(parts, lambda s: F.struct(s.alias("part"), looked_up(s).alias("id")))
        if otherwise is None:
            return F.filter(F.transform(pairs, lambda p: p["id"]), lambda i: i.isNotNull())
        return F.flatten(F.transform(pairs, lambda p: F.when(p["id"].isNotNull(), F.array(p["id"])).otherwise(otherwise(p["part"]))))

    none = F.array().cast("array<string>")
    # A sentence may run over lines, also below a line without a full stop, or fill a line of its own.
    by_line = lambda part: identifiers(F.split(part, LINE))
    below = lambda part: F.when(part.rlike(r"[\n;]"), identifiers(F.split(part, rf"\n(?={OPENING})", 2), by_line)).otherwise(none)
    found = identifiers(F.split(F.col(text), SENTENCE), below)
    sequence = F.concat(F.lit(" "), F.array_join("licence_sentences", "  "), F.lit(" "))
    state = F.struct(sequence.alias("rest"), none.alias("found"))
    rules = F.array(*(F.struct(F.lit(" " + "  ".join(ids) + " ").alias("ids"), F.lit(licence).alias("licence")) for ids, licence in RULES))
    by_rule = F.aggregate(rules, state, lambda s, r: F.when(
        F.contains(s["rest"], r["ids"]),
        F.struct(F.replace(s["rest"], r["ids"], F.lit(" ")).alias("rest"), F.array_append(s["found"], r["licence"]).alias("found"))).otherwise(s),
        lambda s: s["found"])
    named = F.transform(F.filter("licence_sentences", lambda i: i.startswith("names-")), lambda i: F.substring(i, 7, 99))
    return (docs.withColumn("licence_sentences", F.coalesce(found, none))
            .withColumn("licences", F.when(F.size("licence_sentences") == 0, none).otherwise(F.array_sort(F.array_union(named, by_rule)))))
