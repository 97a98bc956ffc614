"""Licence scans by sentence rules, in DataFrame functions alone.

A text is cut into pieces of lower-case words at stops and line ends. Known
sentences, which may be wrapped over several pieces, become identifiers. A licence
is found where the identifiers hold the sequence of one of its rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.corpus import documents

# Sentences of common licence texts and file headers, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
                 "this software and associated documentation files (the \"Software\"), to deal in "
                 "the Software without restriction, including without limitation the rights to "
                 "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
                 "the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all "
                  "copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose "
                 "with or without fee is hereby granted, provided that the above copyright notice "
                 "and this permission notice appear in all copies.",
    "bsd-intro": "Redistribution and use in source and binary forms, with or without modification, "
                 "are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this "
                  "list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this "
                  "list of conditions and the following disclaimer in the documentation and/or "
                  "other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may "
                 "be used to endorse or promote products derived from this software without "
                 "specific prior written permission.",
    "apache-terms": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "gpl-either": "This program is free software: you can redistribute it and/or modify it under "
                  "the terms of the GNU General Public License as published by the Free Software "
                  "Foundation, either version 3 of the License, or (at your option) any later "
                  "version.",
    "gpl2-either": "This program is free software; you can redistribute it and/or modify it under "
                   "the terms of the GNU General Public License as published by the Free Software "
                   "Foundation; either version 2 of the License, or (at your option) any later "
                   "version.",
    "lgpl2-either": "This library is free software; you can redistribute it and/or modify it under "
                    "the terms of the GNU Lesser General Public License as published by the Free "
                    "Software Foundation; either version 2.1 of the License, or (at your option) "
                    "any later version.",
    "lgpl-either": "This program is free software: you can redistribute it and/or modify it under "
                   "the terms of the GNU Lesser General Public License as published by the Free "
                   "Software Foundation, either version 3 of the License, or (at your option) any "
                   "later version.",
    "agpl-either": "This program is free software: you can redistribute it and/or modify it under "
                   "the terms of the GNU Affero General Public License as published by the Free "
                   "Software Foundation, either version 3 of the License, or (at your option) any "
                   "later version.",
    "epl-terms": "This program and the accompanying materials are made available under the terms "
                 "of the Eclipse Public License 2.0 which is available at "
                 "https://www.eclipse.org/legal/epl-2.0/",
    "boost-terms": "Distributed under the Boost Software License, Version 1.0.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, "
                 "v. 2.0.",
    "mpl-terms-short": "This Source Code Form is subject to the terms of the Mozilla Public "
                       "License, v2.0.",
}

# Identifier sequences in the order in which a text must have them.
RULES = {
    "MIT": [["mit-grant", "mit-notice"]],
    "ISC": [["isc-grant"]],
    "BSD-2-Clause": [["bsd-intro", "bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd-intro", "bsd-source", "bsd-binary", "bsd-names"]],
    "Apache-2.0": [["apache-terms", "apache-use"]],
    "GPL-3.0-or-later": [["gpl-either"]],
    "GPL-2.0-or-later": [["gpl2-either"]],
    "LGPL-2.1-or-later": [["lgpl2-either"]],
    "LGPL-3.0-or-later": [["lgpl-either"]],
    "AGPL-3.0-or-later": [["agpl-either"]],
    "EPL-2.0": [["epl-terms"]],
    "BSL-1.0": [["boost-terms"]],
    "Unlicense": [["public-domain"]],
    "MPL-2.0": [["mpl-terms"], ["mpl-terms-short"]],
}

# One-sentence notices are a lead followed by a licence's name.
LEADS = ("Licensed under", "Released under", "Distributed under", "Available under",
         "This work is licensed under", "This software is licensed under",
         "This project is licensed under", "This document is licensed under")
NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "GPL-2.0-only": ("the GNU General Public License, version 2",),
    "GPL-2.0-or-later": ("the GNU General Public License, version 2 or later",),
    "GPL-3.0-or-later": ("the GNU General Public License, version 3 or later",),
    "GPL-3.0-only": ("the GNU General Public License, version 3",),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
}

# Where a known sentence speaks of the copyright holder, a licence text may have a name.
HOLDER = (r"(neither[ \n]the[ \n]name[ \n]of)[ \n](?:[a-z0-9]++[ \n]){1,20}?"
          r"(nor[ \n]the[ \n]names[ \n]of)", "$1 the copyright holder $2")

# A line end after which the sentence goes on: no stop before it, lower case behind it or
# behind the comment mark of the next line.
WRAP = r"\n(?<=[^\s.!?;:][^\S\n]{0,99}\n)[^\S\n]*+(?:(?:#|\*|//|--|;|%)++[^\S\n]*+)?(?=[a-z])"
# Elsewhere a sentence may end at a stop before white space and at a line end.
STOP = r"[.!?;:]\s"


def pieces(text: Column) -> Column:
    """Lower-case words parted by spaces, with a line feed before and after each piece that may be
    a sentence or a part of one."""
    lines = F.regexp_replace(F.regexp_replace(text, WRAP, " "), STOP, "\n")
    words = F.regexp_replace(F.lower(lines), r"[^a-z0-9\n]+", " ")
    return F.regexp_replace(F.concat(F.lit("\n"), words, F.lit("\n")), r" ?\n[ \n]*", "\n")


def words_of(sentence: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", sentence.lower()))


def known_sentences() -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    """Identifiers by sentence, and the ordered rules: (licence, identifiers)."""
    found = {text: key for key, text in SENTENCES.items()}
    rules = [(licence, rule) for licence, many in RULES.items() for rule in many]
    for licence, names in NAMES.items():
        rules.append((licence, [f"notice-{licence}"]))
        found |= {f"{lead} {name}.": f"notice-{licence}" for lead in LEADS for name in names}
    return found, rules


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in its order; none for a null text.

    A known sentence may run over several pieces, but starts and ends where a piece does.
    """
    found = {words_of(sentence): key for sentence, key in known_sentences()[0].items()}
    longest_first = sorted(found, key=len, reverse=True)
    pattern = r"\n(" + "|".join(s.replace(" ", r"[ \n]") for s in longest_first) + r")(?=\n)"
    by_sentence = F.create_map(*[F.lit(x) for pair in found.items() for x in pair])
    ids = F.transform(F.regexp_extract_all(F.regexp_replace(pieces(text), *HOLDER),
                                           F.lit(pattern), 1),
                      lambda s: by_sentence[F.translate(s, "\n", " ")])
    # A text with none of the known sentences' longest words has none of the sentences.
    lower, worth = F.lower(text), F.lit(False)
    for word in sorted({max(s.split(), key=len) for s in found}):
        worth = worth | lower.contains(word)
    return F.when(worth, ids).otherwise(F.array().cast("array<string>"))


def licences(ids: Column) -> Column:
    """Licences with a rule whose identifiers follow each other in ``ids``; the longest rule of
    those that start alike wins."""
    _, rules = known_sentences()
    line = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    hits = []
    for licence, rule in rules:
        hit = line.contains(f" {' '.join(rule)} ")
        for _, longer in rules:
            if len(longer) > len(rule) and longer[:len(rule)] == rule:
                hit = F.replace(line, F.lit(f" {' '.join(longer)} "), F.lit(" ")) \
                    .contains(f" {' '.join(rule)} ")
        hits.append(F.when(hit, licence))
    return F.array_distinct(F.array_compact(F.array(*hits)))


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, the known sentences and the licences of every row of ``docs`` (doc_id, text)."""
    found = docs.select("doc_id", F.coalesce(sentence_ids(F.col("text")),
                                             F.array().cast("array<string>")).alias("sentences"))
    return found.select("doc_id", "sentences", licences(F.col("sentences")).alias("licences"))


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or granted in every document; most have none."""
    return scan(documents(spark, base_dir))
