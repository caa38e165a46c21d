"""Licence scan by sentence rules.

A text is normalised to lower-case letters and digits, with marks where lines and sentences end. Known
licence sentences are found in it from one mark to another, however their lines are wrapped and whatever
comment signs stand before them. Each gets its identifier, any other line or sentence none. The sequence
of identifiers of a document is then matched against ``RULES`` in their order: a rule names the
identifiers that must follow one another, and what a rule has matched is not offered to later
ones. Longer wordings therefore stand before the short notices that they contain.

Defined cases: a NULL or empty text, and one without licence sentences, has no licences. A licence
that is stated twice is reported once, with the number of times.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.text import full_text, once

# Identifier -> wording of one sentence of a public licence text or notice.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                     "in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                 "or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
                    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission.",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                  "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                  "option) any later version.",
    "gpl2-only-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                       "General Public License version 2 as published by the Free Software Foundation.",
    "agpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                  "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                  "(at your option) any later version.",
    "lgpl21-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                    "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                    "(at your option) any later version.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                   "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
                  "to alter it and redistribute it freely, subject to the following restrictions:",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
}

# Licences that files name by a tag line: "SPDX-License-Identifier: MIT".
TAGGED = ("MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later",
          "AGPL-3.0-or-later", "LGPL-2.1-or-later", "ISC", "MPL-2.0", "Zlib", "Unlicense")
SENTENCES |= {f"tag-{name}": f"SPDX-License-Identifier: {name}" for name in TAGGED}

# Every known sentence has one of these; a text with none of them is not cut into sentences.
CUES = ("licen", "software", "copyright", "warrant", "redistribut")

# Licence -> sentences in order. Earlier rules win.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl-grant", "gpl-warranty")),
    ("GPL-3.0-or-later", ("gpl-grant",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("Apache-2.0", ("apache-header", "apache-copy")),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("GPL-2.0-or-later", ("gpl2-grant", "gpl-warranty")),
    ("GPL-2.0-or-later", ("gpl2-grant",)),
    ("GPL-2.0-only", ("gpl2-only-grant", "gpl-warranty")),
    ("GPL-2.0-only", ("gpl2-only-grant",)),
    ("AGPL-3.0-or-later", ("agpl-grant", "gpl-warranty")),
    ("AGPL-3.0-or-later", ("agpl-grant",)),
    ("LGPL-2.1-or-later", ("lgpl21-grant",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-2",)),
    ("MPL-2.0", ("mpl-header",)),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense",)),
    *[(name, (f"tag-{name}",)) for name in TAGGED],
)

# A sentence ends after . ! ? : before white space, and before a list mark such as "a)". Blank lines end it too.
STOP = "(?<=[.!?:])[ \\t-\\r]+"
SENTENCE_END = f"(?:{STOP}|\\n|^)[^\\p{{L}}\\p{{N}}\\n]*(?:[0-9]{{1,2}}|[A-Za-z])\\)[ \\t]+|{STOP}"


def normalised(sentence: Column) -> Column:
    return F.regexp_replace(F.lower(sentence), "[^\\p{L}\\p{N}]+", "")


def wrapped(wording: str) -> str:
    """A pattern for a normalised sentence that may have a line break between any two words."""
    parts = re.split(r"([\W_]+)", wording.lower().strip(" .:"))
    return "".join(("\\n*" if re.search(r"[.!?:]\s", part) else "\\n?") if i % 2 else part for i, part in enumerate(parts))


def sentence_ids(text: Column, sentences: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the known licence sentences of a text, in order; "" where other sentences stand between."""
    names = F.array(F.lit(""), *[F.lit(name) for name in sentences])
    known = F.array(*[F.xxhash64(normalised(F.lit(wording))) for wording in sentences.values()])
    # Longest first: a notice may be the first line of a longer wording. List marks such as "1." are no sentences.
    wordings = "|".join(wrapped(wording) for wording in sorted(sentences.values(), key=len, reverse=True))
    marked = F.regexp_replace(F.lower(F.regexp_replace(full_text(text), SENTENCE_END, "\n\n")), "[^\\p{L}\\p{N}\\n]+", "")
    return F.transform(F.regexp_extract_all(marked, F.lit(f"(?m)^(?:{wordings})$|^[^\\n]{{3,}}$"), F.lit(0)),
                       lambda s: F.get(names, F.array_position(known, F.xxhash64(F.replace(s, F.lit("\n"), F.lit("")))).cast("int")))


def scan_licences(docs: DataFrame, text: str = "text", rules=RULES, sentences: dict[str, str] = SENTENCES,
                  cues: tuple[str, ...] = CUES) -> DataFrame:
    """Every input row with ``licence_sentences`` (identifiers) and ``licences`` (name and times stated, by rule order)."""
    stated = "array<struct<licence:string,times:int>>"
    table = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit("|" + "||".join(ids) + "|").alias("wanted")) for name, ids in rules])
    # "|a||b||c|": a rule's sequence is a substring, and taking it out leaves a bar between what stood around it.
    sequence = F.concat(F.lit("|"), F.array_join("__ids", "||"), F.lit("|"))

    def match(state: Column, rule: Column) -> Column:
        rest = F.replace(state.left, rule.wanted, F.lit("|"))
        times = ((F.length(state.left) - F.length(rest)) / (F.length(rule.wanted) - 1)).cast("int")
        return F.when(F.contains(state.left, rule.wanted), F.struct(
            rest.alias("left"), F.concat(state.found, F.array(F.struct(rule.licence.alias("licence"), times.alias("times")))).alias("found"))
        ).otherwise(state)

    matched = F.aggregate(table, F.struct(sequence.alias("left"), F.array().cast(stated).alias("found")), match, lambda state: state.found)
    hinted = reduce(or_, [F.contains(F.lower(full_text(F.col(text))), F.lit(cue)) for cue in cues])
    ids = F.when(hinted, sentence_ids(F.col(text), sentences)).otherwise(F.array().cast("array<string>"))
    return (docs.withColumn("__ids", once(ids))
            .withColumn("licence_sentences", F.array_remove("__ids", ""))
            .withColumn("licences", F.when(F.size("licence_sentences") == 0, F.array().cast(stated)).otherwise(matched))
            .drop("__ids"))
