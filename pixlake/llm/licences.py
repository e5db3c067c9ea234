"""Licence scan: which licences a text carries, recognised by its sentences.

A text is split into sentences, each normalised to lower-case words. Known licence sentences become identifiers, and
a licence is found where the identifiers of its rule stand in order, with no other known sentence between them. Unknown
sentences between them don't matter. Comment markers before the lines, such as ``*``, ``#`` or ``//``,
don't matter either. All steps are array functions on the row itself, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixlake.sources.tables import read_table

#: Identifier -> sentence of public licence texts and notices, normalised.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-notice-2": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-notice-2": "licensed under the apache license version 2 0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-program": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-program": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl3-version": "either version 3 of the license or at your option any later version",
    "gpl3-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-version": "either version 2 of the license or at your option any later version",
    "gpl2-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-work": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc-by-sa-work": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-nc-work": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
}

#: Licence -> sequences of identifiers, each of which shows it.
RULES = {
    "MIT": [["mit-notice"], ["mit-notice-2"], ["mit-grant", "mit-condition"]],
    "ISC": [["isc-grant"]],
    "Apache-2.0": [["apache-notice"], ["apache-notice-2", "apache-use"]],
    "GPL-3.0": [["gpl3-notice"], ["gpl-program"], ["gpl3-terms"], ["gpl-terms", "gpl3-version"]],
    "GPL-2.0": [["gpl2-program"], ["gpl2-terms"], ["gpl-terms", "gpl2-version"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]],
    "MPL-2.0": [["mpl-notice"]],
    "CC-BY-4.0": [["cc-by-notice"], ["cc-by-work"]],
    "CC-BY-SA-4.0": [["cc-by-sa-notice"], ["cc-by-sa-work"]],
    "CC-BY-NC-4.0": [["cc-by-nc-notice"], ["cc-by-nc-work"]],
    "Unlicense": [["unlicense-grant"]],
}

#: Comment markers that would end a sentence or count as its words; normalising drops the others.
COMMENT = r"(?m)^[ \t]*(?:[.:;!]+(?=\s)|(?:REM|rem|dnl)\b)"
#: A sentence ends at a colon, semicolon or stop before white space, but not within "v. 2", and at a line without words.
SENTENCE_END = r"[.:;!?]+(?=\s|$)(?!(?<=\b[vV]\.)\W+\d)|\n[^\p{L}\p{N}\n]*\n"
#: Where a sentence without a stop may end: before a list item, or with its line.
WEAK_ENDS = [r"\n\s*(?=[-*#]|\d+[.)])", r"\n"]


def known_sentences(text: str | Column, sentences: dict[str, str]) -> Column:
    """Identifiers of a text's known sentences, in order. A line that is one sentence counts as well as one over several lines."""
    normal = lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " "))
    known = F.array(*(F.lit(s) for s in sentences.values()))
    names = F.array(*(F.lit(s) for s in sentences))
    # Only sentences with a word that licences use are normalised; the others can't be known.
    parts = F.filter(F.split(F.regexp_replace(text, COMMENT, ""), SENTENCE_END), lambda s: s.rlike(_common_words(sentences)))
    # The marks of list items also stand before the lines of comments, so they only divide what isn't one known sentence.
    divided = lambda end: lambda s: F.when(F.array_contains(known, normal(s)), F.array(s)).otherwise(F.split(s, end))
    for end in WEAK_ENDS:
        parts = F.flatten(F.transform(parts, divided(end)))
    places = F.filter(F.transform(parts, lambda s: F.array_position(known, normal(s))), lambda at: at > 0)
    return F.coalesce(F.transform(places, lambda at: F.element_at(names, at.cast("int"))), F.array().cast("array<string>"))


def _common_words(sentences: dict[str, str]) -> str:
    """Pattern of a few words such that every known sentence has one of them."""
    left, chosen = [set(s.split()) for s in sentences.values()], []
    while left:
        words = sorted({w for s in left for w in s if len(w) > 4 or all(len(x) <= 4 for x in s)})
        chosen.append(max(words, key=lambda w: (sum(w in s for s in left), len(w))))
        left = [s for s in left if chosen[-1] not in s]
    return rf"(?i)\b({'|'.join(chosen)})\b"


def find_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: dict[str, list[list[str]]] = RULES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, sentence_ids, licences`` (sorted). NULL and unlicensed texts have empty arrays."""
    joined = F.concat(F.lit("|"), F.array_join("sentence_ids", "||"), F.lit("|"))
    marks = {name: [f"|{'||'.join(way)}|" for way in ways] for name, ways in sorted(rules.items())}

    def stands(mark: str) -> Column:
        """Whether a sequence stands there by itself, not only as part of another licence's longer one."""
        rest = joined
        for longer in sorted({m for ms in marks.values() for m in ms if mark in m and m != mark}, key=len, reverse=True):
            rest = F.replace(rest, F.lit(longer), F.lit(" "))
        return rest.contains(mark)

    shown = [F.when(F.greatest(*map(stands, ms), F.lit(False)), F.lit(name)) for name, ms in marks.items()]
    return docs.select("doc_id", known_sentences("text", sentences).alias("sentence_ids")).withColumn("licences", F.array_compact(F.array(*shown)))


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document carries, with the licence sentences found in it."""
    return find_licences(read_table(spark, tables_dir, "documents"))
