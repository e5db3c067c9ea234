"""Licence recognition in made-up file headers."""

import re
import textwrap

from pixlake.llm import licences


def test_rules_need_their_sentences_in_order(spark):
    s = licences.SENTENCES
    cases = [
        ("Code. Released under the MIT License.", ["MIT"]),
        (f"{s['mit-grant'].upper()}: some words.\n{s['mit-condition']}.", ["MIT"]),
        (f"{s['mit-condition']}. {s['mit-grant']}.", []),
        (f"{s['bsd-grant']}:\n1. {s['bsd-source']}.\n2. {s['bsd-binary']}.", ["BSD-2-Clause"]),
        ("Licensed under CC BY 4.0", ["CC-BY-4.0"]),
        ("We like the license of MIT.", []), ("", []), (None, []),
        ("word " * 50_000 + ". Released under the MIT license.", ["MIT"]),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(cases)], "doc_id long, text string, licences string")
    got = {r.doc_id: r.licences for r in licences.find_licences(docs).collect()}
    assert got == {i: found for i, (_, found) in enumerate(cases)}
    assert licences.find_licences(docs.limit(0)).count() == 0


GPL = """This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU General Public License as
published by the Free Software Foundation{1} either version {2} of the License, or (at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution."""
CC = "This work is licensed under a Creative Commons {} 4.0 International License."

#: Headers as the licences' publishers word them.
HEADERS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""),
    ("GPL-3.0", GPL.format(":", ",", 3)), ("GPL-3.0", GPL.format(";", ";", 3)),
    ("GPL-2.0", GPL.format(";", ";", 2)), ("GPL-2.0", GPL.format(":", ",", 2)),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", CC.format("Attribution")), ("CC-BY-SA-4.0", CC.format("Attribution-ShareAlike")), ("CC-BY-NC-4.0", CC.format("Attribution-NonCommercial")),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def test_standard_headers_plain_and_in_comments(spark):
    assert {name for name, _ in HEADERS} == set(licences.RULES)
    cases = []
    for name, header in HEADERS:
        header = f"Copyright (c) 2020 A. Writer\n\n{header}"
        for width in (40, 79):
            paragraphs = re.split(r"\n(?=\n|\d\. )", header)
            wrapped = "\n".join(p[: p.startswith("\n")] + textwrap.fill(p.strip(), width) for p in paragraphs)
            cases.append((name, wrapped))
            for marker in (" * ", "# ", "// ", ";; ", "-- ", "dnl ", "! "):
                block = "\n".join((marker + line).rstrip() for line in wrapped.split("\n"))
                cases.append((name, f"/*\n{block}\n */\nint x;" if marker == " * " else f"{block}\n\nx = 1"))
    # Two copies of the longer licence don't show the shorter one; both licences side by side do.
    three = dict(HEADERS)["BSD-3-Clause"]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate([*cases, ("", f"{three}\n\n{three}"), ("", f"{three}\n\n{BSD}")])], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.find_licences(docs).collect()}
    assert [(n, t, got[i]) for i, (n, t) in enumerate(cases) if got[i] != [n]] == []
    assert [got[len(cases)], got[len(cases) + 1]] == [["BSD-3-Clause"], ["BSD-2-Clause", "BSD-3-Clause"]]


def test_notices_in_lists_without_stops(spark):
    text = "Parts:\n* Released under the MIT\n  License\n* Licensed under CC BY 4.0\n- This work is licensed under the GNU General Public\n  License version 3\n- others"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licences.find_licences(docs).first().licences == ["CC-BY-4.0", "GPL-3.0", "MIT"]
