"""The licence scan on the usual headers of common licences, and against a plain cosine."""

import math
import re
from collections import Counter

from stationlake.llm.licenses import MIN_COSINE, NOTICE, PARAGRAPH_END, TEMPLATES, scan_licenses

# Headers as files carry them: wrapped, behind comment signs, with names of their own.
HEADERS = {
    "GPL-2.0": """/*
 * Frobnicate is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * You should have received a copy of the GNU General Public License
 * along with this program; if not, write to the Free Software Foundation.
 */
int main() { return 0; }""",
    "GPL-3.0": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "LGPL-2.1": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "LGPL-3.0": "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\nCopyright",
    "AGPL-3.0": """// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU Affero General Public License as published by
// the Free Software Foundation, either version 3 of the License, or any later version.""",
    "ISC": """Copyright (c) 2020, Someone

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "EPL-2.0": """ * This program and the accompanying materials are made
 * available under the terms of the Eclipse Public License 2.0
 * which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "Apache-2.0": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
HEADERS["BSD-3-Clause"] = HEADERS["BSD-2-Clause"] + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


def terms(text):
    return [t for t in re.split("[^a-z0-9]+", text.lower()) if t]


def plain_scan(texts):
    """Licence and cosine of each text, from one pair of vectors at a time."""
    known = {t for _, text in TEMPLATES for t in terms(text)}
    seen = Counter(t for text in texts for t in set(terms(text)) & known)

    def vector(text):
        return {t: n * math.log(1 + len(texts) / (1 + seen[t])) for t, n in Counter(terms(text)).items()}

    def cosine(a, b):
        return sum(w * b.get(t, 0) for t, w in a.items()) / (math.hypot(*a.values()) * math.hypot(*b.values()))

    out = []
    for text in texts:
        paragraphs = [p for p in re.split(PARAGRAPH_END.replace(r"\p{L}\p{N}", "a-zA-Z0-9"), text) if re.search(NOTICE, p)]
        units = [x for x in text.split("\n") if re.search(NOTICE, x)] + paragraphs + ["\n".join(paragraphs)] * bool(paragraphs)
        found = [(-round(cosine(vector(u), vector(t)), 6), name) for u in units for name, t in TEMPLATES]
        best = min(found, default=(0, None))
        out.append((best[1], -best[0]) if -best[0] >= MIN_COSINE else (None, None))
    return out


def test_headers_of_common_licenses(spark):
    texts = [*HEADERS.values(), "All rights are reserved, and no licence is given to anyone for anything at all.", "", "x " * 100_000]
    found = scan_licenses(spark.createDataFrame([(f"{i}/a.c", t) for i, t in enumerate(texts)], "path string, text string"))
    got = {int(r.path.split("/")[0]): (r.license, r.cosine) for r in found.collect()}
    assert [got[i][0] for i in range(len(texts))] == [*HEADERS, None, None, None]
    for i, (name, cosine) in enumerate(plain_scan(texts)):
        assert got[i][0] == name and (cosine is None or abs(got[i][1] - cosine) < 2e-6)


def test_no_files(spark):
    assert scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
