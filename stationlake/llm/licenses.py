"""Licence scan of a tree of files, built from DataFrame functions only.

Licence notices are compared with templates by the cosine of their TF-IDF
vectors: each line and each paragraph that may be a notice, and all such
paragraphs of a file together, which is how headers over several lines and
full licence texts match. Versions of a licence have templates of their own,
and the most similar one wins. A file without a notice of its own inherits the
licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.storage import stored

MIN_COSINE = 0.6

# Licences of the Free Software Foundation: what they call a work, their name, version and date.
FSF_LICENSES = [
    ("GPL-2.0", "program", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "program", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "library", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "library", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "program", "GNU Affero General Public License", "3", "19 November 2007"),
]
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.")
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
# Notices, titles and granting passages of common licences, as their authors ask them to be used.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_NAMES}"),
    ("BSD-3-Clause", BSD_NAMES),
    *((key, text) for key, work, name, version, date in FSF_LICENSES for text in (
        f"This work is licensed under the {name}, version {version}.",
        f"{name} Version {version}, {date}",
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation; either version {version} of the License, or (at your option) any "
        "later version.")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work, CC0 1.0 Universal public domain dedication."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
# Every template has one of these, so no other passage can be like one.
NOTICE = (r"(?i)licen[sc]e|permission is|hereby granted|redistribut|neither the name|public domain")
# An empty line, or one with nothing but comment signs.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
_TERM_END = "[^a-z0-9]+"


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _TERM_END), lambda t: t != "")


def template_vocabulary() -> list[str]:
    return sorted({t for _, text in TEMPLATES for t in re.split(_TERM_END, text.lower()) if t})


def scan_licenses(files: DataFrame, path_column: str = "path", text_column: str = "text") -> DataFrame:
    """``path, license, cosine, found_in`` of every file.

    ``found_in`` is the file itself for a notice of its own, the directory for
    an inherited licence, and NULL with ``license`` where there is neither. The
    most similar template wins, ties by name. Document frequencies are those of
    all given files. A NULL text has no notice, a NULL path inherits nothing,
    rows with the same path give one row, an empty table gives none, texts are
    read whole, and other columns are ignored.
    """
    spark = files.sparkSession
    source = files.select(F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    known = F.array(*map(F.lit, template_vocabulary()))
    frequency = (source.select(F.explode(F.array_intersect(terms(F.col("text")), known)).alias("term"))
                 .groupBy("term").agg(F.count("*").alias("n")))
    # At most one row per template term and one for the number of files.
    counts = {r.term: r.n for r in frequency.collect()}
    n_files = source.count()

    def weight(n: Column) -> Column:
        return F.log(F.lit(1.0) + n_files / (1.0 + n))

    rows = [(k, name, term, tf, counts.get(term, 0)) for k, (name, text) in enumerate(TEMPLATES)
            for term, tf in Counter(t for t in re.split(_TERM_END, text.lower()) if t).items()]
    template = spark.createDataFrame(rows, "template int, license string, term string, tf int, n bigint").select(
        "template", "license", "term", weight(F.col("n")).alias("idf"), (F.col("tf") * weight(F.col("n"))).alias("w"))
    norm = template.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    template = F.broadcast(template.join(norm, "template"))
    idf = F.broadcast(template.select("term", "idf").distinct())

    def notices(end: str) -> Column:
        return F.filter(F.split("text", end), lambda x: x.rlike(NOTICE))

    found = source.where(F.col("text").rlike(NOTICE)).select(
        "path", notices("\n").alias("lines"), notices(PARAGRAPH_END).alias("paragraphs"))
    units = found.select("path", F.posexplode(F.array_distinct(F.concat(
        "lines", "paragraphs", F.array(F.array_join("paragraphs", "\n"))))).alias("unit", "line"))
    vector = (units.select("path", "unit", F.explode(terms(F.col("line"))).alias("term"))
              .groupBy("path", "unit", "term").agg(F.count("*").alias("tf"))
              .join(idf, "term", "left")
              # A word of no template counts as a rare one.
              .withColumn("v", F.col("tf") * F.coalesce("idf", weight(F.lit(0)))))
    length = vector.groupBy("path", "unit").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
    scored = (vector.join(template.drop("idf"), "term")
              .groupBy("path", "unit", "template", "license").agg((F.sum(F.col("v") * F.col("w")) / F.first("norm")).alias("dot"))
              .join(length, ["path", "unit"])
              .select("path", "license", F.round(F.col("dot") / F.col("length"), 6).alias("cosine"))
              .where(F.col("cosine") >= MIN_COSINE))
    own = stored(scored.groupBy("path").agg(
        F.min(F.struct((-F.col("cosine")).alias("c"), "license")).alias("best")).select(
        "path", "best.license", (-F.col("best.c")).alias("cosine")), "licenses")

    def directory(path: Column) -> Column:
        return F.regexp_replace(path, "/?[^/]*$", "")

    held = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(directory(F.col("path")).alias("above")).agg(
        F.min(F.struct((-F.col("cosine")).alias("c"), "license")).alias("best"))
    paths = source.select("path").distinct()
    parts = F.split("directory", "/")
    ancestors = paths.where("path is not null").select(directory(F.col("path")).alias("directory")).distinct().select(
        "directory", F.explode(F.array_append(F.transform(
            F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")), "")).alias("above"))
    nearest = ancestors.distinct().join(held, "above").groupBy("directory").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "best")).alias("near"))
    return (paths.join(own, "path", "left").withColumn("directory", directory(F.col("path")))
            .join(nearest, "directory", "left")
            .select("path", F.coalesce("license", "near.best.license").alias("license"),
                    F.coalesce("cosine", -F.col("near.best.c")).alias("cosine"),
                    F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("near.above")).alias("found_in")))
