"""Finding licence notices: a trained paragraph classifier, confirmed against templates."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retort.llm.columns import let
from retort.session import materialize
from retort.sources.tables import read_table

# Usual notices of each licence family. `none` holds ordinary sentences with the same words,
# `unknown` notices that name no family.
TEMPLATES = {
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License.", "This project is available under the terms of the MIT license.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "BSD": ["Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "public domain": ["This work is in the public domain.", "Released into the public domain under CC0 1.0 Universal."],
    "all rights reserved": ["All rights reserved.", "Copyright 2020 by the author. All rights reserved."],
    "unknown": ["This file is covered by the licence agreement that came with it.", "Use of this work is subject to the license terms of its owner.",
                "See the LICENSE file for copying permission.", "Copyright by the contributors."],
    "none": ["She lost her driving licence on the way home.", "The council gave permission to build the bridge.", "They fought for equal rights.",
             "The song was reserved for the end of the evening.", "A copy of the letter was sent to the public library.",
             "The work of the year was to be done under the old bridge.", "You may find that this is the way to the park.", "In general, it is a use of time for everyone."],
}
# How notices name the families; those under `unknown` are licences outside the list.
NAMES = {
    "Apache": ["Apache-2.0", "Apache 2.0", "the Apache License 2.0", "the Apache licence"],
    "MIT": ["the MIT License", "the MIT licence", "MIT license terms"],
    "GPL": ["GPLv3", "GPLv2", "GPL-2.0-only", "the GPL", "GPLv3 or later", "the GNU GPL version 2", "the GNU General Public License"],
    "BSD": ["BSD-2-Clause", "the BSD license", "the 3-clause BSD licence"],
    "MPL": ["MPL 2.0", "MPLv2", "the Mozilla Public License 2.0"],
    "CC-BY-NC": ["CC BY-NC 4.0", "CC-BY-NC-3.0", "a Creative Commons Attribution-NonCommercial licence"],
    "CC-BY": ["CC BY 4.0", "CC-BY-3.0", "a Creative Commons Attribution licence"],
    "public domain": ["CC0", "CC0-1.0", "public domain dedication"],
    "unknown": ["LGPLv3", "the GNU Lesser General Public License", "AGPL-3.0", "the GNU Affero General Public License", "CC BY-SA 4.0",
                "a Creative Commons Attribution-ShareAlike licence", "the ISC License", "the Eclipse Public License 2.0", "a proprietary licence"],
}
FRAMES = ["{}", "Licensed under {}.", "Released under {}.", "Available under {}.", "Distributed under {}", "SPDX-License-Identifier: {}"]
# Held out from training: other wordings, and other licences outside the list, to calibrate with.
HELD_FRAMES = ["Published on the terms of {}.", "You may reuse this text under {}", "{} applies to everything here.", "License: {}"]
HELD_UNLISTED = ["the GNU Library General Public License", "LGPL-2.1", "CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives licence", "the zlib License",
                 "the Artistic License 2.0", "the GNU Free Documentation License", "the Open Database License"]
# Words that tell a family from its neighbours; without them a notice is not confirmed.
TELLING = {
    "Apache": r"\bapache\b|compliance with the license", "MIT": r"\bmit\b|hereby granted, free of charge",
    "GPL": r"^(?!.*(\blesser\b|\blibrary general\b|\baffero\b|\b[la]gpl)).*(\bgpl|general public licen[cs]e)",
    "BSD": r"\bbsd\b|redistribution and use in source", "MPL": r"\bmozilla\b|\bmpl",
    "CC-BY-NC": r"^(?!.*(\bsa\b|share-?\s?alike|\bnd\b|no-?\s?deriv)).*(\bnc\b|non-?\s?commercial)",
    "CC-BY": r"^(?!.*(\bsa\b|share-?\s?alike|\bnd\b|no-?\s?deriv|\bnc\b|non-?\s?commercial)).*(\bcc.by\b|\battribution\b)",
    "public domain": r"public domain|\bcc0", "all rights reserved": r"all rights reserved",
}
# Corpus lines with these words may be notices, so they don't serve as ordinary lines in training.
DOUBTFUL = r"(?i)licen[cs]|copyright|rights reserved|public domain|permission is|redistribut|spdx|creative commons|\bcc.?(by|0)\b|\b[al]?gpl|\bapache\b|\bbsd\b|\bmpl"


def _grams(text: Column) -> Column:
    """Single words and pairs of neighbours, in lower case, without punctuation."""
    words = F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return let(words, lambda w: F.concat(w, F.transform(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1)))))


def _calibrate(scores: np.ndarray, labels: np.ndarray, unknown: int, none: int) -> tuple[float, float]:
    """The factor on raw scores that fits held-out lines best, and the probability from which a family is sure."""
    def probabilities(factor: float) -> np.ndarray:
        e = np.exp(factor * (scores - scores.max(axis=1, keepdims=True)))
        return e / e.sum(axis=1, keepdims=True)

    weight = 1 / np.bincount(labels)[labels]  # every family counts the same
    rows = np.arange(len(labels))
    factor = min(np.geomspace(0.05, 5, 60), key=lambda f: -(weight * np.log(probabilities(f)[rows, labels] + 1e-12)).sum())
    p = probabilities(factor)
    best, top = p.argmax(axis=1), p.max(axis=1)
    listed = (best != unknown) & (best != none) & (labels != none)
    right = best == labels
    # a wrong family weighs as much as a right one that is given up
    cuts = np.unique(np.append(top[listed & ~right] + 1e-9, 0.0))
    return float(factor), float(max(cuts, key=lambda c: (listed & right & (top >= c)).sum() - (listed & ~right & (top >= c)).sum()))


def license_notices(docs: DataFrame, sure: float | None = None, alike: int = 60, sample: int = 2000) -> DataFrame:
    """Licence notices in the paragraphs (lines) of all documents (doc_id, text).

    Returns doc_id, paragraph (0-based line), family, probability and confirmed, one row per
    notice. A multinomial logistic regression over word n-grams scores every line. It learns
    from the templates, whole and in halves, from usual wordings around the names of the families,
    and from up to about `sample` ordinary lines of the corpus. Its probabilities are calibrated on
    wordings and licences held out from training. Below the probability `sure`, by default the one
    that separates right from wrong families best there, a notice is `unknown`. It is confirmed if
    a template of its family shares `alike` hundredths of its n-grams and the words that tell the
    family from others agree. Null and empty texts have no notices. Rows that repeat give repeated
    notices.
    """
    spark = docs.sparkSession
    names = list(TEMPLATES)
    unknown, none = names.index("unknown"), names.index("none")
    label = (F.array_position(F.lit(names), F.col("family")) - 1).cast("double").alias("label")
    known = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    for family, text in list(known):
        words = text.split(" ")
        if len(words) >= 12:
            known += [(family, " ".join(words[:len(words) // 2])), (family, " ".join(words[len(words) // 2:]))]
    known += [("none", "")] * 20  # a line without any known word is an ordinary one
    known += [(family, frame.format(name)) for family, some in NAMES.items() for name in some for frame in FRAMES]
    held = [(family, frame.format(name)) for family, some in (NAMES | {"unknown": HELD_UNLISTED}).items() for name in some for frame in HELD_FRAMES]
    total = docs.count()
    lines = F.split(F.col("text").cast("string"), "\n")
    plain = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(max(1, total * 10 // sample))) < 10).select(
        F.lit("none").alias("family"), F.get(lines, F.pmod(F.xxhash64("doc_id"), F.greatest(F.size(lines), F.lit(1))).cast("int")).alias("line"))
    plain = materialize(spark, plain.where(~F.col("line").rlike(DOUBTFUL)), "ordinary-lines")
    tenth = F.pmod(F.xxhash64("line"), F.lit(10)) == 0
    notices = spark.createDataFrame(known, "family string, line string").withColumn("weight", F.when(F.col("family") == "none", 5.0).otherwise(1.0))
    # n-grams that no notice or sentence above has say nothing about a line
    counting = CountVectorizer(binary=True, inputCol="grams", outputCol="features").fit(notices.select(_grams(F.col("line")).alias("grams")))

    def features(table: DataFrame) -> DataFrame:
        return counting.transform(table.select(label, "weight", _grams(F.col("line")).alias("grams")))

    plain = plain.withColumn("weight", F.lit(1.0))
    train = features(notices.unionByName(plain.where(~tenth)))
    model = LogisticRegression(maxIter=50, regParam=0.001, family="multinomial", weightCol="weight").fit(train)
    model = model.setPredictionCol("").setProbabilityCol("")
    tried = model.transform(features(spark.createDataFrame(held, "family string, line string").withColumn("weight", F.lit(1.0)).unionByName(plain.where(tenth))))
    tried = tried.select("label", vector_to_array("rawPrediction").alias("raw")).collect()
    factor, least = _calibrate(np.array([x.raw for x in tried]), np.array([int(x.label) for x in tried]), unknown, none)
    least = least if sure is None else sure

    every = docs.select("doc_id", F.posexplode(lines).alias("paragraph", "line")).where(F.col("line").rlike(r"[\p{L}\p{N}]"))
    scored = model.transform(counting.transform(every.withColumn("grams", _grams(F.col("line")))))
    # exploded, so that the filter below reads the scores and doesn't compute them again
    scored = scored.select("doc_id", "paragraph", "line", F.explode(F.array(vector_to_array("rawPrediction"))).alias("raw"))
    scored = scored.withColumn("top", F.array_max("raw")).where(F.col("top") > F.get("raw", F.lit(none)))
    total_odds = F.aggregate("raw", F.lit(0.0), lambda s, x: s + F.exp(factor * (x - F.col("top"))))
    scored = scored.withColumn("probability", 1 / total_odds).withColumn("grams", _grams(F.col("line")))
    family = F.get(F.lit(names), (F.array_position("raw", F.col("top")) - 1).cast("int"))
    scored = scored.withColumn("family", F.when(F.col("probability") < least, "unknown").otherwise(family))
    patterns = F.create_map(*[x for name in names for x in (F.lit(name), F.lit(TEMPLATES[name]))])
    shared = F.transform(F.element_at(patterns, F.col("family")), lambda t: let(_grams(t), lambda g: 100 * F.size(F.array_intersect(g, F.col("grams"))) >= alike * F.size(F.array_distinct(g))))
    agrees = F.lit(False)
    for name, telling in TELLING.items():
        agrees = agrees | ((F.col("family") == name) & F.lower("line").rlike(telling))
    return scored.select("doc_id", F.col("paragraph").cast("long").alias("paragraph"), "family", "probability", (agrees & F.exists(shared, lambda x: x)).alias("confirmed"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return license_notices(read_table(spark, folder, "documents"))
