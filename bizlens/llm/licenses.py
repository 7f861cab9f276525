"""Find licence notices in texts and name their licence family.

Lines are classified by a multinomial logistic regression over hashed words and
word pairs, each alone and, as notices are often wrapped, joined to the lines
after it up to the next blank one.  It is trained on the notices of ``NOTICES`` and,
as the class ``unknown``, on ``OTHER`` and on the lines of every text that are judged but
hold none of the notices' telling words.  Two checks keep other text out: the probability of the family
must be above what nearly all unknown lines reach, a limit set from those
the training didn't see, and the paragraph must hold most of the word pairs of
one of the family's notices.

Null and empty texts have no paragraphs and no licences.  All work is done by
DataFrame functions and Spark ML; one row for each text is shuffled.

Rows that repeat a key count as one text, with the notices of all of them; an empty table gives an
empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.workspace import cut_lineage

FEATURES = 1 << 14
UNKNOWN = "unknown"
#: Share of a notice's word pairs that a paragraph must hold.
LEAST_OVERLAP = 0.6

#: Usual wordings of licence notices: family, licence, text.
NOTICES = (
    ("MIT", "MIT", "Released under the MIT License."),
    ("MIT", "MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "MIT", "MIT License"),
    ("MIT", "MIT", "The MIT License (MIT)"),
    ("MIT", "MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Apache", "Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache", "Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache", "Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache", "Apache-2.0", "Apache License Version 2.0"),
    ("BSD", "BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD", "BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD", "BSD-3-Clause", "This software is released under the BSD 3-Clause License."),
    ("BSD", "BSD-2-Clause", "Licensed under the Simplified BSD License."),
    ("BSD", "BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL", "GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL", "GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("GPL", "GPL-3.0", "This code is licensed under GPLv3."),
    ("GPL", "GPL-2.0", "This code is licensed under GPLv2."),
    ("GPL", "GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL", "GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL", "GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL", "GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("GPL", "LGPL", "This library is licensed under the GNU Lesser General Public License."),
    ("GPL", "AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("Mozilla", "MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Mozilla", "MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("Boost", "BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Boost", "BSL-1.0", "SPDX-License-Identifier: BSL-1.0"),
    ("Eclipse", "EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("Eclipse", "EPL-2.0", "SPDX-License-Identifier: EPL-2.0"),
    ("Creative Commons", "CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Creative Commons", "CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("Creative Commons", "CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("Creative Commons", "CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("Creative Commons", "CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Creative Commons", "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Public domain", "CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0 Universal."),
    ("Public domain", "Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Proprietary", "Proprietary", "All rights reserved."),
    ("Proprietary", "Proprietary", "Copyright. All rights reserved. No part of this work may be reproduced without written permission of the publisher."),
)
#: Other text with words of the notices, for corpora that have none.
OTHER = (
    "The public version of this work is under way.", "She was granted free access to the software of the library.", "Under the terms of the contract, work is to start in May.",
    "The film was released in the United States and related works followed.", "All conditions are met except the last.", "The subject of this paper is the source of the river.",
    "Any person may use the public park without a fee.", "The creative director distributed copies of the files to the authors.", "They redistributed the land and modified the form of the domain.",
    "The foundation made the documents available in two languages.",
)
FAMILIES = (UNKNOWN, *sorted({family for family, _, _ in NOTICES}))
#: Without any of these, a text holds less than LEAST_OVERLAP of every notice's word pairs.
TRACES = r"\b(?:attribution|binary|boost|cc|cc0|compliance|conditions|copyright|creative|domain|eclipse|except|extent|fee|gnu|gplv2|gplv3|granted|hereby|identifier|license|licensed|modification|modify|mozilla|obtaining|permission|permitted|public|redistribution|related|released|reproduced|reserved|simplified|software|spdx|subject|terms|unencumbered|waived)\b"
#: A wrapped notice takes no more lines than the longest notice has words, and its words and the marks before its lines no more characters.
MOST_LINES = max(len(notice.split()) for _, _, notice in NOTICES)
REACH = 2 * max(len(notice) for _, _, notice in NOTICES)
#: A line without letters and digits, such as the lone comment mark between two paragraphs.
BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"
#: Every notice has one of these words, so lines with them don't serve as examples of other text.
TELLING = r"(?i)\b(licen[sc]ed?|licen[sc]es|copyright|redistribution|permission|gnu|creative commons|reserved|unencumbered)\b"
#: Weight of a notice in training, and the most that all lines of other text weigh together, however many there are.
NOTICE_WEIGHT, OTHER_WEIGHT = 20.0, 2500.0


@dataclass(frozen=True)
class LicenceModel:
    classifier: LogisticRegressionModel
    least_probability: float


def _words(paragraph: Column) -> Column:
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _pairs(words: Column) -> Column:
    """All words, each joined to the one after it; a single word stands for itself."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.when(F.size(words) < 2, words).otherwise(
        F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), following, lambda a, b: F.concat_ws(" ", a, b)))


def _with_features(paragraphs: DataFrame) -> DataFrame:
    """``paragraphs`` (paragraph, ...) with columns pairs and features."""
    # Exploding an array of one value computes it once for each row, not again wherever it is used.
    rows = paragraphs.select("*", F.explode(F.array(_words(F.col("paragraph")))).alias("words")).where(F.size("words") > 0)
    rows = rows.select("*", F.explode(F.array(_pairs(F.col("words")))).alias("pairs")).withColumn("grams", F.concat("words", "pairs")).drop("words")
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(rows).drop("grams")


def other_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(paragraph): what is judged in ``docs``, lines and joined lines, without any telling word."""
    return _lines_and_runs(docs, key, text).select("paragraph").where(~F.col("paragraph").rlike(TELLING))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text") -> LicenceModel:
    """Learn from the notices, and from the lines of all texts what isn't a notice.

    Half of the lines train the classifier, the others set the least probability of a notice.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(
        [(notice, float(FAMILIES.index(family)), NOTICE_WEIGHT) for family, _, notice in NOTICES] + [(other, 0.0, NOTICE_WEIGHT) for other in OTHER],
        "paragraph string, label double, weight double")
    lines = _with_features(other_lines(docs, key, text)).select("features", F.pmod(F.xxhash64("paragraph"), F.lit(2)).alias("part")).persist()
    try:
        count = lines.where("part = 0").count()
        weight = min(1.0, OTHER_WEIGHT / max(1, count))
        seen = lines.where("part = 0").select("features", F.lit(0.0).alias("label"), F.lit(weight).alias("weight"))
        weighted = _with_features(known).select("features", "label", "weight").unionByName(seen).coalesce(4 + count // 10_000)
        classifier = LogisticRegression(family="multinomial", regParam=0.01, maxIter=30, weightCol="weight").fit(weighted)
        unseen = classifier.transform(lines.where("part = 1")).select((1 - vector_to_array("probability")[0]).alias("p"))
        limit = unseen.agg(F.percentile_approx("p", 0.999, 10_000)).first()[0]
    finally:
        lines.unpersist()
    return LicenceModel(classifier, max(0.2, min(0.9, limit or 0.0)))


def find_notices(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """``paragraphs`` (paragraph, ...) with a column notice (family, licence, probability, overlap), null where there is none."""
    scored = model.classifier.transform(_with_features(paragraphs)).withColumn("scores", vector_to_array("probability"))
    templates = paragraphs.sparkSession.createDataFrame(NOTICES, "family string, licence string, paragraph string")
    templates = templates.select("family", "licence", _pairs(_words(F.col("paragraph"))).alias("pairs")).collect()
    known = F.array(*[F.struct(F.lit(t.family).alias("family"), F.lit(t.licence).alias("licence"), F.array(*map(F.lit, sorted(set(t.pairs)))).alias("pairs")) for t in templates])
    held = F.transform(known, lambda t: F.struct(
        (F.size(F.array_intersect(t["pairs"], F.col("pairs"))) / F.size(t["pairs"])).alias("overlap"), t["licence"].alias("licence"), t["family"].alias("family")))
    family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("scores", F.array_max(F.slice("scores", 2, len(FAMILIES) - 1))).cast("int"))
    likely = 1 - F.col("scores")[0] >= model.least_probability
    scored = scored.select("*", F.explode(F.array(F.when(likely, family))).alias("family"))
    best = F.when(F.col("family").isNotNull(), F.array_max(F.filter(held, lambda t: t["family"] == F.col("family"))))
    scored = scored.select("*", F.explode(F.array(best)).alias("best"))
    notice = F.struct("family", F.col("best.licence").alias("licence"), (1 - F.col("scores")[0]).alias("probability"), F.col("best.overlap").alias("overlap"))
    return scored.withColumn("notice", F.when(F.col("best.overlap") >= LEAST_OVERLAP, notice)).drop(
        "pairs", "features", "rawPrediction", "probability", "prediction", "scores", "family", "best")


def _may_hold(text: str) -> Column:
    return F.lower(F.col(text)).rlike(TRACES)


def _lines_and_runs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, block, joined, paragraph): the lines that may hold a notice, and each joined to those after it.

    ``block`` numbers the parts of a text between blank lines.
    """
    blocks = docs.where(_may_hold(text)).select(F.col(key).alias("key"), F.posexplode(F.split(text, BLANK_LINE)).alias("block", "part"))
    lines = blocks.where(_may_hold("part")).select("key", "block", F.split("part", r"\n").alias("lines"))
    run = lambda line, i: F.concat(F.right(line, F.lit(REACH)), F.lit(" "), F.substring(F.array_join(F.slice("lines", i + 2, MOST_LINES), " "), 1, REACH))
    both = F.transform("lines", lambda line, i: F.struct(line.alias("line"), F.when(i + 1 < F.size("lines"), run(line, i)).alias("run")))
    rows = lines.select("key", "block", F.explode(both).alias("both")).select("key", "block", F.explode(F.array(
        F.struct(F.lit(False).alias("joined"), F.col("both.line").alias("paragraph")), F.struct(F.lit(True).alias("joined"), F.col("both.run").alias("paragraph")))).alias("row"))
    return rows.select("key", "block", "row.*").where(_may_hold("paragraph"))


def notices_of_texts(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, notices, n_notices) of the texts that hold a notice.

    As neighbouring runs of lines hold the same wrapped notice, it counts once for each
    family and block, and only where no single line there is a notice of that family.
    """
    found = find_notices(_lines_and_runs(docs, key, text), model).where("notice is not null").select("key", "block", "joined", "notice.*")
    blocks = found.groupBy("key", "block", "family").agg(
        F.count_if(~F.col("joined")).alias("lines"), F.collect_set(F.when(~F.col("joined"), F.col("licence"))).alias("licences"),
        F.max(F.struct("overlap", "licence"))["licence"].alias("likeliest"))
    licences = F.when(F.col("lines") > 0, F.col("licences")).otherwise(F.array("likeliest"))
    named = F.transform(licences, lambda licence: F.struct(F.col("family").alias("family"), licence.alias("licence")))
    return blocks.groupBy(F.col("key").alias(key)).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(named)))).alias("notices"), F.sum(F.greatest("lines", F.lit(1))).alias("n_notices"))


def run_licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licence notices it holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    # Texts are searched for traces once, for training and for finding.
    traced = cut_lineage(docs.where(_may_hold("text")))
    notices = notices_of_texts(traced, train(traced))
    return docs.select("doc_id").join(notices, "doc_id", "left").select(
        "doc_id", F.coalesce("n_notices", F.lit(0)).alias("n_notices"), F.coalesce(F.col("notices.family"), F.array().cast("array<string>")).alias("families"),
        F.coalesce(F.col("notices.licence"), F.array().cast("array<string>")).alias("licences"))
