"""Finding licence notices in documents with a trained paragraph classifier, in DataFrame operations only.

A multinomial logistic regression over word n-grams tells licence families from ordinary text. It learns
from licence names in the phrases that grant a licence, from the notices that works carry, and, as its
unknown class, from names in other phrases and all of the documents' own ordinary paragraphs. How sure it
must be follows from its scores on all those paragraphs. A predicted family counts only if the paragraph
also holds one of that family's names, or most of one of its notices with the words that tell it apart.

Every line is a paragraph, and so is every block between blank lines, since notices are often wrapped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import stored

# Names of licences, by SPDX family.
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License version 3", "GNU Affero General Public License v3.0", "AGPLv3",
                 "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0"),
    "BSD": ("BSD license", "BSD-style license", "BSD 2-Clause", "BSD 3-Clause", "BSD-2-Clause", "BSD-3-Clause"),
    "CC0-1.0": ("CC0 1.0", "CC0-1.0"),
    "GPL-2.0": ("GNU General Public License version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2",
                "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"),
    "GPL-3.0": ("GNU General Public License version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3",
                "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1",
                 "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"),
    "LGPL-3.0": ("GNU Lesser General Public License version 3", "GNU Lesser General Public License v3.0", "LGPLv3",
                 "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0",
                "MPL-2.0"),
} | {
    f"CC-{short}": tuple(name for v in ("4.0", "3.0") for name in (
        f"Creative Commons {long} {v}", f"CC {short} {v}", f"CC-{short}-{v}"))
    for short, long in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
}
# Notices without such a name: family, text, and the word pairs that tell it from its relatives.
NOTICES = (
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:", ("redistribution and", "binary forms")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted", ("permission to", "without fee")),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction.",
     ("hereby granted", "any person")),
    ("MIT", "SPDX-License-Identifier: MIT", ("spdx-license-identifier mit",)),
    ("ISC", "SPDX-License-Identifier: ISC", ("spdx-license-identifier isc",)),
    *((family, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
               f"{kind} Public License as published by the Free Software Foundation, either version {version} of the "
               "License", (f"gnu {kind.split()[0].lower()}", f"version {version}"))
      for family, kind, version in (
          ("AGPL-3.0", "Affero General", "3"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
          ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"))),
)
# Phrases that put a work under a licence, and phrases that only speak of one.
GRANTS = ("Licensed under {}.", "Released under the {}.", "Distributed under the terms of the {}.",
          "This work is licensed under a {} International License.", "This software is available under the {}.",
          "Use of this source code is governed by a {}.", "SPDX-License-Identifier: {}")
MENTIONS = ("The {} is a popular choice.", "We compared the {} with other texts.", "Is the {} right for my project?",
            "She wrote about the history of the {}.")
UNKNOWN = "unknown"
# What all ordinary paragraphs weigh together, whatever their number, where an example weighs 1.
ORDINARY_WEIGHT = 2_000
# Share of ordinary paragraphs that may pass the threshold before names and notices are compared.
FALSE_ALARMS = 0.001
# Share of a notice's words and word pairs that a paragraph must hold.
NOTICE_SHARE = 0.8
# What starts or ends the lines of comments.
_COMMENT_SIGNS = r"(?m)^[ \t]*(?:<!--|//+|/?\*+/?|#+|--+|;+|%+|>+)[ \t]*|[ \t]*(?:\*+/|-->|\*+)[ \t]*$"
_WORD_SPLIT = r"[^\p{L}\p{N}.-]+|[.-]+(?=[^\p{L}\p{N}]|$)"
# One of these words is in every name and notice above.
_MARKS = (r"(?i)\b(?:licen[sc]e|spdx|redistribution|permission|public|creative|apache|cc0?|"
          r"cc-by|[al]?gplv?|mpl|bsd)(?:\b|[0-9])")


@dataclass(frozen=True)
class LicenseModel:
    families: tuple[str, ...]
    pipeline: PipelineModel
    threshold: float
    references: DataFrame


def _grams() -> Pipeline:
    """Words and pairs of neighbouring words, in lower case."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="paragraph", outputCol="words", pattern=_WORD_SPLIT),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"),
    ])


def _references(spark: SparkSession) -> DataFrame:
    """(family, reference, needed) in n-grams: a name is needed as a whole, a notice for its telling pairs."""
    rows = [(family, name, None) for family, names in NAMES.items() for name in names]
    rows = spark.createDataFrame(rows + [(f, text, list(telling)) for f, text, telling in NOTICES],
                                 "family string, paragraph string, telling array<string>")
    return stored(_grams().fit(rows).transform(rows).select(
        "family", F.array_distinct("grams").alias("reference"), F.coalesce("telling", "grams").alias("needed")), "references")


def _examples() -> list[tuple[str, str]]:
    """(family, paragraph) to learn from."""
    named = [(family, name) for family, names in NAMES.items() for name in names]
    return [(family, phrase.format(name)) for family, name in named for phrase in GRANTS] + [
        (UNKNOWN, phrase.format(name)) for _, name in named for phrase in MENTIONS] + [
        (family, text) for family, text, _ in NOTICES for _ in GRANTS]


def _ordinary(documents: DataFrame, reader: PipelineModel, text_col: str) -> DataFrame:
    """(features, n): how many distinct ordinary paragraphs have these features.

    Blocks with a word that licences use may be notices and are left out.
    """
    blocks = documents.select(F.explode(F.split(text_col, r"\R\s*\R")).alias("block")).where(~F.col("block").rlike(_MARKS))
    paragraphs = blocks.select(F.explode(F.split("block", r"\R")).alias("paragraph")).where(F.trim("paragraph") != "")
    return stored(reader.transform(paragraphs).groupBy("features").agg(
        F.count_distinct(F.xxhash64("paragraph")).alias("n")), "paragraphs")


def train_license_model(documents: DataFrame, text_col: str = "text") -> LicenseModel:
    """Learn from names, notices and every distinct ordinary paragraph of the documents.

    Features are the n-grams of names, notices and phrases, so that no other word can pass for a licence's.
    Paragraphs with the same features count as one row with their number as its weight.
    """
    spark = documents.sparkSession
    families = (UNKNOWN, *sorted(NAMES))
    examples = spark.createDataFrame([(text, float(families.index(f)), 1.0) for f, text in _examples()],
                                     "paragraph string, label double, weight double").coalesce(1)
    reader = Pipeline(stages=[
        *_grams().getStages(), CountVectorizer(inputCol="grams", outputCol="features", minDF=2, binary=True)]).fit(examples)
    ordinary = _ordinary(documents, reader, text_col)
    weight = ORDINARY_WEIGHT / (ordinary.agg(F.sum("n")).first()[0] or 1)  # few documents make notices no likelier
    classifier = LogisticRegression(
        family="multinomial", regParam=0.0001, elasticNetParam=0.5, maxIter=60, weightCol="weight", standardization=False,
    ).fit(reader.transform(examples).select("features", "label", "weight").union(
        ordinary.select("features", F.lit(0.0), F.col("n") * weight)))
    # Rounded, so that few distinct values are left to rank.
    score = F.round(1 - vector_to_array("probability")[0], 4)
    threshold = classifier.transform(ordinary).agg(F.percentile(score, 1 - FALSE_ALARMS, F.col("n"))).first()[0]
    return LicenseModel(families, PipelineModel([*reader.stages, classifier]), max(0.5, threshold or 0.0),
                        _references(spark))


def _scored(rows: DataFrame, model: LicenseModel) -> DataFrame:
    """Rows with their n-grams, the likeliest family and the probability that they are a notice at all.

    It is rounded, since the last digits of what is learned depend on the order in which partitions are added up.
    """
    out = model.pipeline.transform(rows).withColumn("chances", vector_to_array("probability"))
    known = F.slice("chances", 2, len(model.families) - 1)
    return out.select(*rows.columns, "grams", F.round(1 - F.col("chances")[0], 6).alias("confidence"), F.element_at(
        F.lit(list(model.families[1:])), F.array_position(known, F.array_max(known)).cast("int")).alias("family"))


def _notices(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """The paragraphs that the classifier is sure of and that a name or notice of the family confirms."""
    sure = _scored(paragraphs, model).where(F.col("confidence") >= model.threshold)
    held = F.size(F.array_intersect("reference", "grams")) >= NOTICE_SHARE * F.size("reference")
    return sure.join(F.broadcast(model.references), "family").where(
        (F.size(F.array_except("needed", "grams")) == 0) & held).select(
        *paragraphs.columns, "family", "confidence").distinct()


def find_licenses(documents: DataFrame, model: LicenseModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, licenses, n_notices, confidence) for every document.

    `licenses` are the sorted distinct families of its notices, `n_notices` their number and `confidence`
    the surest one's probability. A document without a notice, also one whose id or text is null or whose
    text is empty, has an empty list, 0 and null. Of several wrapped notices in one block the likeliest
    counts. A name without its version, where versions differ, is no notice. Ids are expected to be unique.
    """
    text = F.regexp_replace(F.regexp_replace(F.col(text_col), r"\R", "\n"), _COMMENT_SIGNS, "")
    blocks = documents.where(F.col(id_col).isNotNull() & F.col(text_col).rlike(_MARKS)).select(
        F.col(id_col).alias("id"), F.posexplode(F.split(text, r"\n\s*\n")).alias("block", "text")).where(
        F.col("text").rlike(_MARKS)).select("id", "block", F.split(F.trim("text"), "\n").alias("lines"))
    lines = blocks.select("id", "block", F.posexplode("lines").alias("line", "paragraph")).where(
        F.col("paragraph").rlike(_MARKS))
    in_lines = stored(_notices(lines, model).drop("paragraph"), "notices")
    # What is left of a block without those lines may be a notice that is wrapped.
    told = in_lines.groupBy("id", "block").agg(F.collect_set("line").alias("told"))
    rest = F.filter("lines", lambda line, i: ~F.coalesce(F.array_contains("told", i), F.lit(False)))
    wrapped = blocks.where(F.size("lines") > 1).join(told, ["id", "block"], "left").select(
        "id", "block", F.array_join(rest, " ").alias("paragraph")).where(F.col("paragraph").rlike(_MARKS))
    found = in_lines.drop("block", "line").unionAll(_notices(wrapped, model).select("id", "family", "confidence")).groupBy(
        "id").agg(F.array_sort(F.collect_set("family")).alias("licenses"), F.count(F.lit(1)).alias("n_notices"),
                  F.max("confidence").alias("confidence"))
    return documents.select(F.col(id_col).alias("id")).join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "confidence")
