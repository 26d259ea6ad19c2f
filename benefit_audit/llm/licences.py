"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

A multinomial logistic regression over the words and word pairs that notices use,
kept sparse by an L1 penalty, gives every paragraph a probability for each licence family and for
``unknown``. The least probability that counts as a licence is calibrated on
ordinary paragraphs. A prediction is confirmed when most of a template's
five-word shingles occur in the paragraph. Lines that a sentence runs across are
read as one paragraph, so that hard-wrapped notices are seen whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import Stager

UNKNOWN = "unknown"
SHINGLE = 5
CONFIRMED_FROM = 0.8

# Of distinct ordinary passages, at most this share may be taken for a licence.
FALSE_ALARMS = 0.001
# Ordinary passages weigh at most this many times as much as all notices, however large the corpus is.
ORDINARY_WEIGHT = 50
# Steps in which the least probability is set, for each unit of log-odds.
ODDS_STEPS = 1000
# Names of licences, in lower-case words with single spaces between them.
LICENCE_NAMES = (
    r"\b(licen[cs]ed under|(mit|apache|bsd|isc|gnu|l?gpl|mpl|public|commons|international|[234]-clause|[1-4]\.0)[ -]licen[cs]ed?"
    r"|apache 2\.0|gnu (general|lesser|l?gpl)|mozilla public|creative commons|cc[ -]by|cc0|[al]?gpl(v?[23])?)\b"
)

# No sentence goes on with what follows: neither a small letter nor a digit, be it behind a comment sign.
_BEGINS = r"(?![^\p{L}\p{N}]{0,4}[\p{Ll}\p{N}])"
# Paragraphs end at lines without words, and at line breaks between two sentences.
PARAGRAPH_END = r"(?>\R)(?:[^\p{L}\p{N}]*\R|(?<=[.!?。！？][\"')]?\s{1,3})" + _BEGINS + ")"
SENTENCE_END = r"(?<=[.!?。！？][\"')]?)\s++" + _BEGINS

# Wording of licence notices, as it stands in published works.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is released under the Apache 2.0 license.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU GPL version 2 or later.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC0": [
        "Released under CC0 1.0 into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ],
}


def words(text: Column) -> Column:
    """Lower-cased words of letters, digits and inner points or hyphens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def shingles(tokens: Column) -> Column:
    """Distinct runs of five words; a shorter text is one run, one without words has none."""
    # Neighbours come from shifted copies: looked up by position, the words would be read anew each time.
    shifted = F.arrays_zip(*[F.slice(tokens, i + 1, 1 << 30).alias(f"word_{i}") for i in range(SHINGLE)])
    runs = F.transform(shifted, lambda w: F.concat_ws(" ", *[w[f"word_{i}"] for i in range(SHINGLE)]))
    return F.array_distinct(F.slice(runs, 1, F.greatest(F.size(tokens) - (SHINGLE - 1), F.lit(1))))


def templates(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    rows = [(family, text) for family, texts in notices.items() for text in texts]
    return spark.createDataFrame(rows, "family string, notice string").withColumn("tokens", words(F.col("notice")))


def _holds(text: str, words: tuple[str, ...]) -> Column:
    """Whether a text holds any of some lower-case words, be it inside a longer one."""
    if not words:
        return F.lit(True)
    # As the variable of a lambda the text is lower-cased once, not once for each word.
    return F.exists(F.array(F.lower(text)), lambda lowered: reduce(or_, [lowered.contains(w) for w in words]))


def passages(
    docs: DataFrame,
    doc_id: str,
    text: str,
    telling: tuple[str, ...] = (),
    left_out: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """``doc_id, paragraph, sentence, line, tokens`` for every passage that holds a word, and one of ``telling`` if given.

    A paragraph of one line is one passage, sentence 1. One of several lines is
    a passage as a whole, sentence 0, and so is each of its sentences. A sentence
    that runs over line breaks also has its lines as passages, numbered from 1,
    since short notices often stand on a line without a full stop; all other
    passages are line 0. A null text has no passages, nor has a paragraph whose
    words pass the test ``left_out``.
    """
    whole, sentence, passage = F.col("whole"), F.col("said"), F.col("passage")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, PARAGRAPH_END)).alias("paragraph", "whole"))
    sentences = F.when(whole.rlike(r"\R"), F.concat(F.array(whole), F.split(whole, SENTENCE_END)))
    one_line = F.array(F.lit(None).cast("string"), whole)
    if left_out:
        # As the variable of a lambda the words are read once, not once for each use.
        rows = rows.where(~F.exists(F.array(words(whole)), left_out))
    rows = rows.where(_holds("whole", telling)).select("doc_id", "paragraph", F.posexplode(F.coalesce(sentences, one_line)).alias("sentence", "said"))
    lines = F.when((F.col("sentence") > 0) & sentence.rlike(r"\R"), F.concat(F.array(sentence), F.split(sentence, r"\R+")))
    rows = rows.where(sentence.isNotNull()).select("doc_id", "paragraph", "sentence", F.posexplode(F.coalesce(lines, F.array(sentence))).alias("line", "passage"))
    rows = rows.where(_holds("passage", telling) & passage.rlike(r"[\p{L}\p{N}]"))
    return rows.select("doc_id", "paragraph", "sentence", "line", words(passage).alias("tokens"))


@dataclass
class LicenceModel:
    """The fitted classifier, its terms and classes, and the least probability of a licence."""

    terms: CountVectorizerModel
    classifier: LogisticRegressionModel
    classes: list[str]
    least: float
    notices: dict[str, list[str]]
    ordinary_uses: dict[str, int]  # of each single term, how many ordinary paragraphs hold it

    def telling_words(self) -> tuple[str, ...]:
        """Words of which every paragraph taken for a licence holds at least one.

        Without them, not even all other terms together lift any licence above
        the class ``unknown``.
        """
        weights, base = self.classifier.coefficientMatrix.toArray(), self.classifier.interceptVector.toArray()
        gains = np.maximum(weights[1:] - weights[0], 0)  # classes by terms
        holds = np.array([[w in t.split(" ") for t in self.terms.vocabulary] for w in self.ordinary_uses])
        uses = np.array(list(self.ordinary_uses.values()))
        chosen: list[str] = []
        while (still := gains.sum(axis=1) + base[1:] - base[0] >= 0).any():
            # The word that takes most from the classes still in reach, for how often ordinary text has it.
            best = int((holds @ gains[still].sum(axis=0) / (1 + uses)).argmax())
            chosen.append(list(self.ordinary_uses)[best])
            gains[:, holds[best]] = 0
        return tuple(chosen)


def with_terms(rows: DataFrame) -> DataFrame:
    """Add ``terms``: a paragraph's words and its pairs of neighbouring words."""
    return NGram(n=2, inputCol="tokens", outputCol="pairs").transform(rows).withColumn("terms", F.concat("tokens", "pairs")).drop("pairs")


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", notices=NOTICES) -> LicenceModel:
    """Train on licence notices and on the ordinary paragraphs of all documents.

    Notices count whole and with words missing at either end. Ordinary paragraphs
    are those that neither name a licence nor share a five-word shingle with any
    notice; half of them train the class ``unknown``, the other half calibrate:
    the least probability of a licence is one that at most ``FALSE_ALARMS`` of
    their distinct passages reach, and at least one half. One passage may always
    reach it, so that no single odd one decides for the whole corpus.

    The classifier only sees which terms of the notices a passage holds, so
    passages alike in these are one row with a weight.
    """
    known = templates(docs.sparkSession, notices)
    cuts = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in range(3) for b in range(3)]))
    kept = F.greatest(F.size("tokens") - F.col("cut.a") - F.col("cut.b"), F.lit(3))
    licensed = known.withColumn("cut", cuts).select("family", F.slice("tokens", F.col("cut.a") + 1, kept).alias("tokens"))
    classes = [UNKNOWN, *notices]
    vocabulary = [r[0] for r in with_terms(known).select(F.explode("terms").alias("term")).distinct().orderBy("term").collect()]
    terms = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features")
    terms.setBinary(True)

    stage = Stager(docs.sparkSession)
    ordinary = stage(ordinary_passages(docs, doc_id, text, known, terms), "ordinary")
    training, calibrating = ordinary.where("half = 0"), ordinary.where("half = 1")
    label = F.array_position(F.lit(classes), F.col("family")).cast("double") - 1
    stated = terms.transform(with_terms(licensed)).select(label.alias("label"), "features", F.lit(1.0).alias("weight")).coalesce(1)
    most = ORDINARY_WEIGHT * stated.count()
    weight = min(1.0, most / (training.agg(F.sum("passages")).first()[0] or 1))
    rows = stated.unionByName(training.select(F.lit(0.0).alias("label"), "features", (F.col("passages") * weight).alias("weight")))
    regression = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=1e-4, maxIter=40, weightCol="weight")
    held = ordinary.agg(Summarizer.sum(F.col("features"), F.col("passages").cast("double"))).first()[0]
    uses = {t: int(n) for t, n in zip(vocabulary, held if held is not None else [0] * len(vocabulary)) if " " not in t}
    model = LicenceModel(terms, regression.fit(rows), classes, 0.0, notices, uses)
    model.least = least_probability(calibrating, model)
    return model


def ordinary_passages(docs: DataFrame, doc_id: str, text: str, known: DataFrame, terms: CountVectorizerModel) -> DataFrame:
    """``half, features, passages, texts``: how many passages of ordinary paragraphs hold the same terms, and how many distinct ones."""
    runs = [r[0] for r in known.select(F.explode(shingles(F.col("tokens")))).distinct().collect()]

    def licence(tokens: Column) -> Column:
        return F.array_join(tokens, " ").rlike(LICENCE_NAMES) | F.arrays_overlap(shingles(tokens), F.lit(runs))

    half = F.pmod(F.xxhash64("doc_id", "paragraph"), F.lit(2)).alias("half")
    found = terms.transform(with_terms(passages(docs, doc_id, text, left_out=licence)))
    alike = found.groupBy(half, "features", F.xxhash64("tokens").alias("said")).agg(F.count("*").alias("copies"))
    return alike.groupBy("half", "features").agg(F.sum("copies").alias("passages"), F.count("*").alias("texts"))


def least_probability(ordinary: DataFrame, model: LicenceModel) -> float:
    """The least probability, from one half on, that at most ``FALSE_ALARMS`` of the distinct ordinary passages reach."""
    allowed = max(1, int(FALSE_ALARMS * (ordinary.agg(F.sum("texts")).first()[0] or 0)))
    chance = F.col("chance")
    odds = F.ln(chance / F.greatest(1 - chance, F.lit(1e-15)))
    scored = with_chances(ordinary, model).select("texts", F.array_max("chances").alias("chance")).where(chance >= 0.5)
    steps = scored.groupBy(F.floor(odds * ODDS_STEPS).alias("step")).agg(F.sum("texts").alias("texts"))
    reached = 0
    for step, texts in sorted(map(tuple, steps.collect()), reverse=True):  # 35,000 at most
        reached += texts
        if reached > allowed:
            return 1 / (1 + math.exp(-(step + 1) / ODDS_STEPS))
    return 0.5


def with_chances(rows: DataFrame, model: LicenceModel) -> DataFrame:
    """Add ``chances``, the probability of each licence family, to rows with ``features``."""
    chances = F.slice(vector_to_array("probability"), 2, len(model.classes) - 1)  # all but the class unknown
    return model.classifier.transform(rows).select(*rows.columns, chances.alias("chances"))


def classify(rows: DataFrame, model: LicenceModel) -> DataFrame:
    """Add ``family`` and ``probability`` of the likeliest licence to rows with ``tokens``, where it reaches the least one."""
    columns = rows.columns
    found = with_chances(model.terms.transform(with_terms(rows)), model).withColumn("probability", F.array_max("chances"))
    found = found.where(F.col("probability") >= model.least)
    family = F.element_at(F.lit(model.classes[1:]), F.array_position("chances", F.col("probability")).cast("int"))
    return found.select(*columns, family.alias("family"), "probability")


def find_licences(docs: DataFrame, model: LicenceModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, paragraph, family, probability, similarity`` of every licence that a paragraph is taken to state.

    ``similarity`` is the share of the shingles of the family's closest template
    that occur in the paragraph; from ``CONFIRMED_FROM`` on it confirms the
    prediction. Without it, a paragraph of several lines is judged by its
    sentences, and a line only where its sentence is not confirmed as a whole.
    Documents without notices, and null or empty texts, have no row.
    """
    telling = model.telling_words()
    found = classify(passages(docs.where(_holds(text, telling)), doc_id, text, telling), model)
    by_family = templates(docs.sparkSession, model.notices).groupBy(F.col("family").alias("of_family"))
    known = by_family.agg(F.collect_list(shingles(F.col("tokens"))).alias("known"))  # a row for each family
    own = shingles(F.col("tokens"))
    closest = F.array_max(F.transform("known", lambda t: F.size(F.array_intersect(t, own)) / F.size(t)))
    found = found.join(F.broadcast(known), F.col("family") == F.col("of_family")).select(
        "doc_id", "paragraph", "sentence", "line", "family", "probability", closest.alias("similarity")
    )
    confirmed = F.col("similarity") >= CONFIRMED_FROM
    settled = F.max(confirmed & (F.col("line") == 0)).over(Window.partitionBy("doc_id", "paragraph", "sentence"))
    found = found.withColumn("settled", settled).where(confirmed | (F.col("sentence") > 0) & ((F.col("line") == 0) | ~F.col("settled")))
    return found.groupBy("doc_id", "paragraph", "family").agg(
        F.max("probability").alias("probability"), F.max("similarity").alias("similarity")
    )
