"""Licence notices in documents, paragraph by paragraph.

A sparse logistic regression over one- and two-word sequences names the licence family of each paragraph, or
``unknown``.  It is trained on the notices below and on everyday sentences with the same words, and its
confidence is calibrated on variants that it was not trained on.  The share of the family's notice that the paragraph
repeats confirms the prediction.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
CONFIRMED = 0.6  # share of the nearest notice's sequences that a paragraph must repeat
#: A paragraph with any of these speaks of rights and is listed even if it names no licence.
MENTION = r"(?i)licen[cs]|copyright|copyleft|warrant|public domain|rights reserved|creative commons|permission|\bspdx\b"

#: Usual short notices of each family.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License",
        "distributed under the Apache Software License",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "released under the GPL license version 2 or later",
        "Licensed under GPLv2 or GPLv3",
        "covered by the GNU GPL version 3",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License, CC BY-SA 3.0",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC-ND 4.0, no commercial use",
    ],
    "public-domain": [
        "This work has been dedicated to the public domain under CC0 1.0 Universal.",
        "The author has placed this work in the public domain and waives all copyright.",
        "Made available under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "Copyright 2020 the authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "All rights reserved; unauthorized copying of this file is strictly prohibited; proprietary license",
    ],
}
#: Sentences that share words with the notices but license nothing.
EVERYDAY = """You need a driving licence to rent a car in this city.
The licence plate of the van was covered with mud.
Parliament debated copyright and the terms of public works in general.
She asked for permission to use the public garden under the bridge.
The warranty covers parts and work for two years.
He released the software version of the song without permission.
The Apache helicopter was permitted to land without a license.
Students at MIT study general physics and source texts.
A fishing license is free of charge for any person under sixteen.
The bar lost its liquor license and was subject to a fine.
The magazine wrote about copyright in the creative industry.
No license is needed to work from home.
The officer may modify the permission in writing.
The commons behind the village are open to the public.
They restored the common and distributed free food.
A warrant was issued for his arrest under the law.
The film was released in 2019 and all of the actors came to the opening.
This version of the story is shorter, and the later one has 12 parts.
Food and water were distributed under the bridge by the soldiers.
It is not known who made the first one, or whether it was made in this town.
The text is available in the library and may be read by all.
You can use it with or without sugar, as long as it is not cold.
In 1984 the author moved to the coast and had 3 children.
The source of the river is in the north, 40 km from the border.
He wrote the code in 2 days, and she read the file by the fire.
All of them had to be at work by 8 or 9, except for the cook.
The table was reserved for 4 people, but no one came.
The general gave the order to free the prisoners.
This is the last part of the road to the sea, and it is the best.
The following conditions make the work of a farmer hard.
An international group of 20 students will be the subject of the next publication.
She has a copy of the book, and that is all that is left of it.""".split("\n")


def sequences(text: str) -> list[str]:
    """Distinct words and word pairs in lower case; every number is ``#``.  ``sequence_column`` does the same in Spark."""
    words = re.findall("[a-z#]+", re.sub(r"[0-9]+(\.[0-9]+)*", "#", text.lower()))
    return list(dict.fromkeys(words + [f"{a} {b}" for a, b in zip(words, words[1:])]))


def sequence_column(text: Column) -> Column:
    words = F.regexp_extract_all(F.regexp_replace(F.lower(text), r"[0-9]+(\.[0-9]+)*", "#"), F.lit("([a-z#]+)"), 1)
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


@dataclass
class LicenceModel:
    families: list[str]  # the last is UNKNOWN
    vocabulary: list[str]
    weights: np.ndarray  # sequences x families
    bias: np.ndarray


def _examples(rng: np.random.Generator, each: int) -> tuple[list[list[str]], np.ndarray]:
    """Shortened and embedded variants of every notice and everyday sentence."""
    filler = [w for line in EVERYDAY for w in line.split()]
    texts, labels = [], []
    for label, lines in enumerate([*NOTICES.values(), EVERYDAY]):
        for line in lines:
            for variant in range(each):
                words = line.split()
                if variant:
                    words = [w for w in words if rng.random() > 0.12] or words
                    around = rng.integers(0, 8, 2) if rng.random() < 0.5 else (0, 0)
                    words = [*rng.choice(filler, around[0]), *words, *rng.choice(filler, around[1])]
                texts.append(sequences(" ".join(words)))
                labels.append(label)
    for _ in range(each * 10):  # whole paragraphs of everyday text, and loose words of it
        lines = rng.choice(EVERYDAY, rng.integers(2, 12))
        texts.append(sequences(" ".join(lines if rng.random() < 0.5 else rng.choice(filler, rng.integers(1, 60)))))
        labels.append(len(NOTICES))
    return texts, np.array(labels)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_licences(each: int = 30, steps: int = 400, rate: float = 0.5, sparsity: float = 2e-4) -> LicenceModel:
    """Train by proximal gradient steps, which set the weights of useless sequences to zero, then calibrate."""
    rng = np.random.default_rng(23)
    vocabulary = sorted({s for lines in NOTICES.values() for line in lines for s in sequences(line)})
    place = {s: i for i, s in enumerate(vocabulary)}

    def matrix(texts: list[list[str]]) -> np.ndarray:
        x = np.zeros((len(texts), len(vocabulary)))
        for row, text in enumerate(texts):
            x[row, [place[s] for s in text if s in place]] = 1
        return x

    texts, y = _examples(rng, each)
    x, families = matrix(texts), [*NOTICES, UNKNOWN]
    goal = np.eye(len(families))[y]
    weights, bias = np.zeros((len(vocabulary), len(families))), np.zeros(len(families))
    for _ in range(steps):
        error = (_softmax(x @ weights + bias) - goal) / len(x)
        weights -= rate * x.T @ error
        bias -= rate * error.sum(0)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0)
    unseen, labels = _examples(rng, 10)
    z = matrix(unseen) @ weights + bias
    scales = np.geomspace(0.3, 3, 25)
    loss = [-np.log(_softmax(z * s)[np.arange(len(labels)), labels] + 1e-12).mean() for s in scales]
    best = float(scales[int(np.argmin(loss))])
    used = np.flatnonzero(np.abs(weights).sum(1))
    return LicenceModel(families, [vocabulary[i] for i in used], weights[used] * best, bias * best)


def telling_words(model: LicenceModel) -> list[str]:
    """Words of which every paragraph that the model gives a licence family has at least one.

    All others, everyday words first, are left out as long as no text of them alone could outweigh ``unknown``.
    """
    gains = np.maximum(model.weights[:, :-1] - model.weights[:, -1:], 0)
    lead = model.bias[-1] - model.bias[:-1]
    usual = Counter(word for line in EVERYDAY for word in sequences(line))
    parts = [set(s.split()) for s in model.vocabulary]
    silent: set[str] = set()
    words = set().union(*parts)
    for word in sorted(words, key=lambda w: (-usual[w], w)):
        if (gains[[p <= silent | {word} for p in parts]].sum(0) < lead - 0.01).all():
            silent.add(word)
    return sorted(words - silent)


def _any_word(words: list[str]) -> str:
    """A pattern for lower-case text that has one of ``words``, as ``sequences`` cuts them."""
    starts = [f"{first}(?:{'|'.join(w[1:] for w in own)})" for first, own in groupby(words, lambda w: w[0])]
    listed = "|".join(starts).replace("#", "(?:#|[0-9]+)")
    return f"(?<![a-z0-9#])(?:{listed})(?![a-z0-9#])"


def _constant(values: list, kind: str | None = None) -> Column:
    column = F.split(F.lit("|".join(map(str, values))), r"\|")
    return column.cast(f"array<{kind}>") if kind else column


def _weighed(found: Column, table: Column, bias: float) -> Column:
    return F.aggregate(found, F.lit(bias), lambda total, x: total + F.coalesce(table[x], F.lit(0.0)))


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Every paragraph of ``docs(doc_id, text)`` that is a licence notice or speaks of rights, with its licence family.

    Paragraphs are the lines of the whole text.  Returns ``doc_id``, ``paragraph`` (line number from 0), ``family``
    (``unknown`` where no licence is likely), ``probability``, ``overlap`` (share of the family's nearest notice that
    the paragraph repeats) and ``confirmed``.  Null and empty texts give no row, nor do paragraphs without a licence
    that never mention rights; repeated rows give repeated results; further columns are ignored.
    """
    text = F.col("text").cast("string")
    telling = _any_word(telling_words(model))
    lines = docs.select("doc_id", F.posexplode(F.split(text, "\n")).alias("paragraph", "line"))
    lines = lines.withColumn("mention", F.col("line").rlike(MENTION))
    found = lines.where(F.col("mention") | F.lower("line").rlike(telling)).withColumn("found", sequence_column(F.col("line")))
    known = found.withColumn("known", F.array_intersect("found", _constant(model.vocabulary)))
    scores = []
    for family, (weights, bias) in enumerate(zip(model.weights.T, model.bias)):
        used = np.flatnonzero(weights)
        table = F.map_from_arrays(_constant([model.vocabulary[i] for i in used]), _constant([f"{weights[i]:.6f}" for i in used], "double"))
        score = _weighed(F.col("known"), table, float(bias))
        scores.append(F.struct(score.alias("score"), F.lit(model.families[family]).alias("family")))
    scored = known.withColumn("scores", F.array(*scores)).withColumn("best", F.array_max("scores"))
    total = F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x["score"] - F.col("best")["score"]))
    overlap = F.lit(0.0)
    for family, notices in NOTICES.items():
        shares = [F.size(F.array_intersect("found", _constant(sequences(n)))) / len(sequences(n)) for n in notices]
        overlap = F.when(F.col("best")["family"] == family, F.greatest(*shares)).otherwise(overlap)
    listed = F.when(F.col("mention") | (F.col("best")["family"] != UNKNOWN), F.array("best"))
    scored = scored.withColumn("best", F.explode(listed))  # a plain filter would be moved down and score every line twice
    result = scored.select("doc_id", "paragraph", F.col("best")["family"].alias("family"), (1 / total).alias("probability"), overlap.alias("overlap"))
    return result.withColumn("confirmed", F.col("overlap") >= CONFIRMED)
