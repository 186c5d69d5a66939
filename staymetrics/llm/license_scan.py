"""Find licence notices in documents, with SQL functions alone.

Notices and documents are compared as pairs of neighbouring words. Documents are cut into windows of
``WINDOW`` words that overlap by half; every window and every template window gets one MinHash per
band, and a shared value makes the template a candidate. The number of bands follows from the
shortest template, so that a window holding a whole notice is missed with a chance of at most
``MISSED``. Candidates are then checked exactly: the share of the template's pairs found around the
window must reach ``CONTAINED``. Notices of one family differ in few words, so of a family only the one that
is contained most fully counts around a window.

A MinHash collision needs a pair in common, so windows without any template pair are left out early.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 16
_STEP = WINDOW // 2
MISSED = 0.001
CONTAINED = 0.8

#: A catalogue may have this many word pairs; it is part of the query plan.
MAX_PAIRS = 100_000

#: Conditions that Creative Commons adds to attribution, short and in full.
CC_CONDITIONS = {"": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives", "-NC": "-NonCommercial", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}
GNU_LICENSES = {"GPL": "GNU General", "LGPL": "GNU Lesser General", "AGPL": "GNU Affero General"}

#: Family, licence and opening words of common notices, without version numbers.
NOTICES = [
    ("Apache", "Apache", "Licensed under the Apache License, Version"),
    ("BSD", "BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "MIT", "Released under the MIT License"),
    ("MIT", "MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL", "MPL", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("reserved", "All rights reserved", "All rights reserved"),
    *(("CC", f"CC BY{short}", f"Licensed under CC BY{short}") for short in CC_CONDITIONS),
    *(("CC", f"CC BY{short}", f"This work is licensed under a Creative Commons Attribution{full}") for short, full in CC_CONDITIONS.items()),
    *(("GNU", name, f"licensed under the {gnu} Public License, version") for name, gnu in GNU_LICENSES.items()),
    *(
        ("GNU", name, f"you can redistribute it and/or modify it under the terms of the {gnu} Public License as published by the Free Software Foundation")
        for name, gnu in GNU_LICENSES.items()
    ),
]


def default_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "family string, license string, text string")


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Hashes of neighbouring words, in order."""
    numbers = F.when(F.size(words) > 1, F.sequence(F.lit(1), F.size(words) - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(numbers, lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i)))


def _windows(pairs: Column, known: list[int]) -> Column:
    """Every window that has a known pair: its zero-based place ``at`` and its hashes in ``own``."""
    places = F.when(F.size(pairs) > 0, F.sequence(F.lit(0), F.size(pairs) - 1)).otherwise(F.array().cast("array<int>"))
    hits = F.filter(places, lambda i: F.get(pairs, i).isin(known))
    steps = F.array_distinct(F.transform(hits, lambda i: F.floor(i / _STEP).cast("int")))
    starts = F.array_distinct(F.flatten(F.transform(steps, lambda k: F.array(F.greatest(k - 1, F.lit(0)), k))))
    return F.transform(starts, lambda k: F.struct((k * _STEP).alias("at"), F.slice(pairs, k * _STEP + 1, WINDOW - 1).alias("own")))


def _seeded(band: int) -> Callable[[Column], Column]:
    return lambda h: F.xxhash64(h, F.lit(band))


def _bands(df: DataFrame, bands: int) -> DataFrame:
    """One row per window and band: ``band`` and the smallest hash in ``value``."""
    values = F.array(*(F.array_min(F.transform("window.own", _seeded(b))) for b in range(bands)))
    return df.select("*", F.posexplode(values).alias("band", "value"))


def license_notices(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """``(doc_id, license, first_word, contained)`` for every notice found.

    ``templates`` has ``family``, ``license`` and ``text``, of at least two words; a catalogue of more
    than ``MAX_PAIRS`` word pairs is refused. ``first_word`` is the place of the first window of ``documents`` the notice was found in and
    ``contained`` the share of its word pairs. Null and short texts hold no notices, and rows that
    repeat a ``doc_id`` are judged one by one. Other columns are ignored.
    """
    catalogue = templates.select("family", "license", _pairs(_words(F.col("text"))).alias("pairs"))
    catalogue = catalogue.where(F.size("pairs") > 0)
    facts = catalogue.agg(F.min(F.size("pairs")), F.array_distinct(F.flatten(F.collect_list("pairs"))), F.max(F.size("pairs")), F.sum(F.size("pairs"))).first()
    if (facts[3] or 0) > MAX_PAIRS:
        raise ValueError(f"the templates have {facts[3]} word pairs, more than {MAX_PAIRS}")
    shortest, known = min(facts[0] or 1, WINDOW - 1), facts[1] or [0]
    alike = shortest / (WINDOW - 1)
    bands = math.ceil(math.log(MISSED) / math.log(1 - alike)) if alike < 1 else 1

    # The row number names a row, and keeps filters from being moved below the costly hashing.
    words = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _words(F.col("text")).alias("words"))
    pairs = words.select(F.monotonically_increasing_id().alias("row"), "doc_id", _pairs(F.col("words")).alias("pairs"))
    longest = facts[2] or 0
    around = lambda w: F.slice(F.col("pairs"), F.greatest(w["at"] - longest, F.lit(0)) + 1, 2 * longest + WINDOW)
    windows = F.transform(_windows(F.col("pairs"), known), lambda w: F.struct(w["at"].alias("at"), w["own"].alias("own"), around(w).alias("around")))
    close = pairs.select("row", "doc_id", F.explode(windows).alias("window"))
    templates_cut = catalogue.select("family", F.explode(_windows(F.col("pairs"), known)).alias("window"))
    template_bands = _bands(templates_cut, bands).select("family", "band", "value").distinct()
    candidates = _bands(close, bands).join(F.broadcast(template_bands), ["band", "value"])
    families = catalogue.groupBy("family").agg(F.collect_list(F.struct("license", "pairs")).alias("variants"))
    contained = lambda v: F.size(F.array_intersect(v["pairs"], F.col("window.around"))) / F.size(F.array_distinct(v["pairs"]))
    judged = F.transform("variants", lambda v: F.struct(contained(v).alias("contained"), F.size(v["pairs"]).alias("pairs"), v["license"].alias("license")))
    best = candidates.join(F.broadcast(families), "family").select("row", "doc_id", "window.at", F.array_max(judged).alias("best"))
    found = best.select("row", "doc_id", "at", "best.license", "best.contained").where(F.col("contained") >= CONTAINED)
    return found.groupBy("row", "doc_id", "license").agg(F.min("at").alias("first_word"), F.max("contained").alias("contained")).drop("row")
