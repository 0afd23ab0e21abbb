"""Find licence notices in texts with ordered signature rules.

A text is cut into lower-case words. Only texts that hold a keyword are scanned,
and only from words that some rule begins with. Each licence name yields several
signatures, from a full notice ("licensed under the terms of the ...") to the name
alone, if it holds "license" or can mean nothing else. Where detections overlap, one that lies inside another of the
same or a higher rank is suppressed, so "GNU General Public License, version 3"
reports its version only. A few basic phrases are always reported.

Everything here is built from Spark column expressions.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Every signature holds one of these words.
KEYWORDS = (
    *("license", "licence", "licensed", "released", "distributed", "spdx", "cc", "reserved", "copyright"),
    *("reproduced", "copied", "copying", "general", "granted", "redistribution", "endorse", "advertising", "permitted"),
    *("unencumbered", "warranty"),
    *("cc0", "creative", "unlicense", "bsd", "gpl", "agpl", "lgpl", "gfdl", "mpl", "epl", "eupl", "cddl", "cecill", "odbl"),
)
#: Words from the start of a detection that a signature may look at.
REACH = 24

#: (rank, score, first words, pattern around a name)
FORMS = (
    (0, 1.0, ("licensed", "released", "distributed"),
     r"\w+ under( the)?( terms( and conditions)? of( the)?)?( an?)? {name}( licen[sc]e)?"),
    (0, 1.0, ("spdx",), r"spdx license identifier {name}"),
    (1, 0.9, (), r"{name}( licen[sc]e)?"),
)
NAME_RANK = 1
#: What a name without a notice must hold. A version is enough only behind names that are
#: no common words or software: "PHP 3.0" and "open government 2" are no licences.
NAMED = (
    r"licen[sc]e|^cc0|^cc by|^creative commons (attribution|zero|cc0)"
    r"|^(bsd|gnu gpl|a?gpl|lgpl|gfdl|mpl|epl|eupl|cddl|cecill|odbl)\b.* v?[0-9]"
)
#: Notices without a licence name.
NOTICES = (
    ("copyright", "copyright", r"copyright( c| ©)?( [12][0-9]{3})+"),
    ("proprietary", "all", r"all rights reserved( worldwide)?"),
    ("no-redistribution", "no", r"no part of this (\w+ )?(may|shall) be (reproduced|copied|distributed)"),
    ("see-license", "see", r"see( the)? (accompanying )?(license|licence|copying)( file)?"),
)
#: Sentences of common licences, which often stand in a text without the licence's name.
WORDINGS = (
    ("mit", "granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("boost", "granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising materials mentioning features or use of this software must display"),
    ("isc", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("apache", "required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("unlicense", "unencumbered software released into the public domain"),
    ("fsf-all-permissive", "permitted in any medium without royalty provided the copyright notice and this notice are preserved"),
    ("verbatim-copies", "permitted to copy and distribute verbatim copies of this license document"),
    ("no-warranty", "provided as is without (warranty of any kind|any express or implied warranty)"),
)
#: A version as it reads in words: "2.0" becomes "2 0".
VERSION = r"[0-9]+[a-c]?( [0-9]+[a-c]?)*"
BASE_RANK, NOTICE_RANK = 9, 2


def signatures() -> list[tuple[str, str, str, int, float]]:
    """``(first word, pattern, label, rank, score)`` of every rule."""
    rules = [(p.split()[0], p, label, BASE_RANK, 0.5) for p, label in BASE_PHRASES.items()]
    rules += [(word, pattern, label, NOTICE_RANK, 0.6) for label, word, pattern in NOTICES]
    rules += [(pattern.split()[0], pattern, label, NOTICE_RANK, 0.9) for label, pattern in WORDINGS]
    names = resources.files(__package__).joinpath("license_signatures.txt").read_text(encoding="utf-8")
    for line in names.splitlines():
        if line.startswith("#"):
            continue
        label, name = line.replace("{version}", VERSION).split(" ", 1)
        for rank, score, starts, form in FORMS:
            pattern = form.replace("{name}", name)
            rules += [(word, pattern, label, rank, score) for word in starts or (re.match(r"\w+", name)[0],)]
    return rules


def license_words(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters and digits and of any other character beyond ASCII."""
    spaced = F.btrim(F.regexp_replace(F.translate(text, UPPER, LOWER), BREAKS, " "))
    return F.when(F.length(spaced) > 0, F.split(spaced, " ")).otherwise(F.array().cast("array<string>"))


def _rules(spark: SparkSession) -> DataFrame:
    rows = [(w, f"^(?:{p})(?= |$)", label, rank, score) for w, p, label, rank, score in signatures()]
    return spark.createDataFrame(rows, "word string, pattern string, label string, rank int, score double")


def license_findings(documents: DataFrame) -> DataFrame:
    """One row per document with its licence labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the places
    of the basic phrases; ``labels`` and ``score`` (the surest finding, 0 without
    any) cover all rules. A null text has no words. Repeated documents each get a row.
    """
    rules = _rules(documents.sparkSession)
    starts = sorted({r[0] for r in signatures()})
    w = F.col("w")
    places = F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: F.get(w, i).isin(starts))
    window = lambda i: F.struct(i.alias("start"), F.get(w, i).alias("word"), F.array_join(F.slice(w, i + 1, REACH), " ").alias("words"))
    scanned = F.arrays_overlap(w, F.array(*[F.lit(k) for k in KEYWORDS]))
    words = documents.select("doc_id", license_words(F.coalesce(F.col("text"), F.lit(""))).alias("w"))
    texts = words.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size(w).cast("long").alias("n_words"),
        F.when((F.size(w) > 0) & scanned, F.transform(places, window)).alias("windows"),
    ).checkpoint()

    # The rules are a fixed list, so they are broadcast.
    tried = texts.select("row", F.inline("windows")).join(F.broadcast(rules), "word")
    match = F.regexp_substr("words", F.col("pattern"))
    found = tried.select("row", "start", "label", "rank", "score", match.alias("match"))
    named = (F.col("rank") != NAME_RANK) | F.col("match").rlike(NAMED)
    found = found.where(F.col("match").isNotNull() & named)
    # "3" and "3.0" are the same version.
    version = F.replace(F.regexp_extract("match", rf"(?: |^| v)({VERSION})(?: licen[sc]e| universal)*$", 1), F.lit(" "), F.lit("."))
    version = F.when(version.rlike("^[0-9]+$"), F.concat(version, F.lit(".0"))).otherwise(version)
    family = F.rtrim("label", F.lit("*"))
    full = F.when(version == "", family).otherwise(F.concat_ws("-", family, version))
    found = found.withColumn("label", F.when(F.endswith("label", F.lit("*")), full).otherwise(F.col("label")))
    found = found.withColumn("end", F.col("start") + F.size(F.split("match", " ")))
    earlier = (
        Window.partitionBy("row")
        .orderBy("start", F.desc("end"), "rank", "label")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # What starts no later and ends no earlier contains a detection.
    inside = F.lit(False)
    for rank in range(NOTICE_RANK + 1):
        reach = F.max(F.when(F.col("rank") == rank, F.col("end"))).over(earlier)
        inside = inside | F.coalesce((F.col("rank") >= rank) & (reach >= F.col("end")), F.lit(False))
    base = F.col("rank") == BASE_RANK
    kept = found.withColumn("inside", inside).where(base | ~F.col("inside"))
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    by_row = kept.groupBy("row").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    return texts.select("row", "doc_id", "n_words").join(by_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
