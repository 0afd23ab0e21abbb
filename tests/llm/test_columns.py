"""Quality rules, source mix, line spread and licence scan against plain Python. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pressline.llm.license_scan import BASE_PHRASES, KEYWORDS, NAME_RANK, NAMED, license_findings, signatures
from pressline.llm.line_spread import without_boilerplate
from pressline.llm.quality_rules import PATH, binomial_tail, fit_cutoffs, keep_good_documents, quality_verdicts
from pressline.llm.source_mix import mix_plan, mixed_documents, source_targets

DOCUMENTS = "doc_id long, text string, lang string, source string, n_words string"
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a b c a b c a b",
    "x y z\nx y z\n\n\nx y z \n##$",
    "Größe bleibt ein Wort | # 😀",
    " ".join(f"w{i}" for i in range(3000)),
    "the cat sat " * 400,
    "ALL RIGHTS reserved. Cc-by 4.0; cc by\ngeneral public license, version 3",
]


def documents(spark, texts=TEXTS):
    rows = [(i, t, None if i % 5 == 4 else "en", f"s{i % 3}" if i % 4 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality long, toxic long")


def expected_counts(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    repeated = {p for i, x in enumerate(windows) if often[x] > 1 for p in (i, i + 1, i + 2)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts(spark):
    for r in quality_verdicts(documents(spark), labels(spark)).collect():
        counts = expected_counts(TEXTS[r.doc_id])
        assert tuple(r)[1:6] == counts
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert (r.base_failed, r.kept) == (failed, not failed)


def test_good_documents_keep_their_columns(spark):
    kept = keep_good_documents(documents(spark), labels(spark))
    assert kept.columns == documents(spark).columns
    assert [r.doc_id for r in kept.collect()] == [7]
    assert keep_good_documents(documents(spark, []), labels(spark)).count() == 0


def test_cutoffs_are_proven(spark):
    # Of 301 good rows in en one is rejected from step 9 on, of 301 in de seven are.
    rows = [("en", None, True)] * 300 + [("en", 9, True)] + [("fr", None, True)] * 20
    rows += [("de", None, True)] * 294 + [("de", 9, True)] * 7
    found = fit_cutoffs(spark.createDataFrame(rows, "stratum string, first_step int, good boolean"), 0.02, 0.1, 5)
    assert _tail(0, 301, 0.02) <= _tail(1, 301, 0.02) <= 0.02 < _tail(7, 301, 0.02)
    assert {tuple(r) for r in found.collect()} == {("en", len(PATH) - 1), ("de", 8)}


def test_each_share_has_its_own_cutoff(spark):
    # Made-up texts: the good ones repeat a third of their lines, the last one holds some symbols.
    lines = lambda i: [" ".join(f"w{i}x{j}y{k}" for k in range(10)) for j in range(8)]
    good = ["\n".join(lines(i) + ["so it goes"] * 5) for i in range(250)]
    texts = [*good, "\n".join(lines(250)) + "#" * 60]
    docs = documents(spark, texts).withColumn("lang", F.lit("en"))
    verdicts = {r.doc_id: r for r in quality_verdicts(docs, labels(spark, [(i, 1, 0) for i in range(250)])).collect()}
    assert 0.05 < verdicts[250].n_symbols / verdicts[250].word_chars < 0.2
    assert [i for i, r in verdicts.items() if not r.kept] == [250]


def _tail(k, n, p):
    return sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))


@pytest.mark.parametrize("k,n,p", [(0, 10, 0.3), (3, 400, 0.02), (40, 5000, 0.01), (9, 10, 0.3)])
def test_binomial_tail(spark, k, n, p):
    found = spark.range(1).select(binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
    assert found == pytest.approx(_tail(k, n, p) if k < n * p else 1.0, rel=1e-9)


def expected_targets(sizes, weights=(5, 2, 1)):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 3 * sizes[s]}
        for s in full or free:
            target[s] = 3.0 * sizes[s] if full else level * weight[s]
            left -= target[s]
        free -= full or set(free)
    return target


@pytest.mark.parametrize(
    "sizes",
    [{"b": 10, "a": 1, None: 500, "é": 40, "Z": 7}, {"a": 0, "b": 5}, {"a": 0}, {"a": 1, "b": 1, "c": 1000}],
)
def test_source_targets(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"))
    got = {r.source: r.target for r in found.collect()}
    assert got == pytest.approx(expected_targets(sizes))


def test_mix_takes_what_it_plans(spark):
    docs = documents(spark, [f"word {i} " * (i % 7 + 1) for i in range(600)])
    plan = {r.doc_id: r for r in mix_plan(docs).collect()}
    assert plan == {r.doc_id: r for r in mix_plan(docs.repartition(5)).collect()}
    assert all(r.taken <= 3 * r["size"] for r in plan.values())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    often = Counter(r.doc_id for r in mixed.collect())
    assert all(often[d] * r["size"] == r.taken for d, r in plan.items())
    assert mix_plan(documents(spark, [])).count() == mixed_documents(documents(spark, [])).count() == 0


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(8)
    rows = [(i, "word " * rng.randint(20, 900), f"s{i % 12}") for i in range(120)]
    taken, target = Counter(), {}
    for r in mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        source = f"s{r.doc_id % 12}"
        taken[source] += r.taken
        target[source] = r.target
    assert len(target) == 12
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target)


def test_only_widespread_lines_go(spark):
    banner = "please accept our cookies to go on"
    rows = [(i, f"own line number {i} stays here\n{banner}\nmore of text {i} here too", "en", f"site{i % 9}", "x") for i in range(18)]
    rows += [(50, banner, "en", "site1", "x"), (51, None, None, None, None), (52, "", "en", "s", "x")]
    rows += [(60 + i, "this line is on few sites only", "en", f"site{i % 7}", "x") for i in range(30)]
    found = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert found[3] == "own line number 3 stays here\nmore of text 3 here too"
    assert found[50] == "" and found[51] is None and found[52] == ""
    assert found[60] == "this line is on few sites only" and len(found) == len(rows)


def test_short_lines_need_more_sites(spark):
    own = "own line number {} stays here for good"
    rows = [(i, f"{own.format(i)}\nAll rights reserved.", "en", f"site{i}", "x") for i in range(16)]
    rows += [(20 + i, f"{own.format(20 + i)}\nRead more", "en", f"site{i}", "x") for i in range(15)]
    # Widespread lines make up more than half of these texts.
    banner = "please accept all our cookies"
    rows += [(40 + i, f"{own.format(i)[:32]}\n{banner}\nAll rights reserved.", "en", f"site{i}", "x") for i in range(8)]
    found = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert found[3] == own.format(3) and found[23] == f"{own.format(23)}\nRead more"
    assert found[43] == own.format(3)[:32]
    # The first document with a line keeps it.
    assert found[0] == f"{own.format(0)}\nAll rights reserved." and banner in found[40]


def without_boilerplate_by_definition(rows):
    sites, first = {}, {}
    for text in {r[1] for r in rows if r[1]}:
        owner = min((r[3] is not None, r[3]) for r in rows if r[1] == text)
        for line in {x.strip() for x in text.split("\n")} - {""}:
            sites.setdefault(line, {}).setdefault(text, owner)
    for doc_id, text, *_ in rows:
        for line in (x.strip() for x in (text or "").split("\n")):
            known = first.get(line)
            first[line] = doc_id if known is None else known if doc_id is None else min(known, doc_id)
    return {
        line: first[line] for line, owners in sites.items() if len(set(owners.values())) >= (8 if len(line.split()) >= 5 else 16)
    }


def test_line_removal_by_definition(spark):
    rng = random.Random(8)
    # Which site of a copied text counts is not promised, so each copied text stays on one site here.
    shared = [f"line {i} that sites share" if i % 2 else f"menu {i}" for i in range(40)]
    texts = ["\n".join([*rng.sample(shared, rng.randint(0, 6)), f"own text of document {i}", " "]) for i in range(400)]
    rows = [(i if i % 90 else None, t, "en", f"site{rng.randint(0, rng.choice([5, 30]))}", "x") for i, t in enumerate(texts)]
    rows += rows[:9] + [(500, "\n".join(shared), "en", None, "x"), (501, "long line " * 20_000 + "\n" + shared[1], "en", "site1", "x")]
    widespread = without_boilerplate_by_definition(rows)
    assert 5 < len(widespread) < 40
    removed = lambda i, line: line in widespread and widespread[line] != i
    expected = [(i, "\n".join(x for x in t.split("\n") if not removed(i, x.strip()))) for i, t, *_ in rows]
    key = lambda r: (r[0] is not None, r[0], r[1])
    found = without_boilerplate(spark.createDataFrame(rows, DOCUMENTS)).select("doc_id", "text").collect()
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert without_boilerplate(documents(spark, [])).count() == 0


def test_copies_are_no_boilerplate(spark):
    text = "first line of a text that many copied\nand the second line of it"
    rows = [(i, text, "en", f"site{i}", "x") for i in range(30)]
    assert {r.text for r in without_boilerplate(spark.createDataFrame(rows, DOCUMENTS)).collect()} == {text}


def test_license_places(spark):
    for r in license_findings(documents(spark)).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[r.doc_id] or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        hits = [(i, x) for p, x in BASE_PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
        places = [i for i, _ in hits]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(w), len(hits), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in hits}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize(
    "text,label",
    [
        ("Released under the MIT License.", "mit"),
        ("licensed under the Apache License, Version 2.0", "apache-2.0"),
        ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"),
        ("Mozilla Public License Version 2.0 license", "mpl-2.0"),
        ("ein Text mit Lizenz", ""),
    ],
)
def test_specific_signature_wins(spark, text, label):
    assert license_findings(documents(spark, [text])).first().labels == label


def shortest(pattern):
    """The shortest texts that the pattern of a rule matches, one for each choice, with words apart."""
    group = re.search(r"\(([^()]*)\)([?+]?)", pattern)
    if not group:
        plain = re.sub(r"(\[[^]]*\]|[^ ])\?", "", pattern).replace(" ?", " ").replace("[0-9]{3}", "000").replace(r"\w+", "word")
        return {re.sub(r"\[(.)[^]]*\]", r"\1", plain)}
    choices = [""] if group[2] == "?" else group[1].split("|")
    return set().union(*[shortest(pattern[: group.start()] + c + pattern[group.end() :]) for c in choices])


def test_every_rule_passes_the_keywords():
    tried = 0
    for first, pattern, _, rank, _ in signatures():
        for text in shortest(re.sub(r"^\\w\+", first, pattern)):
            assert re.search(f"^(?:{pattern})$", text), (pattern, text)
            if rank != NAME_RANK or re.search(NAMED, text):
                tried += 1
                assert set(text.split()) & set(KEYWORDS), text
    assert tried > 300


@pytest.mark.parametrize(
    "text,label",
    [
        ("No part of this book may be reproduced", "no-redistribution"),
        ("no part of this may be copied", "no-redistribution"),
        ("see the accompanying copying file", "see-license"),
    ],
)
def test_notices_without_a_name(spark, text, label):
    assert license_findings(documents(spark, [text])).first().labels == label


HEADERS = {
    "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Eclipse Public License - v 2.0": "epl-2.0",
    "CC BY-SA 4.0": "cc-by-sa",
    "CC BY 4.0": "cc-by-4.0",
    "CC0 1.0 Universal": "cc0-1.0",
    "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc",
    "GNU General Public License, version 3": "gpl-3.0",
    "under the terms of the GNU General Public License as published by the Free Software Foundation; "
    "either version 2 of the License, or any later version": "gpl-2.0",
    "the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1": "lgpl-2.1",
    "the GNU Affero General Public License as published by the Free Software Foundation": "agpl",
    "GNU Free Documentation License, Version 1.3": "gfdl-1.3",
    "Apache License, Version 2.0": "apache-2.0",
    "Apache Software License, Version 1.1": "apache-1.1",
    "The Artistic License 2.0": "artistic-2.0",
    "BSD 3-Clause License": "bsd-3-clause",
    "Boost Software License - Version 1.0": "boost-1.0",
    "Common Development and Distribution License (CDDL) Version 1.0": "cddl-1.0",
    "Common Public License Version 1.0": "cpl-1.0",
    "Educational Community License, Version 2.0": "ecl-2.0",
    "European Union Public Licence v. 1.2": "eupl-1.2",
    "ISC License": "isc",
    "LaTeX Project Public License, version 1.3c": "lppl-1.3c",
    "The MIT License (MIT)": "mit",
    "Microsoft Public License": "ms-pl",
    "Mulan Permissive Software License, Version 2": "mulan-2.0",
    "Open Database License v1.0": "odbl-1.0",
    "SIL Open Font License, Version 1.1": "ofl-1.1",
    "Open Government Licence v3.0": "ogl-3.0",
    "Open Software License version 3.0": "osl-3.0",
    "The PHP License, version 3.01": "php-3.01",
    "Python Software Foundation License Version 2": "psf-2.0",
    "Server Side Public License, version 1": "sspl-1.0",
    "Business Source License 1.1": "bsl-1.1",
    "The Unlicense": "unlicense",
    "Universal Permissive License v 1.0": "upl-1.0",
    "zlib License": "zlib",
    "Zope Public License (ZPL) Version 2.1": "zpl-2.1",
    "PHP 3.0, Apache 2.0 servers, open government 2 and MIT": "",
}


def test_standard_headers(spark):
    found = {r.doc_id: set(r.labels.split(",")) for r in license_findings(documents(spark, list(HEADERS))).collect()}
    # The basic phrases are reported beside the names that hold them.
    wrong = {t: found[i] for i, (t, x) in enumerate(HEADERS.items()) if found[i] - {"gpl", "cc-by"} != {x}}
    assert wrong == {}


@pytest.mark.parametrize(
    "text, label",
    [
        ("GNU Free Documentation License 1.2", "gfdl-1.2"),
        ("under the EUPL 1.1", "eupl-1.1"),
        ("Open Government Licence v2.0", "ogl-2.0"),
        ("released under the CDDL 1.1", "cddl-1.1"),
        ("Zope Public License 2.0", "zpl-2.0"),
        ("Apple Public Source License Version 1.1", "apsl-1.1"),
        ("licensed under the Academic Free License version 3", "afl-3.0"),
        ("Academic Free License", "afl"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files (the \"Software\"), to deal in the Software without restriction",
            "mit",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met",
            "bsd",
        ),
        ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED", "no-warranty"),
    ],
)
def test_versions_and_wordings(spark, text, label):
    assert license_findings(documents(spark, [text])).first().labels == label
