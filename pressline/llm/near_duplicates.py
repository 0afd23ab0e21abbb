"""Classes of near-duplicate documents.

Documents are compared by their sets of five-word shingles. Two texts are linked
if the Jaccard similarity of their sets is at least 0.8, and a class is whatever
links join, directly or through others.

1. One pass over the texts makes a dart signature, its band keys and a digest.
   Texts with the same words count as one from here on.
2. Texts that share a band key are candidates. In each bucket every text proposes
   its most similar neighbour; buckets too large for one comparison are cut into
   parts and also propose the member nearest to what most members have in common.
   The proposals are checked on the texts themselves. That settles large groups
   of copies in a time that grows with their size, not with its square.
3. Texts that share a bucket but are not in one class yet are compared again. First
   each proposes its most similar partner outside its class. Then every similar pair
   that is left between classes is checked, so that no link between them is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.llm.arrow import small_batches, whole_groups
from pressline.llm.darts import mix, signatures
from pressline.operators.graph import components
from pressline.operators.joins import broadcast_checked
from pressline.runtime import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 5
#: The bands take half of the coordinates; all of them serve to estimate a similarity.
COORDINATES = 2 * BANDS * ROWS
#: A pair with similarity 0.8 agrees in a smaller share of coordinates less than once in 1,000 times.
LIKELY = 0.71
#: Bits that count, modulo 2, how many shingles hash to them. Two texts differ in at least as many shingles as bits.
PARITY_BITS = 1024
#: Texts that one comparison holds at most.
PART = 1024
BROADCAST_IDS = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SKETCH = np.dtype([("samples", "u1", COORDINATES), ("parity", "<u8", PARITY_BITS // 64), ("size", "<i8")])


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """``(owner, hash)`` of the distinct shingles of each text, and a digest of its words.

    A text of fewer than five words is one shingle; one without words has none.
    """
    split = [(t or "").encode().split() for t in texts]
    digests = [hashlib.md5(b" ".join(words)).digest() for words in split]
    padded = [w + [b""] * (SHINGLE_WORDS - len(w)) if 0 < len(w) < SHINGLE_WORDS else w for w in split]
    counts = np.array([len(w) for w in padded], dtype=np.int64)
    flat = np.array([w for words in padded for w in words], dtype=object)
    if not len(flat):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), digests
    words = pd.util.hash_array(flat)
    owner = np.repeat(np.arange(len(texts)), counts)
    n = len(words) - SHINGLE_WORDS + 1
    found = np.zeros(n, dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        found = mix(found + words[i : i + n] + _STEP)
    inside = owner[:n] == owner[SHINGLE_WORDS - 1 :]
    owner, found = owner[:n][inside], found[inside]
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], found[new], digests


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in small_batches(batches):
        owner, found, digests = shingles(part["text"].to_pylist())
        samples = signatures(owner, found, part.num_rows, COORDINATES)
        keys = np.zeros((part.num_rows, BANDS), dtype=np.uint64)
        for i in range(ROWS):
            keys = mix(keys + samples[:, i : BANDS * ROWS : ROWS] + _STEP)
        counts = np.bincount(owner, minlength=part.num_rows)
        bits = owner * PARITY_BITS + (found % np.uint64(PARITY_BITS)).astype(np.int64)
        parity = np.bincount(bits, minlength=part.num_rows * PARITY_BITS).astype(np.uint8) & 1
        sketches = np.empty(part.num_rows, dtype=_SKETCH)
        sketches["samples"] = samples.astype(np.uint8)
        sketches["parity"] = np.packbits(parity).view("<u8").reshape(part.num_rows, -1)
        sketches["size"] = counts
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": part["doc_id"],
                "digest": pa.array(digests, pa.binary()),
                "sketch": pa.array([s.tobytes() for s in sketches], pa.binary()),
                "bands": pa.array([k if c else [] for k, c in zip(keys.view(np.int64), counts)], pa.list_(pa.int64())),
            }
        )


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=_SKETCH)


def _may_link(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """False only where the similarity of two sketched texts is surely below ``SIMILARITY``."""
    differ = np.bitwise_count(a["parity"] ^ b["parity"]).sum(-1, dtype=np.int64)
    return differ * (1 + SIMILARITY) <= (a["size"] + b["size"]) * (1 - SIMILARITY) + 1e-6


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal coordinates of each row of ``a`` with the same row of ``b``."""
    return (a["samples"] == b["samples"]).mean(1, dtype=np.float32)


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal coordinates of every row of ``a`` with every row of ``b``; 0 for pairs that cannot link."""
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    for at in range(0, len(a), 64):
        i, j = np.nonzero(_may_link(a[at : at + 64, None], b[None]))
        out[at + i, j] = _alike(a[at + i], b[j])
    return out


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per member of a bucket its likeliest neighbour; per part of a large bucket its most typical member."""
    for table, starts in whole_groups(batches, ["key", "band", "part"]):
        ids, sketch = table["doc_id"].to_numpy(), _sketches(table)
        sizes = np.diff(starts)
        group = np.repeat(np.arange(len(sizes)), sizes)
        best = np.zeros(len(ids), dtype=np.float32)
        other = np.arange(len(ids))
        small = sizes <= 32
        # Small buckets are compared all at once: each row with the one so many places further on.
        for step in range(1, int(sizes[small].max(initial=1))):
            i = np.flatnonzero((group[step:] == group[:-step]) & small[group[:-step]])
            if not len(i):
                break
            j = i + step
            alike = _alike(sketch[i], sketch[j]) * _may_link(sketch[i], sketch[j])
            for x, y in ((i, j), (j, i)):
                better = alike > best[x]
                best[x[better]], other[x[better]] = alike[better], y[better]
        typical = []
        for g in np.flatnonzero(~small):
            rows = slice(starts[g], starts[g + 1])
            own = sketch[rows]
            alike = _agreement(own, own)
            np.fill_diagonal(alike, 0)
            best[rows], other[rows] = alike.max(1), starts[g] + alike.argmax(1)
            if table["parts"][int(starts[g])].as_py() > 1:
                samples = own["samples"]
                common = np.array([np.bincount(c, minlength=256).argmax() for c in samples.T], dtype=np.uint8)
                near = (samples == common).mean(1)
                typical.append((starts[g] + int(near.argmax()), float(near.max())))
        found = np.flatnonzero(best >= LIKELY)
        rows = np.concatenate([found, np.array([t[0] for t in typical], dtype=np.int64)])
        partner = pa.array(ids[other[found]].tolist() + [None] * len(typical), pa.int64())
        yield pa.RecordBatch.from_pydict(
            {
                "band": table["band"].to_numpy()[rows],
                "key": table["key"].to_numpy()[rows],
                "doc_id": ids[rows],
                "other": partner,
                "alike": np.concatenate([best[found], np.array([t[1] for t in typical])]).astype(np.float64),
            }
        )


def _compare(batches: Iterator[pa.RecordBatch], best_only: bool) -> Iterator[pa.RecordBatch]:
    """Likely pairs between classes: the strays of a part against its members.

    With ``best_only`` each stray names just its most similar member.
    """
    for table, starts in whole_groups(batches, ["key", "band", "s", "m"]):
        ids, sketch, label = table["doc_id"].to_numpy(), _sketches(table), table["label"].to_numpy()
        stray = table["stray"].to_numpy()
        pairs = []
        for a, b in zip(starts[:-1], starts[1:]):
            left, right = a + np.flatnonzero(stray[a:b]), a + np.flatnonzero(~stray[a:b])
            if len(left) and len(right):
                alike = _agreement(sketch[left], sketch[right])
                alike[label[left][:, None] == label[right][None]] = 0
                if best_only:
                    i = np.flatnonzero(alike.max(1) >= LIKELY)
                    j = alike[i].argmax(1)
                else:
                    i, j = np.nonzero(alike >= LIKELY)
                pairs.append(np.stack([ids[left[i]], ids[right[j]]]))
        found = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"a": found.min(0), "b": found.max(0)})


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of texts whose shingle sets are similar enough."""
    for part in small_batches(batches, 128):
        n = part.num_rows
        owner, found, _ = shingles(part["text_a"].to_pylist() + part["text_b"].to_pylist())
        sizes = np.bincount(owner, minlength=2 * n)
        pair = owner % n
        order = np.lexsort((found, pair))
        pair, found = pair[order], found[order]
        same = (pair[1:] == pair[:-1]) & (found[1:] == found[:-1])
        common = np.bincount(pair[1:][same], minlength=n)
        union = sizes[:n] + sizes[n:] - common
        keep = pa.array((union > 0) & (common >= SIMILARITY * union - 1e-9))
        yield pa.RecordBatch.from_pydict({"a": part["a"].filter(keep), "b": part["b"].filter(keep)})


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(_similar, "a long, b long").checkpoint()


def _parts(count: str) -> F.Column:
    return F.ceil(F.col(count) / PART).cast("int")


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def _pairs_between_classes(
    members: DataFrame, sketches: DataFrame, classes: DataFrame, best_only: bool
) -> DataFrame:
    """Likely pairs ``(a, b)`` that share a bucket but not a class."""
    labels = classes.select(F.col("id").alias("doc_id"), "component")
    labelled = members.join(labels, "doc_id", "left").withColumn("label", F.coalesce("component", "doc_id"))
    main = (
        labelled.groupBy("band", "key", "label")
        .agg(F.count("*").alias("size"))
        .groupBy("band", "key")
        .agg(F.max(F.struct("size", "label")).alias("main"), F.sum("size").alias("total"))
        .where("main.size < total")
        .select("band", "key", F.col("main.label").alias("main"), "total", (F.col("total") - F.col("main.size")).alias("strays"))
    )
    mixed = labelled.drop("n", "component").join(main, ["band", "key"])
    own = lambda count: F.pmod(F.xxhash64("doc_id"), _parts(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), _parts(count) - 1))
    columns = ("band", "key", "doc_id", "label", "stray", "s", "m")
    strays = mixed.where("label != main").withColumn("stray", F.lit(True)).withColumn("s", own("strays"))
    others = mixed.withColumn("stray", F.lit(False)).withColumn("m", own("total"))
    compared = strays.withColumn("m", each("total")).select(*columns).unionByName(
        others.withColumn("s", each("strays")).select(*columns)
    )
    dealt = _dealt(compared.join(sketches, "doc_id"), "key", "band", "s", "m")
    return dealt.mapInArrow(partial(_compare, best_only=best_only), "a long, b long").distinct()


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``(doc_id, class_id, kept)`` for every document.

    ``class_id`` is the smallest ``doc_id`` of the class, and ``kept`` marks that
    document. Null and blank texts are copies of each other. Rows that repeat a
    ``doc_id`` count as one document. Rows without one can't be told apart, so they are
    compared with nothing and kept, without a class. An empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    everything = texts.mapInArrow(_sign, "doc_id long, digest binary, sketch binary, bands array<long>").checkpoint()
    signed = everything.where("doc_id IS NOT NULL")
    first = F.min(F.struct("doc_id", "bands")).alias("first")
    unique = signed.groupBy("digest").agg(first).select("digest", "first.*").checkpoint()

    bands = unique.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = bands.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = bands.join(shared, ["band", "key"]).checkpoint()
    candidates = members.select("doc_id").distinct()
    # Most texts share no bucket, so only the sketches of those that do are moved. A text is
    # in many buckets, so its sketch joins them only where they are compared.
    compared = unique.select("doc_id", "digest").join(candidates, "doc_id", "left_semi").checkpoint()
    sketches = signed.join(broadcast_checked(compared), ["doc_id", "digest"], "left_semi")
    sketches = sketches.dropDuplicates(["doc_id", "digest"]).select("doc_id", "sketch").checkpoint()
    candidate_texts = texts.join(broadcast_checked(candidates, BROADCAST_IDS), "doc_id", "left_semi").checkpoint()

    part = F.pmod(F.xxhash64("doc_id"), _parts("n")).cast("int")
    parted = members.withColumns({"part": part, "parts": _parts("n")})
    dealt = _dealt(parted.join(sketches, "doc_id"), "key", "band", "part")
    proposed = dealt.mapInArrow(_propose, "band int, key long, doc_id long, other long, alike double").checkpoint()
    nearest = (
        proposed.where("other is not null").groupBy("doc_id").agg(F.max_by("other", F.struct("alike", "other")).alias("other"))
    )
    centres = proposed.where("other is null").groupBy("band", "key").agg(F.max_by("doc_id", "alike").alias("other"))
    stars = members.where(F.col("n") > PART).join(centres, ["band", "key"]).select("doc_id", "other")
    ordered = (F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
    pairs = nearest.unionByName(stars).where("doc_id != other").select(*ordered).distinct().checkpoint()
    classes = components(_links(pairs, candidate_texts), "a", "b")

    for best_only in (True, False):
        between = _pairs_between_classes(members, sketches, classes, best_only)
        between = between.join(pairs, ["a", "b"], "left_anti").checkpoint()
        pairs = pairs.unionByName(between)
        found = _links(between, candidate_texts)
        if not found.isEmpty():
            classes = components(classes.toDF("a", "b").unionByName(found), "a", "b")

    firsts = unique.select("digest", F.col("doc_id").alias("first_id")).join(
        classes.withColumnRenamed("id", "first_id"), "first_id", "left"
    )
    named = firsts.select("digest", F.coalesce("component", "first_id").alias("class_id"))
    placed = signed.select("doc_id", "digest").join(named, "digest").select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept")
    )
    unnamed = everything.where("doc_id IS NULL")
    return placed.unionByName(unnamed.select("doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(True).alias("kept")))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: the one with the smallest ``doc_id`` of each class stays.

    Of rows that repeat a ``doc_id`` one stays too.
    """
    classes = near_duplicate_classes(documents).checkpoint()
    dropped = classes.where("not kept").select("doc_id").distinct()
    left = documents.join(broadcast_checked(dropped, BROADCAST_IDS), "doc_id", "left_anti").select(*documents.columns)
    repeated = classes.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*documents.columns)
    return left.join(repeated, "doc_id", "left_anti").select(*documents.columns).unionByName(once)
