"""Link vectors that point the same way, by binary codes and exact reranking.

Equal vectors are merged first, so many copies cost no more than one. Iterative
quantization learns rotations after which the signs of a vector's coordinates form a
balanced binary code. The code is cut into short keys, one per table, and vectors that
share a key in any table are near if few bits of their whole codes differ. Only then are
their original vectors fetched and compared by cosine in double precision. The number of
bits per key follows the number of vectors, so that a bucket holds about ``BUCKET``
unrelated vectors at any size, and the number of tables follows from the wanted recall at
the threshold. Vectors of each length have codes and tables of their own.

The rotations are fitted on about ``FIT_ROWS`` vectors, drawn by hash. Every
vector is indexed, and every bucket is compared in full: large buckets are cut
into parts and each part meets each other part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.llm.arrow import whole_groups
from pressline.operators.graph import components
from pressline.operators.joins import broadcast_checked
from pressline.runtime import checkpoint_root

THRESHOLD = 0.95
MISSED = 0.005
BUCKET = 16
FIT_ROWS = 10_000
PART = 1024
BLOCK = ("size", "code", "place", "p", "q")
ROUNDS = 20
#: Standard deviations above the expected number of differing bits at the threshold.
SPREAD = 5
#: Groups of more equal vectors than this are few, so they can be broadcast.
MANY_EQUAL = 10_000


def plan_tables(n: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """``(tables, bits per key)`` for ``n`` vectors.

    A random hyperplane parts two vectors with probability angle / pi. The keys
    of a pair right at the threshold all differ once in ``1 / MISSED`` cases.
    """
    bits = max(4, round(math.log2(max(n, 1) / BUCKET))) if n > BUCKET else 4
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - same)), bits


def learn_rotations(sample: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """``(dimension, bits)`` projections: as many learned rotations side by side as it takes.

    Each rotation starts at random and alternates between the codes that fit the
    rotated sample and the rotation that fits the codes.
    """
    rng = np.random.default_rng(seed)
    d = sample.shape[1]
    found = []
    for _ in range(-(-bits // d)):
        rotation = np.linalg.qr(rng.standard_normal((d, d)))[0]
        for _ in range(ROUNDS if len(sample) >= d else 0):
            codes = np.where(sample @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(sample.T @ codes, full_matrices=False)
            rotation = left @ right
        found.append(rotation)
    return np.concatenate(found, axis=1)[:, :bits]


def farthest(bits: int, threshold: float = THRESHOLD) -> float:
    """The most bits in which codes of a pair at the threshold differ, but for a few pairs in a million."""
    differ = math.acos(threshold) / math.pi
    return bits * differ + SPREAD * math.sqrt(bits * differ * (1 - differ))


def unit_vector(components: list[float | None] | None) -> bytes | None:
    """The vector scaled to length 1, in double precision; None if it has no direction."""
    if not components or None in components:
        return None
    vector = np.array(components, dtype=np.float64)
    # Scaling by the largest component first keeps the squares in range.
    largest = np.abs(vector).max()
    if not 0 < largest < np.inf:
        return None
    vector = vector / largest
    return (vector / np.linalg.norm(vector) + 0.0).tobytes()


def _matrix(column: pa.ChunkedArray | pa.Array, dtype: type, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(rows, -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks of vectors of one length, and where each block starts in them (and the last ends)."""
    for table, starts in whole_groups(batches, BLOCK):
        sizes = table["size"].to_numpy()[starts[:-1]] if table.num_rows else np.zeros(0)
        for blocks in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(sizes)) + 1):
            if len(blocks):
                first, last = starts[blocks[0]], starts[blocks[-1] + 1]
                yield table.slice(first, last - first), starts[blocks[0] : blocks[-1] + 2] - first


def _sides(table: pa.Table, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Rows of both sides of every block, and whether both are the same."""
    side, own = table["side"].to_numpy(), table["own"].to_numpy()
    for a, b in zip(starts[:-1], starts[1:]):
        left = a + np.flatnonzero(side[a:b] == 0)
        yield left, left if own[a] else a + np.flatnonzero(side[a:b] == 1), bool(own[a])


def _with_near_codes(table: pa.Table, starts: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows have a near code on the other side of their block."""
    signs = np.unpackbits(_matrix(table["signs"], np.uint8, table.num_rows), axis=1).astype(np.float32) * 2 - 1
    near = np.zeros(table.num_rows, dtype=bool)
    # Padding bits are equal in all codes, so the product counts them as agreeing.
    bits = signs.shape[1]
    least = bits - 2 * farthest(bits, threshold)
    for left, right, own in _sides(table, starts):
        alike = signs[left] @ signs[right].T >= least
        if own:
            np.fill_diagonal(alike, False)
        near[left] |= alike.any(1)
        near[right] |= alike.any(0)
    return near


def _block_links(table: pa.Table, starts: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that link, each counted only in the first table whose keys agree."""
    vectors = _matrix(table["vector"], np.float64, table.num_rows)
    keys, place = _matrix(table["keys"], np.int32, table.num_rows), table["place"].to_numpy()
    found = [(np.zeros(0, np.int64),) * 2]
    for left, right, own in _sides(table, starts):
        if len(left) and len(right):
            i, j = np.nonzero(vectors[left] @ vectors[right].T >= threshold)
            if own:
                i, j = i[i < j], j[i < j]
            i, j = left[i], right[j]
            first = (keys[i, : place[left[0]]] != keys[j, : place[left[0]]]).all(1)
            found.append((i[first], j[first]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _spanning(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that links lead to from each of ``n`` rows."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, i, low[j])
        np.minimum.at(new, j, low[i])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def linked_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding)``.

    ``n_links`` counts the other vectors with at least that cosine, and
    ``component_id`` is the smallest ``vec_id`` that links lead to. Vectors link only with
    those of the same length. Null, empty and zero vectors and those with null or non-finite
    components link with nothing. A vector listed twice under one id counts once; different
    vectors under one id count as vectors of their own.
    """
    checkpoint_root(vectors.sparkSession)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = pa.array([unit_vector(v) for v in batch["embedding"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], units], names=["vec_id", "vector"])

    scaled = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = scaled.mapInArrow(scale, "vec_id long, vector binary")
    rows = rows.withColumn("equal", F.when(F.col("vector").isNotNull(), F.md5("vector"))).checkpoint()
    # Each id counts for one vector.
    ids = rows.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("equal").alias("equal")).where("equal IS NOT NULL").checkpoint()
    members = ids.groupBy("equal").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"))
    distinct = rows.groupBy("equal").agg(F.first("vector").alias("vector"), F.first(F.octet_length("vector") / 8).cast("int").alias("size"))
    groups = members.join(distinct, "equal").checkpoint()

    counts = {r["size"]: r["count"] for r in groups.groupBy("size").count().collect()}
    drawn = F.pmod(F.xxhash64("equal"), F.lit(1_000_000)) < math.ceil(1_000_000 * min(1.0, FIT_ROWS / max(1, sum(counts.values()))))
    sample: dict[int, list[bytes]] = {size: [] for size in counts}
    for r in groups.where(drawn).select("size", "vector").toLocalIterator():
        sample[r["size"]].append(r["vector"])
    plans = {size: plan_tables(n, threshold) for size, n in counts.items()}
    projections = {
        size: learn_rotations(np.frombuffer(b"".join(sample[size]), dtype=np.float64).reshape(-1, size), tables * bits)
        for size, (tables, bits) in plans.items()
    }

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                tables, bits = plans[size]
                signs = _matrix(part["vector"], np.float64, part.num_rows) @ projections[size] >= 0
                keys = (signs.reshape(len(signs), tables, bits) @ (1 << np.arange(bits))).astype(np.int32)
                columns = {
                    "id": part["id"],
                    "size": part["size"],
                    "signs": pa.array([x.tobytes() for x in np.packbits(signs, axis=1)], pa.binary()),
                    "keys": pa.array([k.tobytes() for k in keys], pa.binary()),
                    "places": pa.array(list(keys), pa.list_(pa.int32())),
                }
                yield pa.RecordBatch.from_pydict(columns)

    def shortlist(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _blocks(batches):
            near = table.filter(pa.array(_with_near_codes(table, starts, threshold)))
            yield from near.drop_columns("signs").to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _blocks(batches):
            i, j = _block_links(table, starts, threshold)
            # A vector stands in many blocks; its links and its smallest partner are summed up per id.
            names, first, row = np.unique(table["id"].to_numpy(), return_index=True, return_inverse=True)
            equal = table["n"].to_numpy()[first]
            i, j = row[i], row[j]
            count = np.bincount(i, equal[j], len(names)) + np.bincount(j, equal[i], len(names))
            low = _spanning(len(names), i, j)
            linked = np.flatnonzero(count)
            columns = {"id": names[linked], "n_links": count[linked].astype(np.int64), "low": names[low[linked]]}
            yield pa.RecordBatch.from_pydict(columns)

    indexed = groups.select("id", "size", "vector").mapInArrow(
        index, "id long, size int, signs binary, keys binary, places array<int>"
    ).checkpoint()
    buckets = indexed.select("id", "size", F.posexplode("places").alias("place", "code"))
    filled = buckets.groupBy("size", "place", "code").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    placed = buckets.join(filled, ["size", "place", "code"]).select(
        "id", "size", "place", "code", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).cast("int").alias("part")
    )
    # A part meets itself once, and every other part once: as p on side 0 and as q on side 1.
    met = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = met.select(
        "id",
        "size",
        "code",
        "place",
        F.least("part", "with").alias("p"),
        F.greatest("part", "with").alias("q"),
        (F.col("part") > F.col("with")).cast("int").alias("side"),
        (F.col("part") == F.col("with")).alias("own"),
    )
    dealt = lambda df: df.repartition(*BLOCK).sortWithinPartitions(*BLOCK)
    coded = dealt(blocks.join(indexed.select("id", "signs"), "id"))
    near = coded.mapInArrow(shortlist, "id long, size int, code int, place int, p int, q int, side int, own boolean")
    originals = groups.select("id", "n", "vector").join(indexed.select("id", "keys"), "id")
    links = dealt(near.join(originals, "id")).mapInArrow(compare, "id long, n_links long, low long").checkpoint()

    reached = components(links, "id", "low")
    counted = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    found = groups.join(counted, "id", "left").join(reached, "id", "left").select(
        "equal",
        "n",
        (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    ).checkpoint()
    # An equal vector may hold a third of all ids, which must not meet in one task.
    many = broadcast_checked(found.where(F.col("n") > MANY_EQUAL))
    few = ids.join(many.select("equal"), "equal", "left_anti").join(found.where(F.col("n") <= MANY_EQUAL), "equal")
    per_id = ids.join(many, "equal").unionByName(few).select("vec_id", "n_links", "component_id")
    return (
        rows.select("vec_id")
        .join(per_id, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
