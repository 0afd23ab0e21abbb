"""Merkle manifest of a dataset: proves later which documents are still as they were.

Every document's fields give one digest, a leaf. Within a source the leaves stand in
order of ``doc_id``, and each run of three neighbours is hashed into a node above
them, until one node, the source's subroot, is left. The subroots, in order of their
sources, give the dataset's root in the same way. A document with its siblings on the
way up leads to the same root only if nothing in it has changed.

The tree is stored in blocks of ``BLOCK_LEVELS`` levels, one row each, and the roots
of blocks are the lowest nodes of the blocks above. So a task never holds more than
one block, however large a source is. A block splits its levels in two halves, stores the
upper half first and then the subtrees below it one after another, each split in the
same way (the van Emde Boas layout): a way from leaf to root then reads few
stretches of the block.

Rows that repeat a ``doc_id`` are leaves of their own, ordered by digest. A null in
any field has a digest of its own. An empty table has no leaves and no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Neighbours hashed into one node.
RUN = 3
#: Levels of hashing in one stored block: 3**7 = 2,187 nodes at the bottom.
BLOCK_LEVELS = 7
SIZE = 32


def leaf_digest() -> Column:
    """Digest of a document's fields: ``-`` for a null, else byte count, colon and value."""

    def entry(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(entry, FIELDS)), 256)


def joined_digest(digests: list[bytes]) -> bytes:
    """Digest of digests, which are joined as hexadecimal text."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of a tree of so many levels are stored, for each level from the root down."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    upper = levels // 2
    top, bottom = addresses(upper), addresses(levels - upper)
    top_size, bottom_size = (sum(map(len, half)) for half in (top, bottom))
    subtree = np.arange(RUN**upper)[:, None]
    return top + [(top_size + subtree * bottom_size + below).ravel() for below in bottom]


class Block:
    """One stored subtree over ``n_nodes`` nodes."""

    def __init__(self, n_nodes: int, digests: np.ndarray):
        self.digests = digests
        self.widths = [n_nodes]
        while sum(RUN**i for i in range(len(self.widths))) < len(digests):
            self.widths.append(-(-self.widths[-1] // RUN))
        self.widths.reverse()

    @classmethod
    def read(cls, n_nodes: int, stored: bytes) -> Block:
        return cls(n_nodes, np.frombuffer(stored, dtype=np.uint8).reshape(-1, SIZE))

    @classmethod
    def build(cls, nodes: list[bytes], levels: int) -> Block:
        """Hash ``nodes`` up through ``levels`` levels of runs."""
        places = addresses(levels + 1)
        digests = np.zeros((sum(map(len, places)), SIZE), dtype=np.uint8)
        n_nodes = len(nodes)
        for level in reversed(places):
            digests[level[: len(nodes)]] = np.frombuffer(b"".join(nodes), dtype=np.uint8).reshape(-1, SIZE)
            nodes = [joined_digest(nodes[i : i + RUN]) for i in range(0, len(nodes), RUN)]
        return cls(n_nodes, digests)

    def path(self, node: int) -> bytes:
        """The siblings of a bottom node and of all nodes over it.

        For each level: the node's place in its run, the number of siblings, and these in order.
        """
        steps = []
        places = addresses(len(self.widths))
        for level in range(len(self.widths) - 1, 0, -1):
            slot = node % RUN
            first = node - slot
            run = places[level][first : min(first + RUN, self.widths[level])]
            steps.append(bytes([slot, len(run) - 1]))
            steps += [self.digests[p].tobytes() for i, p in enumerate(run) if i != slot]
            node //= RUN
        return b"".join(steps)


def levels_over(n: int) -> int:
    """Levels of hashing that bring ``n`` nodes down to one."""
    levels = 0
    while n > 1:
        n, levels = -(-n // RUN), levels + 1
    return levels


def steps(path: bytes) -> Iterator[tuple[int, bytes]]:
    """For each level of a path, the node's place in its run and the joined siblings."""
    at = 0
    while at < len(path):
        end = at + 2 + SIZE * path[at + 1]
        yield path[at], path[at + 2 : end]
        at = end


def siblings(path: bytes) -> bytes:
    return b"".join(run for _, run in steps(path))


def fold(leaf: bytes, path: bytes) -> bytes:
    """The root that a leaf leads to along a path."""
    for slot, run in steps(path):
        leaf = joined_digest([run[: SIZE * slot], leaf, run[SIZE * slot :]])
    return leaf


def _placed(rows: DataFrame, folder: str, order: list[str]) -> DataFrame:
    """Write ``rows`` sorted by ``tree`` and ``order``, and return them with their place in the tree.

    The rows are dealt out by ranges, so a large tree spreads over many tasks; its
    places start in each range after those of the ranges before.
    """
    spark = rows.sparkSession
    ranges = rows.repartitionByRange("tree", order[0]).sortWithinPartitions("tree", *order)
    ranges = ranges.withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
    ranges.write.parquet(folder)
    return _with_places(spark.read.parquet(folder))


def _with_places(ranges: DataFrame) -> DataFrame:
    parts = ranges.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("tree", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return ranges.join(starts, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("range", "row", "shift")


def _block_of(place: str, block_levels: int) -> Column:
    return F.floor(F.col(place) / RUN**block_levels)


def _grow(nodes: DataFrame, folder: str, block_levels: int) -> int:
    """Write the blocks over the nodes of all trees, one folder for each layer, and return the number of layers."""
    spark = nodes.sparkSession

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        digests = table.sort_by("place")["digest"].to_pylist()
        # A first block that is not full is the tree's only one, and ends where one node is left.
        levels = block_levels if block else levels_over(len(digests))
        built = Block.build(digests, levels).digests.tobytes()
        return pa.Table.from_pydict({"tree": [tree], "block": [block], "n_nodes": [len(digests)], "digests": [built]})

    layer = 0
    while True:
        blocks = nodes.select("tree", "place", "digest").groupBy("tree", _block_of("place", block_levels).alias("block"))
        blocks.applyInArrow(build, "tree string, block long, n_nodes long, digests binary").write.parquet(f"{folder}/layer-{layer}")
        written = spark.read.parquet(f"{folder}/layer-{layer}")
        layer += 1
        if written.where("block > 0").isEmpty():
            return layer
        nodes = written.select("tree", F.col("block").alias("place"), F.expr(f"substring(digests, 1, {SIZE})").alias("digest"))


def _roots(spark: SparkSession, folder: str, layers: int) -> DataFrame:
    top = spark.read.parquet(f"{folder}/layer-{layers - 1}")
    return top.select("tree", F.expr(f"substring(digests, 1, {SIZE})").alias("digest"))


def _node_paths(blocks: DataFrame, block_levels: int) -> DataFrame:
    """The path from every bottom node of the blocks to the root."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stored, nodes = Block.read(row["n_nodes"], row["digests"]), range(row["n_nodes"])
                columns = {
                    "tree": [row["tree"]] * len(nodes),
                    "place": [row["block"] * RUN**block_levels + i for i in nodes],
                    "above": [stored.path(i) + row["above"] for i in nodes],
                    "roots": [row["roots"]] * len(nodes),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return blocks.mapInArrow(paths, "tree string, place long, above binary, roots binary")


def _lowest_blocks(above: DataFrame, folder: str, layers: int, block_levels: int) -> DataFrame:
    """The lowest blocks of all trees, each with the path from its own root up.

    ``above`` holds the path of every tree's root and, as ``roots``, bytes to hand down to all blocks.
    """
    for layer in reversed(range(layers)):
        blocks = above.sparkSession.read.parquet(f"{folder}/layer-{layer}")
        blocks = blocks.join(above.withColumnRenamed("place", "block"), ["tree", "block"])
        if layer:
            above = _node_paths(blocks, block_levels)
    return blocks


def _leaves(documents: DataFrame) -> DataFrame:
    # A source's tree is named so that a null sorts before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    return documents.select(tree.alias("tree"), "doc_id", F.unhex(leaf_digest()).alias("digest"))


def write_manifest(documents: DataFrame, folder: str, block_levels: int = BLOCK_LEVELS) -> None:
    """Write the manifest of ``documents`` (with the columns ``FIELDS``) under a new ``folder``."""
    spark = documents.sparkSession
    layers = _grow(_placed(_leaves(documents), f"{folder}/leaves", ["doc_id", "digest"]), f"{folder}/documents", block_levels)
    subroots = _roots(spark, f"{folder}/documents", layers)
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    top = _grow(_placed(subroots, f"{folder}/subroots", ["source_tree"]), f"{folder}/sources", block_levels)
    sizes = spark.createDataFrame([(layers, top, block_levels)], "documents int, sources int, block_levels int")
    sizes.write.parquet(f"{folder}/sizes")


def _source_paths(spark: SparkSession, folder: str, layers: int, block_levels: int) -> DataFrame:
    """The path from every source's subroot to the root; ``roots`` holds the digests of both."""
    root = _roots(spark, f"{folder}/sources", layers)
    start = root.select("tree", F.lit(0).cast("long").alias("place"), F.lit(b"").alias("above"), F.col("digest").alias("roots"))
    paths = _node_paths(_lowest_blocks(start, f"{folder}/sources", layers, block_levels), block_levels)
    found = _with_places(spark.read.parquet(f"{folder}/subroots")).join(paths, ["tree", "place"])
    return found.select(
        F.col("source_tree").alias("tree"),
        F.lit(0).cast("long").alias("place"),
        "above",
        F.concat("digest", "roots").alias("roots"),
    )


def check_documents(spark: SparkSession, folder: str, documents: DataFrame) -> DataFrame:
    """Set ``documents`` against the manifest under ``folder``, one row for each of its leaves.

    ``leaf``, ``subroot`` and ``root`` are as written. ``proof_sha256`` is the digest of
    the siblings on the way up. ``folded_root`` is what the given document leads to, and
    ``verified`` tells whether that is ``root``. A leaf whose ``doc_id`` is not among the
    documents has no ``folded_root`` and is not verified. Documents that share an id are
    set against its leaves in order of source and digest.
    """

    def prove(documents: pa.Table, blocks: pa.Table) -> pa.Table:
        (block,) = blocks.to_pylist()
        stored = Block.read(block["n_nodes"], block["digests"])
        subroot, root = block["roots"][:SIZE], block["roots"][SIZE:]
        rows = []
        for row in documents.select(["doc_id", "place", "digest", "found"]).to_pylist():
            path = stored.path(row["place"] % RUN**block_levels) + block["above"]
            folded = row["found"] and fold(row["found"], path)
            proof = hashlib.sha256(siblings(path).hex().encode()).digest()
            rows.append((row["doc_id"], row["digest"], subroot, root, proof, folded, folded == root))
        return pa.Table.from_arrays([pa.array(c) for c in zip(*rows)], names=names).cast(types)

    digests = ("leaf", "subroot", "root", "proof_sha256", "folded_root")
    names = ["doc_id", *digests, "verified"]
    types = pa.schema([("doc_id", pa.int64()), *((d, pa.binary()) for d in digests), ("verified", pa.bool_())])

    sizes = spark.read.parquet(f"{folder}/sizes").first()
    block_levels = sizes.block_levels
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("tree", "digest"))
    leaves = _with_places(spark.read.parquet(f"{folder}/leaves")).withColumn("nth", nth)
    given = _leaves(documents).withColumn("nth", nth)
    given = given.select(F.col("doc_id").alias("id"), F.col("nth").alias("n"), F.col("digest").alias("found"))
    leaves = leaves.join(given, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("nth") == F.col("n")), "left")
    leaves = leaves.select("tree", _block_of("place", block_levels).alias("block"), "doc_id", "place", "digest", "found")

    above = _source_paths(spark, folder, sizes.sources, block_levels)
    blocks = _lowest_blocks(above, f"{folder}/documents", sizes.documents, block_levels)
    proven = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
    proven = proven.applyInArrow(prove, f"doc_id long, {', '.join(f'{d} binary' for d in digests)}, verified boolean")
    return proven.select("doc_id", *(F.lower(F.hex(d)).alias(d) for d in digests), "verified")
