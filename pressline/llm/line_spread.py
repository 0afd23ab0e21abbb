"""Remove boilerplate: lines that many different sites share.

A HyperLogLog sketch per line collects the sites the line was seen on. Sketches
merge, so a line that stands in a third of all documents is reduced before it is
shuffled. The estimate settles every line except those near the threshold, whose
sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressline.llm.text import SPACE_CHARS, word_count
from pressline.operators.joins import broadcast_checked

MIN_SITES = 8
#: Shorter lines repeat by chance, so they must stand on more sites.
MIN_WORDS = 5
SHORT_FACTOR = 2
SKETCH_BITS = 10
BROADCAST_LINES = 1_000_000
#: Three standard errors of a sketch with 2 ** SKETCH_BITS registers.
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(SPACE_CHARS)))


def document_lines(documents: DataFrame, site: str = "source") -> DataFrame:
    """``(doc_id, site, text, line, short)`` for lines that hold a word, with the whole text and the line as hashes.

    ``short`` lines have fewer than ``MIN_WORDS`` words. A null site is a site of its own.
    """
    lines = documents.select(
        "doc_id", F.xxhash64(site).alias("site"), F.xxhash64("text").alias("text"), F.explode(F.split("text", "\n")).alias("words")
    )
    filled = lines.where(F.length(F.btrim("words", F.lit(SPACE_CHARS))) > 0)
    short = word_count(F.col("words")) < MIN_WORDS
    return filled.select("doc_id", "site", "text", _line_key(F.col("words")).alias("line"), short.alias("short"))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``(line, first_id)`` of lines on enough sites, with the smallest ``doc_id`` that has the line.

    A text that stands on many sites as it is counts for one of them only: its lines
    are no boilerplate just because the whole was copied.
    """
    once = lines.groupBy("line", "text").agg(
        F.min("site").alias("site"), F.min("short").alias("short"), F.min("doc_id").alias("doc_id")
    ).checkpoint()
    spread = once.groupBy("line").agg(
        F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"),
        F.when(F.min("short"), SHORT_FACTOR * min_sites).otherwise(min_sites).alias("wanted"),
        F.min("doc_id").alias("first_id"),
    )
    estimate, margin = F.hll_sketch_estimate("sketch"), F.greatest(F.lit(1.0), SKETCH_ERROR * F.col("wanted"))
    over = spread.select("line", "wanted", "first_id", (estimate - F.col("wanted")).alias("over"), margin.alias("margin"))
    likely = over.where("over >= -margin").checkpoint()
    near = broadcast_checked(likely.where("over <= margin").select("line", "wanted", "first_id"), BROADCAST_LINES)
    # Lines near the threshold have few sites, however many documents they stand in.
    pairs = once.select("line", "site").join(near, "line").distinct()
    counted = pairs.groupBy("line", "wanted", "first_id").count().where("count >= wanted")
    return likely.where("over > margin").select("line", "first_id").unionByName(counted.select("line", "first_id"))


def without_boilerplate(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """The documents without their widespread lines; every document and column stays.

    The document with the smallest ``doc_id`` that has such a line keeps it, so the words
    of no line are lost, even where slightly changed copies of one text stand on many
    sites. Null and empty texts stay as they are, and a text of nothing but widespread lines
    becomes empty. Rows that repeat a ``doc_id`` are treated alike; those without one keep a
    line only if no document with an id has it.
    """
    lines = document_lines(documents, site).checkpoint()
    # Checked before it is broadcast; a line that stands in very many documents then stays where it is.
    widespread = broadcast_checked(widespread_lines(lines, min_sites).checkpoint(), BROADCAST_LINES)
    surplus = lines.join(widespread, "line").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    by_document = surplus.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_lines"))
    joined = documents.select(F.struct("*").alias("_document")).join(
        by_document, F.col("_document.doc_id").eqNullSafe(F.col("_id")), "left"
    )
    text = F.col("_document.text")
    left = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("_lines", _line_key(x)))
    cleaned = F.when(F.col("_lines").isNotNull(), F.array_join(left, "\n")).otherwise(text)
    return joined.select(*[(cleaned if n == "text" else F.col("_document")[n]).alias(n) for n in documents.columns])


def cleaned_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, text, n_chars)`` of every document after the removal."""
    cleaned = without_boilerplate(documents.select("doc_id", "source", "text"))
    return cleaned.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"))
