"""A persistent current-sales table, kept as small committed additions.

Layout under the table folder::

    data/<part>/           the current version of one merged batch
    commits/part=<part>/   one-row commit record, written after the data

A part is named for its writer and that writer's batch number, so a replayed batch
replaces itself, and a stream and direct merges never take each other's place.
Readers union the committed parts and keep the winning row per edition and month;
the order of merges does not matter. A merge writes its own batch only. Once
``COMPACT_FROM`` parts have gathered, one part takes their place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pressline.plans.prepare import current_edition_sales
from pressline.sources.tables import SCHEMAS

DIRECT = "direct"
COMPACTED = "compacted"
COMPACT_FROM = 32


class CurrentSalesTable:
    """Latest version of every (edition_id, month_date), merged batch by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> dict[str, list[str]]:
        """Every committed part with the parts it replaced."""
        try:
            rows = self.spark.read.parquet(f"{self.path}/commits").select("name", "replaces").collect()
        except AnalysisException:
            return {}
        return {r["name"]: r["replaces"] for r in rows}

    def parts(self) -> list[str]:
        """The committed parts that count, in order of their names."""
        commits = self._commits()
        replaced = {name for names in commits.values() for name in names}
        return sorted(commits.keys() - replaced)

    def _read(self, parts: list[str]) -> DataFrame:
        schema = SCHEMAS["edition_sales"]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/data/{p}" for p in parts])

    def read(self) -> DataFrame:
        """The table; empty before the first merge."""
        parts = self.parts()
        rows = self._read(parts)
        return rows if len(parts) < 2 else current_edition_sales(rows)

    def _next(self, writer: str) -> int:
        taken = [int(n.rpartition("-")[2]) for n in self._commits() if n.rpartition("-")[0] == writer]
        return max(taken, default=-1) + 1

    def _write(self, rows: DataFrame, name: str, replaces: list[str]) -> None:
        current_edition_sales(rows).write.mode("overwrite").parquet(f"{self.path}/data/{name}")
        record = self.spark.createDataFrame([(name, replaces)], "name string, replaces array<string>")
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/commits/part={name}")

    def merge(self, batch: DataFrame, version: int | None = None, writer: str = DIRECT) -> int:
        """Upsert ``batch`` as the ``writer``'s batch ``version`` (default: its next); returns that number.

        A replayed batch that a compaction has taken in already changes nothing.
        """
        version = self._next(writer) if version is None else version
        name = f"{writer}-{version}"
        if name not in self._commits() or name in self.parts():
            self._write(batch.select(*SCHEMAS["edition_sales"].fieldNames()), name, [])
        if len(self.parts()) >= COMPACT_FROM:
            self.compact()
        return version

    def compact(self) -> None:
        """Write one part in place of all present ones, which stay on disk for running readers."""
        parts = self.parts()
        if len(parts) > 1:
            self._write(self._read(parts), f"{COMPACTED}-{self._next(COMPACTED)}", parts)
