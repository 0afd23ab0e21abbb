"""A stored table whose parts are replaced as a whole, without touching what readers use.

Layout under the table's folder::

    data/<id>/    the rows of one written part
    commits/      one row per write: part, version and the folder of its rows

A write adds a new folder of rows and then its commit, so a reader finds either the
old part or the new one, and a failed write changes nothing. Replaced rows stay on disk.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def parts(self) -> dict[str, tuple[int, str]]:
        """The present version of every part, and the folder of its rows."""
        try:
            commits = self.spark.read.parquet(f"{self.folder}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        latest = commits.groupBy("part").agg(F.max(F.struct("version", "data")).alias("latest"))
        return {r.part: (r.latest.version, r.latest.data) for r in latest.collect()}

    def replace(self, rows: DataFrame, part: str = "all") -> DataFrame:
        """Make ``rows`` the table's only rows of this part, and return them as stored."""
        data = uuid.uuid4().hex
        rows.write.parquet(f"{self.folder}/data/{data}")
        version = self.parts().get(part, (0, ""))[0] + 1
        commit = self.spark.createDataFrame([(part, version, data)], "part string, version long, data string")
        commit.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return self.spark.read.parquet(f"{self.folder}/data/{data}")

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The rows of all parts, or of those named."""
        present = self.parts()
        chosen = present if parts is None else [p for p in parts if p in present]
        return self.spark.read.parquet(*(f"{self.folder}/data/{present[p][1]}" for p in chosen))
