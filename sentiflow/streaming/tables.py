"""Persisted tables updated once per micro-batch, safely across restarts.

``foreachBatch`` may run a batch id again after a stop. Each batch therefore
writes new folders named by batch id and a fresh attempt id, and then one
commit row ``(batch_id, attempt)``. Readers only see committed attempts, a
batch id that is already committed is skipped, and nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

COMMITS_SCHEMA = "batch_id bigint, attempt string"


class BatchTables:
    """Folders written per micro-batch under ``root``, committed together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits = self._read_commits()

    def _read_commits(self) -> dict[int, str]:
        try:
            rows = self.spark.read.schema(COMMITS_SCHEMA).parquet(os.path.join(self.root, "commits")).collect()
        except AnalysisException:
            return {}
        return {r.batch_id: r.attempt for r in rows}

    def path(self, kind: str, batch_id: int, attempt: str) -> str:
        return os.path.join(self.root, kind, f"batch={batch_id:012d}", f"attempt={attempt}")

    def latest(self, kind: str, schema: str) -> DataFrame | None:
        """The ``kind`` folder of the last committed batch, or None."""
        if not self.commits:
            return None
        last = max(self.commits)
        return self.spark.read.schema(schema).parquet(self.path(kind, last, self.commits[last]))

    def run(self, batch_id: int, write: Callable[[str], None]) -> None:
        """Call ``write(attempt)`` for a new batch, then commit it."""
        if batch_id in self.commits:
            return
        attempt = uuid.uuid4().hex
        write(attempt)
        commit = self.spark.createDataFrame([(batch_id, attempt)], COMMITS_SCHEMA)
        commit.write.mode("append").parquet(os.path.join(self.root, "commits"))
        self.commits[batch_id] = attempt


class UpsertTable:
    """A keyed table replaced row by row: each batch's rows win over older ones."""

    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...], schema: str, keep: Column | None = None):
        self.keep = keep
        self.tables = BatchTables(spark, root)
        self.keys = keys
        self.schema = schema

    def read(self) -> DataFrame:
        table = self.tables.latest("table", self.schema)
        return table if table is not None else self.tables.spark.createDataFrame([], self.schema)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: rows of ``updates`` replace rows with the same key.

        A row that ``keep`` rejects removes its key from the table. The updates
        are written first: the merge reads them twice, and the stream's state
        would be read and saved again each time.
        """

        def write(attempt: str) -> None:
            path = self.tables.path("updates", batch_id, attempt)
            updates.select(*[c.split()[0] for c in self.schema.split(",")]).write.parquet(path)
            rows = self.tables.spark.read.schema(self.schema).parquet(path)
            self.merged(rows).write.parquet(self.tables.path("table", batch_id, attempt))

        self.tables.run(batch_id, write)

    def merged(self, rows: DataFrame) -> DataFrame:
        """The table after ``rows`` replaced those with the same key.

        The keys are joined by sorting, as a broadcast would collect those of
        each batch in Spark's driver.
        """
        keys = rows.select(*self.keys).hint("merge")
        return self.read().join(keys, list(self.keys), "left_anti").unionByName(rows if self.keep is None else rows.filter(self.keep))
