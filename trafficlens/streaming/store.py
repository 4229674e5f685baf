"""What a stream job has to keep between batches and restarts, as tables in one folder.

* ``rows``: the job's output, each row with the attempt (one run of one batch) that wrote it;
* ``state/<attempt>``: tables that the next batch continues from;
* ``done``: one row per finished batch, naming its attempt, with a few small values.

The row in ``done`` is written last and makes everything else of its attempt count. So
a batch that is stopped halfway is simply run again, and one that comes again after it
was done is skipped: no row is lost or counted twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import remove_folder

DONE = "batch_id long, attempt string, note string"


class BatchStore:
    """The store of one job; ``rows_schema`` names the columns of its output."""

    def __init__(self, spark: SparkSession, folder: str, rows_schema: str) -> None:
        self._spark, self._folder = spark, folder
        self._rows_schema = f"{rows_schema}, written_by string"
        self._made: list[str] = []

    def create(self) -> BatchStore:
        """Prepare an empty store; fails if the folder already holds one."""
        for name, schema in (("done", DONE), ("rows", self._rows_schema)):
            self._spark.createDataFrame([], schema).write.parquet(f"{self._folder}/{name}")
        return self

    def done(self) -> DataFrame:
        return self._spark.read.schema(DONE).parquet(f"{self._folder}/done")

    def last(self) -> tuple[int, str | None, dict[str, Any]]:
        """Number, attempt and small values of the last finished batch; -1, None and nothing before the first."""
        found = self.done().orderBy(F.desc("batch_id")).first()
        return (found.batch_id, found.attempt, json.loads(found.note)) if found else (-1, None, {})

    def state(self, attempt: str, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/state/{attempt}/{name}")

    def finish(self, batch_id: int, rows: DataFrame, state: Mapping[str, DataFrame],
               note: Mapping[str, Any] | None = None) -> None:
        """Write a batch's rows and state, then mark it as done.

        State that this object wrote is removed as soon as two later batches are done.
        """
        attempt = uuid.uuid4().hex
        rows.withColumn("written_by", F.lit(attempt)).write.mode("append").parquet(f"{self._folder}/rows")
        for name, table in state.items():
            table.write.parquet(f"{self._folder}/state/{attempt}/{name}")
        self._spark.createDataFrame([(batch_id, attempt, json.dumps(dict(note or {})))], DONE).coalesce(1) \
            .write.mode("append").parquet(f"{self._folder}/done")
        self._made.append(f"{self._folder}/state/{attempt}")
        while len(self._made) > 2:
            remove_folder(self._spark, self._made.pop(0))

    def rows(self) -> DataFrame:
        """All output rows of finished batches."""
        attempts = self.done().select(F.col("attempt").alias("written_by"))
        return (self._spark.read.schema(self._rows_schema).parquet(f"{self._folder}/rows")
                .join(F.broadcast(attempts), "written_by", "left_semi").drop("written_by"))
