"""A message log of batches that become visible all at once.

A batch's files are written first; then one row is added to the log's list of commits.
Readers, streaming ones included, follow that list alone. A batch whose writer stopped half
way is thus never seen, and one that is committed is never written again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from topicflow.schemas import MESSAGE_SCHEMA
from topicflow.sources.batches import new_attempt
from topicflow.sources.streams import MAX_FILE_AGE

COMMIT_SCHEMA = "stream string, batch long, folder string"


@dataclass(frozen=True)
class MessageLog:
    """Transport records of the post topic in a folder that writers and readers share."""

    root: str

    def _commit(self, stream: str, batch_id: int) -> str:
        return f"{self.root.rstrip('/')}/commits/{stream}-{batch_id}"

    def folders(self, spark: SparkSession, stream: str, batch_id: int) -> list[str]:
        """Where a batch's records are; empty if it is not committed."""
        try:
            return [r["folder"] for r in spark.read.schema(COMMIT_SCHEMA).parquet(self._commit(stream, batch_id)).collect()]
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return []
            raise

    def append(self, records: DataFrame, stream: str, batch_id: int) -> None:
        """Write one batch and commit it. The same batch must not be appended twice at a time."""
        spark = records.sparkSession
        folder = f"{self.root.rstrip('/')}/records/{stream}-{batch_id}-{new_attempt()}"
        records.select(*MESSAGE_SCHEMA.fieldNames()).write.parquet(folder)
        commit = spark.createDataFrame([(stream, batch_id, folder)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self._commit(stream, batch_id))

    def read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        """The records in some batches' folders."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], MESSAGE_SCHEMA)

    def follow(self, spark: SparkSession, max_batches_per_trigger: int = 100) -> DataFrame:
        """The commits as a stream; `open_commits` gives the records of a micro-batch of them."""
        return (
            spark.readStream.schema(COMMIT_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
            .option("maxFilesPerTrigger", max_batches_per_trigger).parquet(f"{self.root.rstrip('/')}/commits/*")
        )

    def open_commits(self, commits: DataFrame) -> DataFrame:
        """The records of all batches in `commits`, which are as few as one trigger takes."""
        return self.read(commits.sparkSession, sorted({r["folder"] for r in commits.collect()}))
