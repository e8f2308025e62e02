"""Sources, runners and idempotent per-batch storage for streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ordertide.session import apply_job_settings

# Rows may share their arrival time with the last row before a restart, so the
# watermark stays behind it by the smallest step that Spark knows.
ARRIVAL_DISORDER = "1 millisecond"


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` in ``folder``: the Parquet files named
    ``<name>.parquet`` or ``<name>*.parquet``, and those inside folders of such
    a name, as Spark writes tables.  The schema is fixed from the files present.
    A Kafka source of the same shape can be used instead; the jobs only need
    the columns."""
    apply_job_settings(spark)
    folder = folder.rstrip("/")
    paths = f"{folder}/{name}*.parquet"
    schema = spark.read.option("basePath", folder).parquet(paths).schema
    r = spark.readStream.schema(schema).option("basePath", folder)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(paths)


def run_to_end(writer: DataStreamWriter, timeout_s: int | None = None) -> None:
    """Process everything available, then stop (a restart resumes from the
    checkpoint).  A query that is not done after ``timeout_s`` is stopped and
    raises, so a part of the input never passes for the whole."""
    q = writer.trigger(availableNow=True).start()
    try:
        q.awaitTermination(timeout_s)
        done = not q.isActive
    finally:
        if q.isActive:
            q.stop()
    if not done:
        raise TimeoutError(f"the stream was not finished after {timeout_s} s; run it again to resume")


class BatchLog:
    """Log-structured storage written once per micro-batch.

    A batch writes ``<path>/data/batch=<id>`` with overwrite (a replayed batch
    rewrites the same folder) and then a commit marker; readers only see
    committed batches, so a batch that failed half-way is invisible until it
    is replayed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._committed: list[int] | None = None

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/data/batch={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch bigint").write.mode("overwrite").json(
            f"{self.path}/commits/batch={batch_id}")
        if self._committed is not None and batch_id not in self._committed:
            self._committed = sorted(self._committed + [batch_id])

    def committed(self) -> list[int]:
        """Committed batch ids; listed from storage once per job object and
        then kept up to date by ``write``."""
        if self._committed is None:
            try:
                rows = (self.spark.read.schema("batch bigint").json(f"{self.path}/commits")
                        .select("batch").distinct().collect())
                self._committed = sorted(r[0] for r in rows)
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._committed = []
        return list(self._committed)

    def read(self, upto: int | None = None, schema: str | None = None, only: int | None = None) -> DataFrame | None:
        """Rows of all committed batches, of those up to one, or of one alone."""
        ids = [b for b in self.committed() if (upto is None or b <= upto) and only in (None, b)]
        if not ids:
            return None
        r = self.spark.read.option("basePath", f"{self.path}/data")
        if schema:
            r = r.schema(schema)
        paths = [f"{self.path}/data/batch={b}" for b in ids]
        return r.parquet(*paths).drop("batch")


class VersionedTable:
    """A table rewritten per micro-batch as ``<path>/v=<batch id>``; the
    newest committed version is the table.  Rewriting a version on replay is
    harmless, and a job never overwrites the version it reads."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = BatchLog(spark, path)
        self.spark = spark

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.log.write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame | None:
        ids = [b for b in self.log.committed() if before is None or b < before]
        if not ids:
            return None
        return self.spark.read.parquet(f"{self.log.path}/data/batch={ids[-1]}")
