"""Ingest landed documents as a stream, in the order they were received.

Report and statement documents land as Parquet files of
``doc_id, source_file, received_at, body`` in two folders. Each folder is a
file stream read a few files per micro-batch; every micro-batch is loaded by
the batch loaders (quarantine, lines, dimensions, facts, rejects, run log).

Restarts are safe: the stream's checkpoint records which files each
micro-batch read, and each micro-batch loads under a batch id made from the
stream name and the micro-batch id, so one that is part of the warehouse
already is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finledger.plans import jobs

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

STREAMS = (
    ("quickbooks", "reports", jobs.load_column_reports),
    ("rootfi", "statements", jobs.load_period_statements),
)


def _batch_loader(spark: SparkSession, wh_: jobs.Warehouse, rules: DataFrame, stream: str, loader):
    def load(batch_df: DataFrame, batch_id: int) -> None:
        batch = f"{stream}-{batch_id}"
        # A batch that is part of the warehouse is not loaded again. A failed load must stop the stream: the batch is then not marked as done and runs again.
        jobs.check_completed(loader(spark, wh_, batch_df, rules, batch=batch))

    return load


def ingest_documents(
    spark: SparkSession,
    wh_: jobs.Warehouse,
    rules: DataFrame,
    reports_path: str,
    statements_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Process every document file that has landed and not been processed, then stop.

    Run it again (for instance on a schedule) to pick up files that landed
    since; the checkpoint makes sure no file is read twice or skipped.
    """
    rules = rules.cache()
    for stream, name, loader in STREAMS:
        path = reports_path if name == "reports" else statements_path
        query = (
            spark.readStream.schema(DOCUMENT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", True)
            .parquet(path)
            .writeStream.foreachBatch(_batch_loader(spark, wh_, rules, stream, loader))
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def stream_totals(spark: SparkSession, wh_: jobs.Warehouse) -> DataFrame:
    """Per source system, the facts and rejects of every completed run in the warehouse."""
    runs = jobs.current_runs(spark, wh_).where(F.col("status") == "completed")
    return runs.groupBy("source_system").agg(
        F.lit(None).cast("string").alias("run_id"),
        F.lit("completed").alias("status"),
        F.sum("records_processed").cast("bigint").alias("records_processed"),
        F.sum("records_failed").cast("bigint").alias("records_failed"),
    ).select("run_id", "source_system", "status", "records_processed", "records_failed")
