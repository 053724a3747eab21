"""Continuous ingest of porting export files as they land.

The landing folder receives line tables of export files as Parquet: one directory per export
file (`file_name=<name>/`), each holding the whole file's (line_no, line) rows. A file stream
picks up new files; every micro-batch parses its complete export files into porting detail rows.

Exactly-once per file: the stream's checkpoint records which landing files were consumed, and each
micro-batch writes its details under `batch_id=<id>/`, overwritten if the batch is replayed after a
failure. A restart therefore neither loses nor repeats a file. A late file for an old date simply
adds rows to that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from telcolens import config as C
from telcolens.operators.porting_load import landing_porting_details

LANDING_SCHEMA = StructType([
    StructField("line_no", LongType()), StructField("line", StringType()), StructField("file_name", StringType()),
])


def _write_batch(details_path: str, run_date: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        details = landing_porting_details(batch.select("file_name", "line_no", "line"), run_date)
        details.withColumn("processing_time", F.current_timestamp()).write.mode("overwrite") \
            .partitionBy("Date").parquet(f"{details_path}/batch_id={batch_id}")
    return write


def ingest_available(spark: SparkSession, landing_path: str, details_path: str, checkpoint_path: str,
                     run_date: str = C.DEFAULT_RUN_DATE, files_per_batch: int = 100) -> None:
    """Process every landing file not yet consumed (availableNow trigger) and stop."""
    stream = (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
    )
    query = (
        stream.writeStream.foreachBatch(_write_batch(details_path, run_date))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def porting_counts_of(spark: SparkSession, details_path: str) -> DataFrame:
    """Final per-date counts by prefix and code over every ingested detail row."""
    details = spark.read.parquet(details_path)
    return details.groupBy("Date", "Prefix", "NPREFIX").agg(F.count(F.lit(1)).cast("long").alias("Count"))
