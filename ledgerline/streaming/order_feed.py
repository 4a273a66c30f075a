"""Order feed: new order files -> validation -> topic; rejects -> durable log.

``start_order_producer`` runs one Structured Streaming query over a stream of
landed files ``(file_name, body)``.  Each micro-batch is parsed and validated
with the batch operators, then written to two sinks inside ``foreachBatch``:
the valid records (published to the topic) and the reject log.  Both sink
folders are keyed by batch id and a committed batch is not written again on
replay, so a restart after a failure neither loses nor duplicates records; the file source's checkpoint
guarantees each file is read exactly once and never moved or deleted.

The topic is Kafka when ``kafka_options`` are given (``kafka.bootstrap.servers``
and ``topic``; the Kafka sink is at-least-once), otherwise a folder of JSON
records ``{"value": ...}`` that ``start_order_archiver`` consumes as a stream.

``start_order_archiver`` reads the topic from the earliest offset and writes
each message unchanged as JSON lines under ``year=YYYY/month=MM/day=DD`` of
the processing date; the file sink gives every file a unique name and its
commit log makes the archive exactly once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import orders as O
from ledgerline.streaming.batch_output import committed, write_batch_once

PUBLISHED_SCHEMA = ("order_id int, customer_name string, email string, product string, quantity int, "
                    "price double, order_date string, shipping_address string, status string, "
                    "source_system string, business_case string, ingestion_time string, "
                    "original_filename string, value string")
REJECT_SCHEMA = "original_filename string, line_no int, raw string, stage string, reason string"


def _now_column(at: str | None):
    """The given time, or the present second, fixed when the batch starts."""
    return F.lit(at).cast("timestamp") if at else F.lit(datetime.now(timezone.utc).replace(microsecond=0))


def send_to_kafka(values: DataFrame, options: dict) -> None:
    values.write.format("kafka").option("kafka.acks", "all").options(**options).save()


def start_order_producer(files: DataFrame, out_dir: str, checkpoint: str, kafka_options: dict | None = None,
                         ingestion_time: str | None = None, available_now: bool = True,
                         processing_time: str = "1 second", publish=send_to_kafka):
    """Start the producer over ``files``; returns the streaming query.

    With ``kafka_options``, ``publish`` sends each batch's values; a marker written after it makes a
    replay send a batch again only if sending may not have finished.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        validated = O.validate_orders(O.parse_order_files(batch)).persist()
        try:
            published = O.publishable(validated, _now_column(ingestion_time))
            write_batch_once(published, f"{out_dir}/published/batch-{batch_id:012d}", "parquet")
            write_batch_once(O.reject_log(validated), f"{out_dir}/rejects/batch-{batch_id:012d}", "parquet")
            values = batch.sparkSession.read.parquet(f"{out_dir}/published/batch-{batch_id:012d}").select("value")
            if kafka_options:
                sent = f"{out_dir}/sent/batch-{batch_id:012d}"
                if not committed(batch.sparkSession, sent):
                    publish(values, kafka_options)
                    write_batch_once(values.sparkSession.range(1), sent, "json")
            else:
                write_batch_once(values, f"{out_dir}/topic/batch-{batch_id:012d}", "json")
        finally:
            validated.unpersist()

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{out_dir}/published/*")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{out_dir}/rejects/*")


def consume_topic(spark: SparkSession, topic_dir: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    """Stream of topic messages as ``value`` text, from the earliest offset."""
    if kafka_options:
        return (spark.readStream.format("kafka").option("startingOffsets", "earliest")
                .options(**kafka_options).load().select(F.col("value").cast("string").alias("value")))
    return spark.readStream.schema("value string").option("recursiveFileLookup", True).json(topic_dir)


def start_order_archiver(messages: DataFrame, archive_dir: str, checkpoint: str, processing_time_at: str | None = None,
                         available_now: bool = True):
    """Archive each message under year/month/day of the processing date."""
    at = F.lit(processing_time_at).cast("timestamp") if processing_time_at else F.current_timestamp()
    dated = messages.select("value", F.date_format(at, "yyyy").alias("year"), F.date_format(at, "MM").alias("month"),
                            F.date_format(at, "dd").alias("day"))
    writer = (dated.writeStream.format("json").partitionBy("year", "month", "day")
              .option("path", archive_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema("value string, year string, month string, day string").json(archive_dir)
