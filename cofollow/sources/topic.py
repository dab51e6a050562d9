"""Streaming source for server events, read from a Kafka topic or from files exported from one."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cofollow import schemas

# Limit the micro-batch size so that progress is checkpointed while catching up on a backlog.
_KAFKA_DEFAULTS = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "500000000"}
MAX_FILES_PER_TRIGGER = 1000


def read_follow_stream(
    spark: SparkSession, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream ``seq, msg_key, arrived_at, payload``, starting from the earliest message on the first run.

    ``options`` are passed to the Spark source: brokers and topic for ``kafka``, or ``path`` for a file format.
    """
    reader = spark.readStream.format(source_format)
    if source_format == "kafka":
        return kafka_records_to_messages(
            reader.options(**_KAFKA_DEFAULTS).options(**options).load()
        )
    return (
        reader.schema(schemas.MESSAGES)
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        .options(**options)
        .load()
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, where ``seq`` is the offset within ``partition``."""
    return records.selectExpr(
        "offset AS seq",
        "string(key) AS msg_key",
        "timestamp AS arrived_at",
        "string(value) AS payload",
        "partition",
    )
