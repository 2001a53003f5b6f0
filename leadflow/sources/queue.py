"""The failure queue: a bounded batch scan and an append-only sink.

In production the queue is a Kafka-compatible topic; ``format="kafka"`` passes
the broker options through. A folder of Parquet files with the same columns is
the file-backed form used for recorded topics.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.sources.folders import folder_names, rename_folder

QUEUE_COLUMNS = [f.name for f in schemas.QUEUE.fields]

# Batch options for a bounded read of a whole topic: every retained offset,
# up to the latest offset when the read is planned, tolerating aged-out data.
KAFKA_BOUNDED_READ = {
    "startingOffsets": "earliest",
    "endingOffsets": "latest",
    "failOnDataLoss": "false",
}


def read_queue(
    spark: SparkSession,
    source: str,
    *,
    format: str = "parquet",
    topic: str = None,
    **options,
) -> DataFrame:
    """Bounded scan of one topic with the broker source's fixed schema.

    For ``format="kafka"``, ``source`` is the bootstrap server list and the
    remaining options (security settings and the like) are passed through.
    For file formats, ``source`` is the folder and the schema is declared.
    Persist the result (see ``workspace.persist``) to fix the end offsets for
    the rest of a job.
    """
    if format == "kafka":
        opts = dict(KAFKA_BOUNDED_READ)
        opts.update(options)
        opts["kafka.bootstrap.servers"] = source
        if topic:
            opts.setdefault("subscribe", topic)
        df = spark.read.format("kafka").options(**opts).load()
    else:
        df = spark.read.schema(schemas.QUEUE).option("recursiveFileLookup", "true").options(**options).format(format).load(source)
        if topic:
            df = df.filter(F.col("topic") == topic)
    return df.select(*QUEUE_COLUMNS)


def queue_messages(envelopes: DataFrame, topic: str) -> DataFrame:
    """Keyless UTF-8 messages for a table of envelope texts (column ``value``)."""
    return envelopes.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_queue(
    envelopes: DataFrame,
    target: str,
    *,
    topic: str = "lead-failures",
    format: str = "parquet",
    batch: str = None,
    **options,
) -> None:
    """Append one keyless UTF-8 message per envelope to the failure queue.

    Kafka assigns partition, offset and timestamp itself.

    A file-backed queue gets a new folder, which appears under its name once all of it is
    written. Folders are numbered, and offsets start at the folder's number times 2**33, so
    they rise without a look at earlier messages. A ``batch`` with a name is written once: if
    the queue has it already, nothing happens. The queue has one writer at a time.
    Tries that failed leave a folder whose name starts with ``_``, which readers pass over.
    """
    messages = queue_messages(envelopes, topic)
    if format == "kafka":
        opts = dict(options)
        opts["kafka.bootstrap.servers"] = target
        opts.setdefault("topic", topic)
        messages.select("key", "value").write.format("kafka").options(**opts).save()
        return
    spark = envelopes.sparkSession
    folders = [name.split("-", 1) for name in folder_names(spark, target) if name[0].isdigit()]
    batch = batch or uuid.uuid4().hex
    if batch in (name for _, name in folders):
        return
    number = max((int(number) for number, _ in folders), default=0) + 1
    # Offsets only have to be unique and rising within a partition, so each
    # write task numbers its own rows; no global ordering step is needed.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit(_FOLDER_OFFSETS - 1))
    rows = messages.select(
        "key",
        "value",
        "topic",
        F.spark_partition_id().alias("partition"),
        (F.lit(number * _FOLDER_OFFSETS) + row).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    unfinished = f"{target}/_{uuid.uuid4().hex}"
    rows.write.format(format).options(**options).save(unfinished)
    rename_folder(spark, unfinished, f"{target}/{number:08d}-{batch}")


# Rows of a write task have numbers below this.
_FOLDER_OFFSETS = 2**33
