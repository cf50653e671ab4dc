"""Send log reports: acknowledgements, delivery audits and outages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from roadtally.functions.columns import coalesce_zero
from roadtally.functions.lines import NULL_TEXT
from roadtally.functions.sends import (
    CONFIRMED,
    FAILED,
    PENDING,
    send_status,
    send_latency_ms,
)
from roadtally.operators.joins import look_up
from roadtally.operators.ordered import with_preceding, with_range_block
from roadtally.sources.tables import COUNT_MESSAGES, POSITION_KEY, SEND_ACKS
from roadtally.storage import materialize, new_folder

# Report line for a confirmed send: message body, partition, offset and latency in milliseconds.
CONFIRMATION_FORMAT = "message(%s) sent to partition(%d), offset(%d) in %d ms"
MIN_OUTAGE_FAILURES = 3


def format_ack_lines(acks: DataFrame) -> DataFrame:
    """Return one report line per completed send, with confirmations on channel "out" and errors on "err"."""
    is_confirmed = send_status() == CONFIRMED
    confirmation = format_string(
        CONFIRMATION_FORMAT,
        "message_body",
        "partition_id",
        "msg_offset",
        send_latency_ms(),
    )
    return (
        acks.filter(col("completed_at").isNotNull())
        .drop("topic")
        .distinct()
        .select(
            "send_id",
            when(is_confirmed, "out").otherwise("err").alias("channel"),
            send_latency_ms().alias("elapsed_ms"),
            when(is_confirmed, confirmation)
            .otherwise(coalesce("error_text", lit(NULL_TEXT)))
            .alias("line"),
        )
    )


def write_ack_report(acks: DataFrame, path: str) -> DataFrame:
    """Write the report to the ``channel=out`` and ``channel=err`` partitions under ``path`` and read it back."""
    lines = format_ack_lines(acks)
    lines.write.partitionBy("channel").parquet(path)
    return (
        acks.sparkSession.read.schema(lines.schema).parquet(path).select(*lines.columns)
    )


def audit_deliveries(acks: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile each send's status with the messages stored in its topic.

    A confirmed send is "delivered", "altered" or "lost", based on the message at its acknowledged position.
    Any other send is "present" or "absent", based on the ``copies`` of its body anywhere in the topic.

    Message bodies are hashed with SHA-256 on read, so they are never shuffled or materialized.
    """
    sends = acks.select(
        "send_id",
        *POSITION_KEY,
        _sha256("message_body").alias("digest"),
        send_status().alias("answer")
    )
    stored = materialize(
        messages.select(*POSITION_KEY, _sha256("msg_value").alias("digest")).distinct()
    )
    position_key = struct(*POSITION_KEY)
    digest_key = struct("topic", "digest")
    by_position = stored.select(
        position_key.alias("key"), struct("digest").alias("found")
    )
    by_digest = materialize(
        stored.groupBy(digest_key.alias("key")).agg(count("*").alias("copies"))
    )

    is_confirmed = col("answer") == CONFIRMED
    # Only confirmed sends have a position. During an outage, the rest would skew the join on the null key.
    confirmed = look_up(
        sends.filter(is_confirmed).distinct(), position_key, by_position
    )
    all_sends = confirmed.unionByName(
        sends.filter(~is_confirmed).distinct(), allowMissingColumns=True
    )
    verdict = (
        when(~is_confirmed, when(col("copies") > 0, "present").otherwise("absent"))
        .when(isnull("found"), "lost")
        .when(col("found.digest") == col("digest"), "delivered")
        .otherwise("altered")
    )
    audited = look_up(all_sends, digest_key, by_digest)
    return audited.select(
        "send_id",
        "topic",
        "answer",
        verdict.alias("verdict"),
        coalesce_zero("copies").alias("copies"),
    )


def _sha256(column_name: str) -> Column:
    return unhex(sha2(col(column_name).cast("binary"), 256))


def find_outages(acks: DataFrame, min_failures: int = MIN_OUTAGE_FAILURES) -> DataFrame:
    """Find each topic's runs of at least ``min_failures`` consecutive failed sends, with their recovery times.

    Failures are grouped into runs by the next confirmed send that follows them.
    """
    order_by = ["started_at", "send_id"]
    completed = acks.select("topic", *order_by, send_status().alias("answer")).filter(
        col("answer") != PENDING
    )
    with_recovery = with_preceding(
        with_range_block(completed.distinct(), "topic", *order_by),
        "recovery",
        F.min,
        when(col("answer") == CONFIRMED, struct(*order_by)),
        keys=["topic"],
        order=order_by,
        block="block",
        descending=True,
    )
    failure_runs = (
        with_recovery.filter(col("answer") == FAILED)
        .groupBy("topic", "recovery")
        .agg(
            F.min(struct(*order_by)).alias("first"),
            F.max("started_at").alias("last_failed"),
            count("*").alias("failures"),
        )
    )
    return failure_runs.filter(col("failures") >= min_failures).select(
        "topic",
        col("first.send_id").alias("first_send_id"),
        col("first.started_at").alias("first_failed"),
        "last_failed",
        "failures",
        col("recovery.started_at").alias("recovered_at"),
    )


def ack_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a line for every completed send, with separate outputs for confirmations and errors."""
    return write_ack_report(
        SEND_ACKS.read(spark, data_dir), new_folder(spark, "ack_report")
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check sends against their topics to find confirmed sends that were lost and failed sends that arrived."""
    return audit_deliveries(
        SEND_ACKS.read(spark, data_dir), COUNT_MESSAGES.read(spark, data_dir)
    )


def send_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each topic's runs of three or more failed sends, with the time of recovery."""
    return find_outages(SEND_ACKS.read(spark, data_dir))
