"""Delivery status and latency expressions for the producer send log."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from roadtally.functions.times import elapsed_ms

CONFIRMED = "confirmed"
FAILED = "failed"
PENDING = "pending"


def send_status() -> Column:
    """Classify a send as pending (not completed), confirmed (has a partition and offset) or failed."""
    has_position = col("partition_id").isNotNull() & col("msg_offset").isNotNull()
    return (
        when(col("completed_at").isNull(), PENDING)
        .when(has_position, CONFIRMED)
        .otherwise(FAILED)
    )


def send_latency_ms() -> Column:
    return elapsed_ms("started_at", "completed_at")
