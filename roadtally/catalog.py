"""Registry of queries by name. Each takes a session and the input table directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadtally.plans.counts.replays import count_job_strict, replay_count_messages
from roadtally.plans.counts.series import daily_leaderboard, watched_name_series
from roadtally.plans.counts.sketches import approx_distinct_counts
from roadtally.plans.counts.totals import count_by_name, suppress_resent_lines
from roadtally.plans.custody.erasure import erase_withdrawn_senders
from roadtally.plans.custody.expiry import expire_consumed_messages
from roadtally.plans.custody.migration import migrate_topics
from roadtally.plans.lines.delays import arrival_delay_quantiles, late_data_loss
from roadtally.plans.lines.parsing import decode_messages, parse_lines
from roadtally.plans.lines.quality import sender_quality
from roadtally.plans.models.anomalies import traffic_anomalies
from roadtally.plans.models.forecast import hourly_name_forecast
from roadtally.plans.models.segments import sender_segments
from roadtally.plans.names.nearest import nearest_make
from roadtally.plans.names.variants import name_variant_groups
from roadtally.plans.partitions.audits import (
    batch_ledger,
    offset_gaps,
    partition_balance,
)
from roadtally.plans.partitions.intake import capped_catch_up, intake_cap_backlog
from roadtally.plans.partitions.ordering import arrival_disorder, key_partition_spread
from roadtally.plans.published.clocks import publisher_clock_offsets
from roadtally.plans.published.gaps import publish_gaps
from roadtally.plans.published.totals import (
    count_reconciliation,
    history_serving_view,
    published_rollup,
)
from roadtally.plans.readers.commits import (
    commit_delay,
    commit_rewinds,
    consumer_lag_history,
)
from roadtally.plans.readers.launches import downtime_losses, subscribed_run_counts
from roadtally.plans.readers.restarts import replay_from_time, resume_from_commits
from roadtally.plans.readers.stops import uncommitted_at_stop
from roadtally.plans.sends.reports import ack_report, delivery_audit, send_outages
from roadtally.plans.sends.resend import resend_failed
from roadtally.plans.sizing.batches import batch_interval_sizing
from roadtally.plans.sizing.retention import retention_sizing
from roadtally.plans.upkeep.corrections import late_correction_merge
from roadtally.plans.upkeep.intervals import count_by_interval
from roadtally.plans.upkeep.repairs import repair_rejects
from roadtally.streaming.archive import archive_messages
from roadtally.streaming.counting import (
    count_and_print_job,
    count_and_publish_job,
    count_job_restart,
)
from roadtally.streaming.echo import echo_job, echo_sample
from roadtally.streaming.live import live_broker_jobs
from roadtally.streaming.popularity import (
    approx_frequent_names,
    decayed_name_counts,
    known_make_counts,
)
from roadtally.streaming.senders import sender_sessions
from roadtally.streaming.sending import (
    ack_latency_quantiles,
    send_keyed,
    send_unkeyed_metrics,
)
from roadtally.streaming.silences import silent_senders
from roadtally.streaming.upserts import (
    deduplicated_counts,
    latest_count_upsert,
    latest_value_per_key,
    running_totals_upsert,
)
from roadtally.streaming.validation import quarantine_malformed, read_count_records
from roadtally.streaming.windows import (
    daily_name_counts,
    event_time_counts,
    sliding_counts,
    surge_alerts,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        # Counting, echo and producer jobs
        count_and_publish_job,
        count_and_print_job,
        count_job_restart,
        count_job_strict,
        echo_job,
        echo_sample,
        send_keyed,
        send_unkeyed_metrics,
        live_broker_jobs,
        # Line parsing and data quality
        decode_messages,
        parse_lines,
        quarantine_malformed,
        repair_rejects,
        sender_quality,
        arrival_delay_quantiles,
        late_data_loss,
        # Counts from stored messages
        count_by_name,
        count_by_interval,
        late_correction_merge,
        replay_count_messages,
        suppress_resent_lines,
        watched_name_series,
        daily_leaderboard,
        approx_distinct_counts,
        # Streaming tables and alerts
        archive_messages,
        running_totals_upsert,
        deduplicated_counts,
        latest_value_per_key,
        daily_name_counts,
        event_time_counts,
        sliding_counts,
        surge_alerts,
        sender_sessions,
        silent_senders,
        known_make_counts,
        decayed_name_counts,
        approx_frequent_names,
        # Partition audits and capacity planning
        batch_ledger,
        offset_gaps,
        partition_balance,
        capped_catch_up,
        intake_cap_backlog,
        arrival_disorder,
        key_partition_spread,
        batch_interval_sizing,
        retention_sizing,
        # Consumer groups and job runs
        resume_from_commits,
        replay_from_time,
        consumer_lag_history,
        commit_delay,
        commit_rewinds,
        subscribed_run_counts,
        downtime_losses,
        uncommitted_at_stop,
        # Message migration, retention and erasure
        migrate_topics,
        expire_consumed_messages,
        erase_withdrawn_senders,
        # Published counts
        read_count_records,
        latest_count_upsert,
        published_rollup,
        history_serving_view,
        count_reconciliation,
        publish_gaps,
        publisher_clock_offsets,
        # Producer acknowledgements and delivery
        ack_report,
        ack_latency_quantiles,
        delivery_audit,
        send_outages,
        resend_failed,
        # Name matching and models
        name_variant_groups,
        nearest_make,
        hourly_name_forecast,
        sender_segments,
        traffic_anomalies,
    )
}
