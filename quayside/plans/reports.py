"""Batch reports over the whole message, acks, bindings, config and log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import acks as A
from quayside.operators import configs as C
from quayside.operators import delivery as D
from quayside.operators import receiver as R
from quayside.operators import routing as RT
from quayside.operators import traffic as TR
from quayside.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def queue_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per queue: deliveries, and how many were acknowledged, only rejected, or never answered."""
    return A.queue_backlog(_t(spark, root, "messages"), _t(spark, root, "acks"))


def unacked_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries a consumer restart would receive again (no ack, no final rejection)."""
    return A.unacked_deliveries(_t(spark, root, "messages"), _t(spark, root, "acks"))


def ack_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per queue: approximate p50/p90/p99 of the time from delivery to first ack."""
    return A.ack_latency_quantiles(_t(spark, root, "messages"), _t(spark, root, "acks"))


def repeated_acks(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries acknowledged or rejected more than once (a protocol error that closes the channel)."""
    return A.repeated_acks(_t(spark, root, "acks"))


def consumer_share_per_queue(spark: SparkSession, root: str) -> DataFrame:
    """How competing consumers on each queue share its acknowledged deliveries."""
    return A.consumer_share_per_queue(_t(spark, root, "messages"), _t(spark, root, "acks"))


def queue_depth_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Hourly depth of each queue: received so far minus settled so far."""
    return A.queue_depth_timeline(_t(spark, root, "messages"), _t(spark, root, "acks"))


def ack_clock_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer: acknowledgements stamped before their delivery (clock skew between hosts)."""
    return A.ack_clock_skew(_t(spark, root, "messages"), _t(spark, root, "acks"))


def orphan_acks(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer: acknowledgements of delivery ids that never landed (lost landing files)."""
    return A.orphan_acks(_t(spark, root, "messages"), _t(spark, root, "acks"))


def redelivery_rate_per_queue(spark: SparkSession, root: str) -> DataFrame:
    """Per queue: the share of deliveries the broker flagged as redelivered."""
    return D.redelivery_rate_per_queue(_t(spark, root, "messages"))


def poison_messages(spark: SparkSession, root: str, threshold: int = 3) -> DataFrame:
    """Messages delivered at least ``threshold`` times on one queue."""
    return D.poison_messages(_t(spark, root, "messages"), threshold)


def redelivery_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per queue: how long redelivered messages waited after their first delivery."""
    return D.redelivery_delay_stats(_t(spark, root, "messages"))


def seq_gaps_per_producer(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of sequence numbers each producer never delivered."""
    return D.seq_gaps_per_producer(_t(spark, root, "messages"))


def out_of_order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per producer: first deliveries that arrived after a later-numbered message."""
    return D.out_of_order_arrivals(_t(spark, root, "messages"))


def late_arrivals(spark: SparkSession, root: str, lateness_seconds: float = 3_600) -> DataFrame:
    """Per exchange and UTC day: rows that arrived more than ``lateness_seconds`` after publishing."""
    return D.late_arrivals(_t(spark, root, "messages"), lateness_seconds)


def message_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Producer message ids reused for different bodies (redelivery clean-up would drop real messages)."""
    return D.message_id_conflicts(_t(spark, root, "messages"))


def route_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Every exchange-level row copied to each queue with any binding to its exchange."""
    routed = RT.route_fanout(_t(spark, root, "messages"), _t(spark, root, "bindings"))
    return routed.select("delivery_id", "broker", "vhost", "exchange", "queue")


def route_while_bound(spark: SparkSession, root: str) -> DataFrame:
    """Every exchange-level row copied to each queue whose binding was in force at arrival."""
    routed = RT.route_while_bound(_t(spark, root, "messages"), _t(spark, root, "bindings"))
    return routed.select("delivery_id", "broker", "vhost", "exchange", "queue")


def unroutable_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per exchange: rows no queue received because no binding was in force."""
    return RT.unroutable_messages(_t(spark, root, "messages"), _t(spark, root, "bindings"))


def fanout_amplification(spark: SparkSession, root: str) -> DataFrame:
    """Per exchange: rows published, copies delivered, rows unrouted, copies per row."""
    return RT.fanout_amplification(_t(spark, root, "messages"), _t(spark, root, "bindings"))


def normalize_bindings(spark: SparkSession, root: str) -> DataFrame:
    """Binding rows merged into disjoint periods per exchange-to-queue binding."""
    return RT.normalize_bindings(_t(spark, root, "bindings"))


def batch_windows(spark: SparkSession, root: str, seconds: float = 1) -> DataFrame:
    """Queued rows and bytes per tumbling window of arrival time (``seconds`` long)."""
    return TR.batch_windows(_t(spark, root, "messages"), seconds)


def hourly_exchange_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows, bytes and queued rows per exchange and hour of arrival."""
    return TR.hourly_exchange_volume(_t(spark, root, "messages"))


def content_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rows and bytes per queue and declared content type."""
    return TR.content_type_mix(_t(spark, root, "messages"))


def approx_body_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per exchange: exact count and largest body, approximate p50/p95/p99 of body size."""
    return TR.body_size_quantiles(_t(spark, root, "messages"))


def resolve_stream_options(spark: SparkSession, root: str) -> DataFrame:
    """Every configured stream definition resolved by the option rules (no values of secrets)."""
    return C.resolve_stream_options(_t(spark, root, "stream_configs"))


def unknown_option_keys(spark: SparkSession, root: str) -> DataFrame:
    """Option keys the connector does not know, and how many definitions use each."""
    return C.unknown_option_keys(_t(spark, root, "stream_configs"))


def idle_configured_streams(spark: SparkSession, root: str) -> DataFrame:
    """Valid stream definitions whose queue or exchange has no landed row."""
    return C.idle_configured_streams(_t(spark, root, "stream_configs"), _t(spark, root, "messages"))


def competing_streams(spark: SparkSession, root: str) -> DataFrame:
    """Queues that two or more valid stream definitions read, with their ids and decoders."""
    return C.competing_streams(_t(spark, root, "stream_configs"))


def receiver_restart_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stream and UTC day: receiver restarts, connection failures and decode errors."""
    return R.receiver_restart_counts(_t(spark, root, "receiver_log"))


def receiver_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Receiver log lines per event and upper-cased level."""
    return R.receiver_error_report(_t(spark, root, "receiver_log"))


def redact_receiver_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the redacted log (only redacted text is ever written) and read it back."""
    from quayside.session import fresh_work_dir
    out = f"{fresh_work_dir(spark, 'redacted_log')}/log"
    R.redact_receiver_log(_t(spark, root, "receiver_log")).write.parquet(out)
    return spark.read.parquet(out)


def inflight_peak_per_consumer(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer: the most deliveries held unacknowledged at once, and when."""
    return A.inflight_peak_per_consumer(_t(spark, root, "messages"), _t(spark, root, "acks"))


def decode_failure_loops(spark: SparkSession, root: str, min_deliveries: int = 2) -> DataFrame:
    """Messages whose every delivery was rejected with requeue: a decoder failing in a loop."""
    return A.decode_failure_loops(_t(spark, root, "messages"), _t(spark, root, "acks"), min_deliveries)


def subscription_backlog_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per exchange-subscription stream: exchange copies published while its receiver was down."""
    return R.subscription_backlog_loss(_t(spark, root, "receiver_log"), _t(spark, root, "stream_configs"),
                                       _t(spark, root, "messages"))
