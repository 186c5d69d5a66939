"""Streaming versions of the booking, channel and support reports.

Each ``*_result`` function is the transformation alone: it accepts a streaming or a batch
DataFrame of the source table, which is how the streaming results are checked against the same
computation over the whole table. The job functions run it as a stream (see ``runner``).

Replayed copies are removed with ``dropDuplicates`` on the record key, whose state keeps one
entry per key; no watermark is used where the result must count every late row. The session
settings keep this state in RocksDB, on executor disk rather than in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.functions.money import money
from staymetrics.functions.rounding import round_double_columns
from staymetrics.plans.channels import channel_activation_dates
from staymetrics.publish.tables import publish_report, read_published
from staymetrics.session import configure_session
from staymetrics.streaming.runner import checkpoint_for, run_and_read, run_available, stream_table, stream_tables

BURST_GAP = "30 minutes"
LATENESS_DAYS = 3


def company_sales_result(reservations: DataFrame) -> DataFrame:
    """Per company: distinct bookings, their BRL revenue and the latest record time."""
    distinct = reservations.dropDuplicates(["id"])
    return distinct.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n_reservations"),
        F.sum(money(F.col("total_price_brl"))).alias("revenue_brl"),
        F.max("created_at").alias("last_created_at"),
    )


def streaming_company_sales(spark: SparkSession, root: str) -> DataFrame:
    configure_session(spark)
    return run_and_read(
        spark, root, "streaming_company_sales", lambda s, r: company_sales_result(stream_table(s, r, "reservations"))
    )


def activation_daily_totals(daily_indicators: DataFrame) -> DataFrame:
    """Per company and day, the sums of the counters behind the activation dates."""
    return daily_indicators.groupBy("company_id", "grouped_date").agg(
        *[F.sum(c).alias(c) for c in ("count_site", "count_whatsapp", "count_voice")]
    )


def _publish_from_totals(spark: SparkSession, root: str, name: str, totals: DataFrame, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep ``totals`` as the streaming state and publish the ``report`` made from them after every batch."""
    target = stream_tables(spark, root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish_report(report(batch), name, target, run_id=f"batch-{batch_id}")

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_for(spark, name, root, target))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_published(spark, target, name)


def streaming_activation_dates(spark: SparkSession, root: str) -> DataFrame:
    """Channel activation dates kept current from the stream of daily counter rows.

    The streaming state is the per company-day total; every batch recomputes the activation
    dates from those totals, so a late row for an earlier day revises the answer.
    """
    configure_session(spark)
    totals = activation_daily_totals(stream_table(spark, root, "daily_indicators"))
    return _publish_from_totals(spark, root, "streaming_activation_dates", totals, channel_activation_dates)


def hourly_bookings_result(reservations: DataFrame) -> DataFrame:
    """Bookings and bot bookings per booking engine in one-hour windows of record time."""
    grouped = reservations.groupBy(F.window("created_at", "1 hour").alias("w"), "booking_engine").agg(
        F.count(F.lit(1)).alias("n_reservations"),
        F.count(F.when(F.col("user_id").isNull(), F.lit(1))).alias("n_bot"),
    )
    return grouped.select(F.col("w.start").alias("window_start"), "booking_engine", "n_reservations", "n_bot")


def streaming_hourly_bookings(spark: SparkSession, root: str) -> DataFrame:
    configure_session(spark)
    return run_and_read(
        spark, root, "streaming_hourly_bookings", lambda s, r: hourly_bookings_result(stream_table(s, r, "reservations"))
    )


def daily_revenue_totals(reservations: DataFrame) -> DataFrame:
    """Per company and booking day, bookings and BRL revenue."""
    return reservations.groupBy("company_id", F.to_date("reservation_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(money(F.col("total_price_brl"))).alias("revenue")
    )


def sliding_revenue_result(daily: DataFrame) -> DataFrame:
    """Per company, bookings and BRL revenue in 7-day windows sliding by one day, from daily totals."""
    window = F.window(F.col("day").cast("timestamp_ntz"), "7 days", "1 day")
    grouped = daily.groupBy("company_id", window.alias("w")).agg(F.sum("n").alias("n_reservations"), F.sum("revenue").alias("revenue_brl"))
    return grouped.select("company_id", F.col("w.start").alias("window_start"), "n_reservations", "revenue_brl")


def streaming_sliding_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Only daily totals are kept as state; each booking is counted into one day, not into seven windows."""
    configure_session(spark)
    totals = daily_revenue_totals(stream_table(spark, root, "reservations"))
    return _publish_from_totals(spark, root, "streaming_sliding_revenue", totals, sliding_revenue_result)


def channel_sessions_result(conversations: DataFrame) -> DataFrame:
    """Distinct support sessions per company and channel (one stream's part of first use)."""
    sessions = conversations.dropDuplicates(["company_id", "channel", "attendance_id"])
    return sessions.groupBy("company_id", "channel").agg(F.count(F.lit(1)).alias("n_sessions"))


def channel_conversations_result(conversations: DataFrame) -> DataFrame:
    """Distinct conversations and the first session start per company and channel."""
    distinct = conversations.dropDuplicates(["conversation_id"])
    return distinct.groupBy("company_id", "channel").agg(
        F.min("attendance_created_at").alias("first_session_at"),
        F.count(F.lit(1)).alias("n_conversations"),
    )


def combine_channel_first_use(sessions: DataFrame, conversations: DataFrame) -> DataFrame:
    """Join the two per-channel results on company and channel (NULL channel included)."""
    joined = conversations.alias("c").join(
        sessions.alias("s"),
        (F.col("c.company_id") == F.col("s.company_id")) & F.col("c.channel").eqNullSafe(F.col("s.channel")),
        "inner",
    )
    return joined.select("c.company_id", "c.channel", "c.first_session_at", "s.n_sessions", "c.n_conversations")


def streaming_channel_first_use(spark: SparkSession, root: str) -> DataFrame:
    """First session time, sessions and conversations per company and support channel.

    The two distinct counts have different keys, so two streams keep one de-duplication state
    each; their published results are joined once both are current.
    """
    configure_session(spark)
    target = stream_tables(spark, root)
    parts = {
        "channel_first_use_sessions": channel_sessions_result,
        "channel_first_use_conversations": channel_conversations_result,
    }
    for name, build in parts.items():
        stream = build(stream_table(spark, root, "attendance_conversations"))
        run_available(stream, name, checkpoint_for(spark, name, root, target), target)
    sessions = read_published(spark, target, "channel_first_use_sessions")
    conversations = read_published(spark, target, "channel_first_use_conversations")
    return combine_channel_first_use(sessions, conversations)


def daily_bookings_on_time(reservations: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Per company and booking day, the bookings recorded by ``lateness_days`` after that day.

    Lateness is a property of the booking, not of the file it came in: however the table is split
    into files, the same bookings count. One without a record time counts as on time.
    """
    day = F.to_date("reservation_date")
    late = F.coalesce(F.datediff(F.to_date("created_at"), day) > lateness_days, F.lit(False))
    return reservations.groupBy("company_id", day.alias("booking_day")).agg(
        F.count_if(~late).alias("n_reservations"), F.max("created_at").alias("last_created_at")
    )


def closed_days(daily: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """The counts of days that no booking recorded from now on can change."""
    recorded_to = daily.agg(F.to_date(F.max("last_created_at"))).scalar()
    closed = F.datediff(recorded_to, F.col("booking_day")) > lateness_days
    return daily.where(closed & (F.col("n_reservations") > 0)).select("company_id", "booking_day", "n_reservations")


def streaming_daily_bookings_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Final daily booking counts per company. A day closes once a booking recorded more than
    ``LATENESS_DAYS`` days after it has been seen; bookings recorded later than that are left out."""
    configure_session(spark)
    daily = run_and_read(
        spark, root, "streaming_daily_bookings_watermark", lambda s, r: daily_bookings_on_time(stream_table(s, r, "reservations"))
    )
    return closed_days(daily)


def session_bursts_result(conversations: DataFrame, gap: str = BURST_GAP) -> DataFrame:
    """Per company, bursts of session starts with more than ``gap`` between them.

    Each session counts once, however many conversations it has.
    """
    sessions = conversations.dropDuplicates(["attendance_id"])
    grouped = sessions.groupBy("company_id", F.session_window("attendance_created_at", gap)).agg(
        F.min("attendance_created_at").alias("burst_start"),
        F.max("attendance_created_at").alias("burst_end"),
        F.count(F.lit(1)).alias("n_sessions"),
    )
    return grouped.select("company_id", "burst_start", "burst_end", "n_sessions")


def streaming_session_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of support sessions per company, kept in streaming state across restarts."""
    configure_session(spark)
    return run_and_read(
        spark, root, "streaming_session_bursts", lambda s, r: session_bursts_result(stream_table(s, r, "attendance_conversations"))
    )
