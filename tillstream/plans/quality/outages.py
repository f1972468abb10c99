"""Detect topic outages and the catch-up bursts that follow them.

The baseline is each feed's mean message count per hour of day, so a quiet night is not flagged.
As in a CUSUM chart, the cumulative `shortfall` adds a fraction of the expected count and subtracts
the actual count. It decreases while the feed is healthy, and an outage is a sustained rise from
its running minimum. An isolated message only slightly reduces that rise. The windows process one
row per minute, so their size is bounded by the time range rather than the message volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import sum_or_zero
from tillstream.functions.times import MINUTE, floor_time, seconds
from tillstream.plans.quality.topics import both_topics

# Minimum expected messages for a gap to count as an outage. An invoice's lines arrive together,
# so gaps of around 15 expected messages still occur by chance.
OUTAGE_MIN_EXPECTED_MESSAGES = 25

# A feed is down below this fraction of its baseline rate, and in a burst above this multiple.
OUTAGE_RATE_THRESHOLD = 0.2
BURST_RATE_THRESHOLD = 3


def _count_messages_per_minute(messages: DataFrame) -> DataFrame:
    """Return cumulative actual (`sent`) and expected (`due`) counts at each active minute's bounds."""
    minute, count = F.col("minute"), F.col("count")
    minute_counts = messages.groupBy(
        "feed", floor_time(F.col("msg_ts"), MINUTE).alias("minute")
    ).count()
    num_days = F.count_distinct(minute.cast("date"))
    cumulative_by_hour = [
        sum_or_zero(F.when(F.hour(minute) < hour, count)) / num_days
        for hour in range(25)
    ]
    baselines = minute_counts.groupBy("feed").agg(
        F.array(*cumulative_by_hour).alias("by_hour"),
        F.min(minute).cast("date").alias("first_day"),
    )
    baseline = F.col("by_hour")
    expected_per_minute = (baseline[F.hour(minute) + 1] - baseline[F.hour(minute)]) / 60
    expected = (
        F.datediff(minute.cast("date"), "first_day") * baseline[24]
        + baseline[F.hour(minute)]
    )
    expected += F.minute(minute) * expected_per_minute
    actual = F.sum(count).over(Window.partitionBy("feed").orderBy(minute))

    def build_cusum_point(time: Column, expected: Column, actual: Column) -> Column:
        shortfall = (OUTAGE_RATE_THRESHOLD * expected - actual).alias("shortfall")
        return F.struct(
            shortfall, time.alias("time"), expected.alias("due"), actual.alias("sent")
        )

    start = build_cusum_point(minute, expected, actual - count).alias("start")
    end = build_cusum_point(
        minute + seconds(MINUTE), expected + expected_per_minute, actual
    ).alias("end")
    return minute_counts.join(baselines, "feed").select("feed", minute, start, end)


def detect_outages(
    messages: DataFrame, min_expected: float = OUTAGE_MIN_EXPECTED_MESSAGES
) -> DataFrame:
    """Find the intervals, in whole minutes, where a `feed` had far fewer messages than expected.

    An outage requires at least `min_expected` expected messages, plus five for each of its
    `stray_messages`. `burst_messages` counts the messages from the end of the outage until the
    rate returns to normal at `burst_until`, and is 0 if there was no burst.
    """
    feed_window = Window.partitionBy("feed").orderBy("minute")
    rise_window = Window.partitionBy("feed", "low")
    low = F.col("low")
    peak = F.col("peak")
    outage = F.col("outage")
    shortfall_rise = peak.shortfall - low.shortfall
    is_outage_end = (F.col("start") == peak) & (
        shortfall_rise >= OUTAGE_RATE_THRESHOLD * min_expected
    )
    post_outage_minutes = (
        _count_messages_per_minute(messages)
        .withColumn(
            "low",
            F.min("end").over(feed_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("peak", F.max("start").over(rise_window))
        .withColumn(
            "outage",
            F.last(F.when(is_outage_end, F.struct(low, peak)), True).over(feed_window),
        )
        .filter(outage.isNotNull())
    )
    sent_since_outage = F.col("end.sent") - outage.peak.sent
    surplus = sent_since_outage - BURST_RATE_THRESHOLD * (
        F.col("end.due") - outage.peak.due + 1
    )
    burst = F.when(
        surplus > 0, F.struct(surplus, sent_since_outage.alias("messages"), "end.time")
    )
    return (
        post_outage_minutes.groupBy("feed", outage)
        .agg(F.max(burst).alias("burst"))
        .select(
            "feed",
            outage.low.time.alias("silent_from"),
            outage.peak.time.alias("silent_until"),
            (outage.peak.due - outage.low.due).alias("expected_messages"),
            (outage.peak.sent - outage.low.sent).alias("stray_messages"),
            F.zeroifnull("burst.messages").alias("burst_messages"),
            F.col("burst.time").alias("burst_until"),
        )
    )


def topic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's outages against its baseline rate, with the catch-up burst size."""
    return detect_outages(both_topics(spark, data_dir))
