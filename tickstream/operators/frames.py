"""Landed websocket frames: heartbeats, stamping and publishing, and landing statistics.

Frames arrive as rows ``(feed, frame, received_at)``. Producers keep the subscribed
crypto assets of each frame, stamp it with its receipt time (epoch seconds for
crypto, epoch milliseconds for stock) and append it to the message log; a stock
frame equal to ``{"type":"ping"}`` is a heartbeat, reported instead of published.
Receipt time is an input column, never a clock read, so a replay stamps the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.json import as_object, unwrap_json, wrap_json
from tickstream.functions.time import epoch_millis
from tickstream.operators.analytics import SUBSCRIBED
from tickstream.operators.quotes import where_computed
from tickstream.operators.sequence import hour_bucket, previous_row, running_sum

HEARTBEAT = '{"type":"ping"}'
CLOSED_LINE = "Stock market is currently closed. Current UTC time: "


def is_heartbeat(frame: Column) -> Column:
    """Exactly the heartbeat text; a spaced or padded variant is an ordinary frame."""
    return F.coalesce(frame == F.lit(HEARTBEAT), F.lit(False))


def heartbeats(frames: DataFrame) -> DataFrame:
    return frames.where((F.col("feed") == "stock") & is_heartbeat(F.col("frame")))


def heartbeat_lines(frames: DataFrame) -> DataFrame:
    """One market-closed line per heartbeat row, with its UTC receipt time."""
    stamp = F.date_format("received_at", "yyyy-MM-dd, HH:mm:ss")
    return heartbeats(frames).select("received_at", F.concat(F.lit(CLOSED_LINE), stamp).alias("line"))


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``obj``: the frame's map when it is exactly one JSON object, else NULL."""
    d = frames.withColumn("_w", wrap_json(F.col("frame")))
    d = d.withColumn("_v", unwrap_json(F.col("_w"), F.col("frame")))
    return d.withColumn("obj", as_object(F.col("_v"))).drop("_w", "_v")


def _seconds_variant(ts: Column) -> Column:
    """Epoch seconds of ``ts`` as a JSON number exact to the microsecond."""
    text = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(20,6)").cast("string")
    return F.parse_json(text)


def _millis_variant(ts: Column) -> Column:
    return F.parse_json(epoch_millis(ts).cast("string"))


def stamped(obj: Column, stamp: Column) -> Column:
    """The object with key ``timestamp`` set to ``stamp``, replacing any earlier one."""
    rest = F.map_filter(obj, lambda k, v: k != F.lit("timestamp"))
    return F.map_concat(rest, F.create_map(F.lit("timestamp"), stamp))


def crypto_messages(frames: DataFrame, assets: list[str] = SUBSCRIBED, keep: tuple[str, ...] = ()) -> DataFrame:
    """Crypto frames reduced to the subscribed assets and stamped in epoch seconds, with the columns in ``keep``."""
    d = parse_frames(frames.where(F.col("feed") == "crypto"))
    kept = F.map_filter("obj", lambda k, v: k.isin(list(assets)))
    d = where_computed(d.withColumn("kept", kept), F.size("kept") > 0)
    return d.select("received_at", *keep, F.to_json(stamped(F.col("kept"), _seconds_variant(F.col("received_at")))).alias("message"))


def stock_messages(frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-heartbeat stock frames that are JSON objects, stamped in epoch milliseconds, with the columns in ``keep``."""
    d = parse_frames(frames.where((F.col("feed") == "stock") & ~is_heartbeat(F.col("frame"))))
    d = where_computed(d, F.col("obj").isNotNull())
    return d.select("received_at", *keep, F.to_json(stamped(F.col("obj"), _millis_variant(F.col("received_at")))).alias("message"))


def encode_twice(message: Column) -> Column:
    """JSON text of ``message`` encoded once more as a JSON string."""
    wrapped = F.to_json(F.array(message))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def unsubscribed_assets(frames: DataFrame, assets: list[str] = SUBSCRIBED) -> DataFrame:
    """Keys of crypto frames outside the subscription, with frame counts and first/last receipt."""
    d = parse_frames(frames.where(F.col("feed") == "crypto"))
    d = d.select("received_at", F.explode_outer(F.map_keys("obj")).alias("name"))
    d = d.where(F.col("name").isNotNull() & (F.col("name") != "timestamp") & ~F.col("name").isin(list(assets)))
    return d.groupBy("name").agg(F.count(F.lit(1)).alias("frames"), F.min("received_at").alias("first_seen"),
                                 F.max("received_at").alias("last_seen"))


def duplicate_frames(frames: DataFrame) -> DataFrame:
    g = frames.groupBy("feed", "frame", "received_at").agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2)


def frame_summary(frames: DataFrame) -> DataFrame:
    """Per feed and UTC day: frames, heartbeats, unparsable frames and repeated rows.

    Identical rows are first collapsed with their count, so each distinct frame is
    parsed once however often it was replayed.
    """
    distinct = frames.groupBy("feed", "frame", "received_at").agg(F.count(F.lit(1)).alias("n"))
    d = parse_frames(distinct)
    hb = is_heartbeat(F.col("frame"))
    bad = F.col("obj").isNull()
    return d.groupBy("feed", F.to_date("received_at").alias("day")).agg(
        F.sum("n").alias("frames"),
        F.sum(F.when(hb, F.col("n")).otherwise(0)).alias("heartbeats"),
        F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("unparsable"),
        F.sum(F.col("n") - 1).alias("repeats"))


def _gap_seconds(later: str, earlier: str) -> Column:
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)).cast("double")


def feed_outages(frames: DataFrame, min_seconds: float = 300.0) -> DataFrame:
    """Silences longer than ``min_seconds`` between consecutive distinct receipt times per feed."""
    times = frames.select("feed", "received_at").distinct()
    d = previous_row(times, ["feed"], ["received_at"], hour_bucket("received_at"), ["received_at"])
    d = d.withColumn("gap_seconds", _gap_seconds("received_at", "prev_received_at"))
    d = d.where(F.col("gap_seconds") > min_seconds)
    return d.select("feed", F.col("prev_received_at").alias("gap_start"), F.col("received_at").alias("gap_end"), "gap_seconds")


def market_closed_periods(frames: DataFrame, max_gap_seconds: float = 300.0) -> DataFrame:
    """Heartbeats grouped into periods; a period ends where the next heartbeat is over ``max_gap_seconds`` later."""
    times = heartbeats(frames).select(F.lit(0).alias("_k"), "received_at").distinct()
    d = previous_row(times, ["_k"], ["received_at"], hour_bucket("received_at"), ["received_at"])
    starts = F.col("prev_received_at").isNull() | (_gap_seconds("received_at", "prev_received_at") > max_gap_seconds)
    d = d.withColumn("_start", starts.cast("long"))
    d = running_sum(d, ["_k"], ["received_at"], hour_bucket("received_at"), "_start", "period")
    return d.groupBy("period").agg(F.min("received_at").alias("period_start"), F.max("received_at").alias("period_end"),
                                   F.count(F.lit(1)).alias("heartbeats")).drop("period")


def ticks_in_outages(ticks: DataFrame, outages: DataFrame) -> DataFrame:
    """Distinct ``feed, name, price, timestamp`` of ``ticks`` strictly within an outage of their feed, with its ends.

    Both sides meet by feed and hour, so a long outage is spread over as many groups as it has hours.
    """
    hours = F.sequence(F.date_trunc("hour", "gap_start"), F.col("gap_end"), F.expr("INTERVAL 1 HOUR"))
    gaps = outages.select("feed", "gap_start", "gap_end", F.explode(hours).alias("hour"))
    met = ticks.withColumn("hour", F.date_trunc("hour", "timestamp")).join(gaps, ["feed", "hour"]).where("timestamp > gap_start and timestamp < gap_end")
    return met.select("feed", "name", "price", "timestamp", "gap_start", "gap_end").distinct()
