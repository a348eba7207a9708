"""Readers for the landed feed frames, the message log and the price table."""

from tickstream.sources.tables import dealt, frames_stream, read_feed_frames, read_price_store, read_topic, table_path

__all__ = [
    "dealt",
    "frames_stream",
    "read_feed_frames",
    "read_price_store",
    "read_topic",
    "table_path",
]
