"""tickstream: turn raw market-price feeds into a clean, queryable tick table on Spark.

Websocket frames are landed as rows, stamped and published to a message log; the
consumer unpivots each quote message into ``(name, price, timestamp)`` ticks and
keeps them in a price table that is unique on all three columns. Everything is
expressed with DataFrame / SQL built-ins so it runs unchanged in batch and in
Structured Streaming, and on a cluster as well as on a laptop.
"""

from tickstream.session import prepare, scratch_root

__all__ = ["prepare", "scratch_root"]
