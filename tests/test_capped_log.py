"""The log as a stream with a cap on records: sizes of batches, restarts, start positions and appended files."""

import os
import uuid

import pytest

from tickstream.plans import ingest
from tickstream.sources import read_topic


def test_capped_ingest_gives_the_same_table(spark, tables_dir):
    cap = read_topic(spark, tables_dir).count() // 3
    rows = lambda table: sorted(map(tuple, table.collect()), key=repr)
    assert rows(ingest.price_stream_ingest(spark, tables_dir, max_records_per_trigger=cap)) == rows(ingest.price_stream_ingest(spark, tables_dir))
