"""Column expressions: strict JSON, epoch times and price conformance."""

from tickstream.functions.json import (
    as_object,
    kind_of_schema,
    ticks_from_json,
    object_entries,
    strict_json,
    value_kind,
    value_text,
    with_json_kind,
    with_kind,
)
from tickstream.functions.prices import as_number, conform_price, with_price
from tickstream.functions.time import (
    cut_to_millis,
    epoch_in_range,
    epoch_millis,
    epoch_seconds,
    epoch_to_timestamp,
    stamp_text,
)

__all__ = [
    "as_object",
    "kind_of_schema",
    "ticks_from_json",
    "object_entries",
    "strict_json",
    "value_kind",
    "value_text",
    "with_json_kind",
    "with_kind",
    "as_number",
    "conform_price",
    "with_price",
    "cut_to_millis",
    "epoch_in_range",
    "epoch_millis",
    "epoch_seconds",
    "epoch_to_timestamp",
    "stamp_text",
]
