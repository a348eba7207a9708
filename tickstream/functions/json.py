"""Strict JSON parsing on the JVM, via Spark's VARIANT type.

Spark's ``from_json`` is lenient: it accepts single quotes, NaN and text after the
value. Market messages must instead be exactly one RFC 8259 value, optionally
surrounded by JSON white space. ``try_parse_json`` already rejects NaN, single
quotes, leading zeros and raw control characters, but it stops reading at the end
of the first value. Wrapping the text as ``[text]`` turns any trailing text into a
parse error or a second array element, except text that itself starts with ``]``;
for texts that contain ``]`` a second wrapper ``{"":text}`` closes that gap. No
row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def wrap_json(text: Column) -> Column:
    """VARIANT array parsed from ``[text]``; one half of :func:`strict_json`."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def unwrap_json(wrapped: Column, text: Column) -> Column:
    """The single value inside ``wrap_json(text)``, or NULL unless ``text`` is exactly one value."""
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    single = first.isNotNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    closed = F.when(F.instr(text, "]") == 0, F.lit(True)).otherwise(
        F.try_parse_json(F.concat(F.lit('{"":'), text, F.lit("}"))).isNotNull()
    )
    return F.when(single & closed, first)


def strict_json(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value; NULL otherwise.

    A JSON ``null`` gives a VARIANT null, not a SQL NULL. When the result is used
    in several places, project :func:`wrap_json` into its own column first and
    apply :func:`unwrap_json` to it, so the text is parsed once.
    """
    return unwrap_json(wrap_json(text), text)


def as_object(value: Column) -> Column:
    """``map<string,variant>`` of a VARIANT object; NULL for any other value.

    A repeated key has already been reduced to its last value by the parser.
    """
    return value.try_cast("map<string,variant>")


def kind_of_schema(schema: Column) -> Column:
    """JSON kind from a ``schema_of_variant`` string: object, array, string, number, boolean or null."""
    return (
        F.when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.rlike(_NUMERIC), F.lit("number"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def value_kind(value: Column) -> Column:
    """JSON kind of a VARIANT (NULL for a SQL NULL)."""
    return kind_of_schema(F.schema_of_variant(value))


def with_kind(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``, the JSON kind of VARIANT column ``value``.

    The type is projected once into its own column first, so the kind test does
    not repeat ``schema_of_variant`` in every branch of the CASE.
    """
    tmp = f"_schema_{out}"
    return df.withColumn(tmp, F.schema_of_variant(F.col(value))).withColumn(
        out, F.when(F.col(value).isNotNull(), kind_of_schema(F.col(tmp)))).drop(tmp)


def with_json_kind(df: DataFrame, parsed: str, as_map: str, out: str) -> DataFrame:
    """Add ``out``, the kind of a parsed top-level value; objects are recognised by their map cast.

    ``schema_of_variant`` walks the whole value, so it only runs for non-objects.
    """
    tmp = f"_schema_{out}"
    schema = F.when(F.col(as_map).isNull() & F.col(parsed).isNotNull(), F.schema_of_variant(F.col(parsed)))
    d = df.withColumn(tmp, schema)
    kind = (F.when(F.col(parsed).isNull(), F.lit(None).cast("string"))
            .when(F.col(as_map).isNotNull(), F.lit("object"))
            .otherwise(kind_of_schema(F.col(tmp))))
    return d.withColumn(out, kind).drop(tmp)


def number_text(value: Column) -> Column:
    """A JSON number as text: an integer's digits, else the double it stands for.

    Doubles have a fraction (``2.0``), and an exponent only below 0.0001 and from 1e16 on (``1e-05``), so
    that different spellings of one number give one text.
    """
    double = F.try_variant_get(value, "$", "double")
    size, text = F.abs(double), double.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,22)").cast("string"), r"(\.\d+?)0*$", "$1")
    parts = F.split(text, "E")
    power = F.concat(F.regexp_replace(parts[0], r"\.0$", ""), F.format_string("e%+03d", F.get(parts, 1).try_cast("int")))
    written = F.when((size == 0) | size.between(1e-4, 9999999999999998.0), plain).otherwise(power)
    return F.when(F.schema_of_variant(value).rlike(r"INT$|^DECIMAL\((19|[23]\d),0\)"), F.to_json(value)).otherwise(written)


def value_text(value: Column, kind: Column) -> Column:
    """A JSON value as text: a string's content, NULL for null, see :func:`number_text`, else its JSON text."""
    return (
        F.when(kind == "string", F.variant_get(value, "$", "string"))
        .when(kind == "null", F.lit(None).cast("string"))
        .when(kind == "number", number_text(value))
        .otherwise(F.to_json(value))
    )


def object_entries(as_map: Column) -> Column:
    """Entries of an object's map as ``array<struct<key, value>>``."""
    return F.map_entries(as_map)


# The tick list a quote message turns into, as the consumer's SQL function writes it.
TICK_LIST = "array<struct<name:string,price:string,timestamp:timestamp>>"


def ticks_from_json(text: Column) -> Column:
    """Parse a tick-list JSON text into typed structs; a numeric price becomes its text."""
    return F.from_json(text, TICK_LIST)
