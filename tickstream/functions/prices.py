"""The price table's conformance rule for quoted prices.

A price is storable when it is a JSON number, or a JSON string holding a decimal
literal (optional sign, digits with an optional fraction, optional exponent, white
space around ignored), and it converts to a finite double. Anything else is
rejected with a reason, and only that tick is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL_LITERAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def as_number(value: Column, kind: Column) -> Column:
    """The double a JSON number or decimal-literal string stands for (may be infinite); else NULL.

    Spark's cast trims surrounding white space itself; the pattern has already
    ruled out everything else its cast would accept (``NaN``, ``1d``, hex floats).
    """
    text = F.variant_get(value, "$", "string")
    return (
        F.when(kind == "number", F.try_variant_get(value, "$", "double"))
        .when(kind == "string", F.when(text.rlike(DECIMAL_LITERAL), text.try_cast("double")))
    )


def conform_price(value: Column, kind: Column) -> Column:
    """Finite double price of a JSON value, or NULL when the tick must be rejected."""
    x = as_number(value, kind)
    return F.when(_finite(x), x)


def with_price(df: DataFrame, value: str, kind: str, price: str = "price", reject: str | None = None) -> DataFrame:
    """Add ``price`` (finite double or NULL) and optionally ``reject`` (null, not_numeric, wrong_type).

    The number is projected once into its own column so the conversion is not
    repeated in every branch that tests it, nor in filters pushed below.
    """
    tmp = f"_number_{price}"
    d = df.withColumn(tmp, as_number(F.col(value), F.col(kind)))
    x = F.col(tmp)
    d = d.withColumn(price, F.when(_finite(x), x))
    if reject:
        k = F.col(kind)
        d = d.withColumn(reject, F.when(k == "null", F.lit("null"))
                         .when(k.isin("number", "string"), F.when(~_finite(x), F.lit("not_numeric")))
                         .otherwise(F.lit("wrong_type")))
    return d.drop(tmp)
