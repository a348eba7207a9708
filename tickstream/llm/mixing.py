"""Mix documents to target weights by iterative proportional fitting.

Tokens are summed by source, language and topic; the table of sums is raked until each margin has its
target weight, and documents are then drawn with the probability that their cell's ratio gives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARGINS = ("source", "lang", "topic")
TARGETS = {"source": 0.5, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, "topic": {"prose": 0.9}}
FRACTION = 0.6
TOLERANCE = 0.005
MOST_SWEEPS = 50


def tokens(text: Column) -> Column:
    """An estimate from the size in bytes, good enough for weights."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)


def topic(text: Column) -> Column:
    """The kind of text by its surface: table, legal, contact or prose."""
    return (
        F.when(text.contains(" | "), "table")
        .when(text.contains("icense") | text.contains("ights reserved"), "legal")
        .when(text.contains("@"), "contact")
        .otherwise("prose")
    )


def _target(margin: DataFrame, wanted: dict[str, float] | float) -> DataFrame:
    """``value, target`` from ``value, tokens``: shares named in ``wanted``, or present shares to that power."""
    share = F.col("tokens") / (margin.agg(F.sum("tokens")).first()[0] or 1)
    if isinstance(wanted, dict):
        named = reduce(lambda rest, item: F.when(F.col("value") == item[0], F.lit(float(item[1]))).otherwise(rest), wanted.items(), share)
    else:
        named = F.pow(share, F.lit(float(wanted)))
    raw = margin.select("value", named.alias("target"))
    return raw.withColumn("target", F.col("target") / (raw.agg(F.sum("target")).first()[0] or 1))


def rake(cells: DataFrame, targets: dict[str, dict[str, float] | float], tolerance: float = TOLERANCE, most_sweeps: int = MOST_SWEEPS) -> DataFrame:
    """``cells`` (the margins' columns and ``tokens``) with ``weight``, whose sum over all cells is 1.

    A sweep scales the weights to the target of each margin in turn, until none moves by more than
    ``tolerance``. Targets that contradict each other never settle; the last sweep then counts.
    """
    goals = {m: _target(cells.groupBy(F.col(m).alias("value")).agg(F.sum("tokens").alias("tokens")), wanted).checkpoint() for m, wanted in targets.items()}
    state = cells.withColumns({"weight": F.col("tokens").cast("double"), "moved": F.lit(0.0)})
    for sweep in range(most_sweeps):
        state = state.withColumn("moved", F.lit(0.0))
        for m, goal in goals.items():
            scale = state.groupBy(F.col(m).alias("value")).agg(F.sum("weight").alias("sum")).join(goal, "value").select("value", (F.col("target") / F.col("sum")).alias("scale"))
            state = state.join(scale, state[m] == scale["value"]).drop("value").withColumns(
                {"weight": F.col("weight") * F.col("scale"), "moved": F.greatest("moved", F.abs(F.log("scale")))}
            ).drop("scale")
        state = state.checkpoint()
        if sweep and (state.agg(F.max("moved")).first()[0] or 0) <= tolerance:
            break
    return state.drop("moved")


def _rates(cells: DataFrame, fraction: float) -> DataFrame:
    """Add ``probability``: proportional to weight by token, at most 1, for ``fraction`` of all tokens."""
    ratio = F.col("weight") / F.col("tokens")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    factor, full = fraction * total, -1
    while True:
        taken, rest, n = cells.agg(
            F.sum(F.when(ratio * factor >= 1, F.col("tokens")).otherwise(0)), F.sum(F.when(ratio * factor < 1, F.col("weight"))), F.count(F.when(ratio * factor >= 1, 1))
        ).first()
        if n == full or not rest:
            return cells.withColumn("probability", F.least(F.lit(1.0), ratio * factor))
        factor, full = (fraction * total - taken) / rest, n


def mix(docs: DataFrame, targets: dict[str, dict[str, float] | float] = TARGETS, fraction: float = FRACTION, seed: int = 7, kind: Column | None = None) -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``tokens, topic, weight, probability, chosen``.

    ``targets`` gives each margin (``source``, ``lang``, ``topic``) either shares by value, where values
    not named keep their present share before all are scaled to 1, or a power of the present shares:
    1 leaves them, 0 makes them equal. ``fraction`` is the part of all tokens to draw. Documents whose
    cell is wanted more than it has are all drawn, once. ``weight`` is wanted over present tokens.

    Nulls in a margin form a value of their own. A text without tokens has no weight to give and is
    not drawn. The draw depends on id, text and ``seed`` only, so it survives a repeated task, and
    repeated rows are drawn together. ``kind`` replaces the topic that is read off the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("\0null"))
    keyed = docs.select(
        F.struct("*").alias("row"), name("source").alias("source"), name("lang").alias("lang"), (topic(text) if kind is None else kind).alias("topic"),
        tokens(text).alias("tokens"), ((F.xxhash64(F.lit(seed), "doc_id", text) % (1 << 52) + (1 << 52)) / (1 << 53)).alias("draw"),
    )
    cells = keyed.where("tokens > 0").groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).checkpoint()
    rates = _rates(rake(cells, targets), fraction).select(*MARGINS, (F.col("weight") / F.col("tokens")).alias("ratio"), "probability")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    chance = F.when(F.col("tokens") > 0, F.col("probability")).otherwise(0.0)
    return keyed.join(rates, list(MARGINS), "left").select(
        "row", "tokens", "topic", (F.col("ratio") * total).alias("weight"), F.coalesce(chance, F.lit(0.0)).alias("probability"),
        (F.col("draw") < F.coalesce(chance, F.lit(0.0))).alias("chosen"),
    )


def sample(docs: DataFrame, **settings) -> DataFrame:
    """The drawn rows of ``docs``, with its columns."""
    return mix(docs, **settings).where("chosen").select("row.*")
