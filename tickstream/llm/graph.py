"""Connected components of links between numbered items, given or found within shared buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.session import scratch_root

HUB_ROUNDS = 3
"""How often items are compared with a random one of their bucket before all remaining pairs are."""
PARTS = 1000
"""A key that more than one in this many rows share is split, so fewer keys than this are."""
FEW = 200_000
"""So many rows of a few numbers each are at most 10 MB and can be broadcast."""


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    This cuts the lineage as a checkpoint does, and joins also learn the size: with a small table on one
    side, the other is not shuffled.
    """
    path = scratch_root(rows.sparkSession, "links")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spread_join(rows: DataFrame, other: DataFrame, key: str, total: int | None = None) -> DataFrame:
    """``rows`` joined with ``other`` on ``key``, of which very many ``rows`` may share one value.

    Such rows are dealt to several tasks, each with its own copy of the matching rows of ``other``.
    Frequent keys are few whatever the number of rows, as each holds a part of them, so the list of them
    is broadcast. ``total`` is the number of ``rows``, where it is known.
    """
    share = max(1, (rows.count() if total is None else total) / PARTS)
    frequent = F.broadcast(rows.groupBy(key).agg(F.ceil(F.count("*") / share).cast("int").alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(frequent, key, "left").withColumn("part", F.pmod(F.xxhash64(*rows.columns), parts).cast("int")).drop("parts")
    copied = other.join(frequent, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return dealt.join(copied, [key, "part"]).drop("part")


def number_join(rows: DataFrame, other: DataFrame, key: str, total: int | None = None) -> DataFrame:
    """:func:`spread_join` for ``rows`` that hold a few numbers each.

    Where they are few, they are broadcast, so that neither they nor ``other`` are shuffled.
    """
    total = rows.count() if total is None else total
    return F.broadcast(rows).join(other, key) if total <= FEW else spread_join(rows, other, key, total)


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of every item that ``links`` (``a, b`` longs) joins to a smaller one.

    ``component`` is the smallest id that links lead to. Items missing from the result are the smallest
    of their component. Links are replaced by links to ever smaller neighbours until each component is
    a star around its smallest id, which takes a number of passes that grows with the logarithm of the
    longest path. Both steps aggregate a neighbourhood to its minimum and split the links of an item with
    very many of them, so that they do not gather in one task. Links with a null end are ignored.
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        ends = both.groupBy("u").agg(F.count_if(F.col("v") < F.col("u")).alias("smaller"), F.count_if(F.col("v") > F.col("u")).alias("larger"))
        total, tangled = ends.agg(F.sum("smaller"), F.count_if(F.expr("smaller > 1 or smaller = 1 and larger > 0"))).first()
        if not tangled:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = number_join(both, least, "u", 2 * total).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = number_join(large, least, "u", total).select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        stars = stored(small.select("e.*").where("u != v").distinct())


def sharing(members: DataFrame) -> DataFrame:
    """Those of the items (``bucket, id``) that share their bucket with another, as a stored table."""
    members = stored(members.distinct())
    shared = members.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    return stored(number_join(members, shared.drop("most"), "bucket"))


def meetings(groups: DataFrame, size: int) -> DataFrame:
    """``main, i, j, block, id, c``: who is compared with whom in the groups ``main, id, c, weight``.

    Items outside the component ``main`` and items in it are dealt to blocks of about ``size`` in weight.
    Block ``i`` is always one of items outside, and ``j`` is each block from it on; two blocks within
    ``main`` never meet. So where few items are outside, the others are copied a few times only.
    """
    outside = F.col("c") != F.col("main")
    blocks = lambda which: F.ceil(F.coalesce(F.sum(F.when(which, F.col("weight"))), F.lit(0)) / size).cast("int")
    counted = groups.groupBy("main").agg(blocks(outside).alias("p"), blocks(~outside).alias("q")).where("p > 0")
    placed = number_join(groups, counted, "main").withColumn(
        "block", F.when(outside, F.pmod(F.xxhash64("id"), "p")).otherwise(F.col("p") + F.pmod(F.xxhash64("id"), "q")).cast("int")
    )
    met = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.when(outside, F.col("p") + F.col("q")).otherwise(F.col("p")) - 1)))
    return met.select("main", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "block", "id", "c")


def components_in_buckets(members: DataFrame, confirm: Callable[[DataFrame], DataFrame], confirm_groups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components, as :func:`components` returns them, of items that share buckets (see :func:`sharing`).

    ``confirm`` returns those of the pairs ``a, b`` that are linked, as a stored table. The result is
    what confirming every pair within every bucket would give, but each item is first compared with one
    other of its bucket, then with a random one of the bucket's largest component so far. Only items
    that this leaves in different components are compared with all others, so a large group of copies
    costs a few comparisons each.

    Where many items lie just below the threshold, those last pairs are too many to be rows, so they stay
    implicit: ``confirm_groups`` gets ``main, id, c`` and returns enough links ``a, b``, as a stored table, to
    join all components ``c`` that are linked within a group ``main``, of pairs that are not both in ``main``.
    """
    links = confirm(members.where("id != least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct())
    found = components(links)
    for last in [False] * (HUB_ROUNDS - 1) + [True]:
        placed = stored(members.join(found, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("c")))
        parts = placed.groupBy("bucket", "c").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("id", "bucket", F.lit(last)), "id")).alias("drawn"))
        main = parts.groupBy("bucket").agg(F.max(F.struct("n", "c", F.col("drawn.id").alias("hub"))).alias("main"), F.count("*").alias("parts"))
        placed = stored(number_join(placed, main.where("parts > 1").select("bucket", F.col("main.c").alias("main"), F.col("main.hub").alias("hub")), "bucket"))
        apart = placed.where("c != main")
        if apart.isEmpty():
            return found
        more = confirm(apart.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
        if more.isEmpty():
            break
        links = links.unionByName(more)
        found = components(links)

    placed = stored(placed.select("bucket", "id", "hub").join(found, "id", "left").withColumn("c", F.coalesce("component", "id")).drop("component"))
    main = placed.where("id = hub").select("bucket", F.col("c").alias("main"))
    placed = stored(number_join(placed.drop("hub"), main, "bucket"))
    split = placed.where("c != main").select("bucket").distinct()
    more = confirm_groups(placed.join(split, "bucket", "left_semi").select("main", "id", "c").distinct())
    return found if more.isEmpty() else components(links.unionByName(more))
