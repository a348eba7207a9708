"""Boilerplate lines: those that a large enough share of a site's pages has in common.

Menus, legal notices and calls to subscribe are rare on the web as a whole but common on their own
site, so each line is judged by the pages of its site. The text of an article that the site shows at
many addresses recurs as well, so copies of a page count as one page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.graph import stored

LEAST_PAGES = 5
LEAST_SHARE = 0.005
COPY_SHARE = 0.5


def _digest(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _marks(line: Column) -> Column:
    """Keys that a line shares with others of nearly the same words.

    They are the pairs of the three least hashes of its three-word shingles. Lines with fewer shingles
    are marked by their whole text.
    """
    shingles = lambda words: F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    least = _with(F.split(line, " +"), lambda words: F.slice(F.array_sort(F.array_distinct(shingles(words))), 1, 3))
    pairs = lambda h: F.when(F.size(h) < 3, F.array(F.xxhash64(line))).otherwise(F.array(F.xxhash64(h[0], h[1]), F.xxhash64(h[0], h[2]), F.xxhash64(h[1], h[2])))
    return _with(least, pairs)


def _described(text: Column) -> Column:
    """The distinct lines of a text that are not blank: digest, marks and size."""
    lines = F.filter(F.transform(F.split(text, "\n"), F.trim), lambda line: line != "")
    return F.array_distinct(F.transform(lines, lambda line: F.struct(_digest(line).alias("line"), _marks(line).alias("marks"), F.length(line).alias("size"))))


def _copied(pages: DataFrame, copy_share: float) -> DataFrame:
    """``site, page`` of the pages that have ``copy_share`` of their characters in lines like those of an earlier page.

    Pages are ordered by their digest, so the first of a group of copies is not among them.
    """
    size = F.aggregate("lines.size", F.lit(0).cast("long"), lambda a, b: a + b)
    each = pages.select("site", "page", size.alias("total"), F.explode("lines").alias("of"))
    marks = each.select("site", "page", "total", "of.line", "of.size", F.explode("of.marks").alias("mark"))
    first = stored(marks.groupBy("site", "mark").agg(F.min("page").alias("first"), F.max("page").alias("last")).where("first < last").drop("last"))
    shared = marks.join(first, ["site", "mark"]).where("first < page").select("site", "page", "total", "line", "size").distinct()
    return shared.groupBy("site", "page", "total").agg(F.sum("size").alias("shared")).where(F.col("shared") >= copy_share * F.col("total")).select("site", "page")


def drop_boilerplate(
    docs: DataFrame, site: Column | str = "source", least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE, copy_share: float = COPY_SHARE
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; every row and every other column stays.

    A line is boilerplate if at least ``least_share`` of its site's pages hold it, and at least
    ``least_pages`` of them. Lines are compared without spaces at their ends, and a page counts once
    however often it repeats a line. Blank lines are never boilerplate.

    Copies of a page count as one, in both numbers: equal texts, and pages with ``copy_share`` of their
    characters or more in lines that another page has too, be it with a few words changed. So the text of
    an article with many copies stays, for a search for duplicate documents to judge. Boilerplate is
    dropped from every page, copied and short ones included, and may be all of a text. Rows without a
    text or a site stay as they are.
    """
    site = F.col(site) if isinstance(site, str) else site
    page = F.unhex(F.md5("text"))
    texts = docs.select(site.cast("string").alias("site"), page.alias("page"), _described(F.col("text")).alias("lines"))
    pages = stored(texts.where("site is not null and page is not null").dropDuplicates(["site", "page"]))
    each = pages.select("site", "page", F.explode("lines.line").alias("line"))
    recurring = stored(each.groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages).select("site", "line"))
    held = stored(each.join(recurring, ["site", "line"], "left_semi"))

    copied = stored(_copied(pages.join(held.select("site", "page").distinct(), ["site", "page"], "left_semi"), copy_share))
    counts = held.join(copied, ["site", "page"], "left_anti").groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    copies = copied.groupBy("site").agg(F.count("*").alias("copies"))
    sizes = pages.groupBy("site").agg(F.count("*").alias("pages")).join(copies, "site", "left").select("site", (F.col("pages") - F.coalesce("copies", F.lit(0))).alias("pages"))
    boilerplate = stored(counts.join(sizes, "site").where(F.col("n") >= least_share * F.col("pages")).select("site", "line"))

    dropped = stored(held.join(boilerplate, ["site", "line"], "left_semi").groupBy("site", "page").agg(F.collect_set("line").alias("dropped")))
    packed = docs.select(F.struct("*").alias("row"), site.cast("string").alias("site"), page.alias("page")).join(dropped, ["site", "page"], "left")
    text = F.col("row.text")
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("dropped", _digest(line))), "\n")
    return packed.select(F.col("row").withField("text", F.when(F.col("dropped").isNull(), text).otherwise(rest)).alias("row")).select("row.*")
