"""From raw documents to token ids in five stages, each written before the next one reads it.

Poor texts go first, so that nothing later spends time on them. Boilerplate lines go before near
duplicates are sought, so that pages do not look alike for their menus. Mixing sees the corpus as it will
be, without copies, and only what it draws is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.llm import bpe, lines, minhash, mixing, quality
from tickstream.session import scratch_root
from tickstream.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality grade is likely above the lowest, by a model fitted on the rated ones."""
    ratings = quality.ratings(spark.read.parquet(table_path(tables_dir, "labels")))
    return quality.accepted(docs, quality.train(docs, ratings))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return lines.drop_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80 percent or more."""
    return minhash.one_of_each(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample with the target weights of sources, languages and topics."""
    return mixing.sample(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, checked by decoding them."""
    return bpe.encode(docs)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; their tables stay in the shared folder."""
    folder = scratch_root(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
