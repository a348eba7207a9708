"""Ready-to-run jobs over the corpus tables in one folder, with their usual settings.

Each takes ``(spark, tables_dir)`` and reads the whole table it names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import bpe, infill, lines, minhash, mixing, pages, quality, recipes, toxicity, urls, vectors
from tickstream.sources.tables import table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of what they decode to."""
    return bpe.round_trip(_read(spark, tables_dir, "documents"))


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return lines.drop_boilerplate(_read(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more."""
    return vectors.near_vectors(_read(spark, tables_dir, "embeddings"), 0.98)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return recipes.exact_duplicates(_read(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree by 80 percent or more."""
    return minhash.near_duplicates(_read(spark, tables_dir, "documents"), words=2, percent=80)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the rules allow or block each page's URL."""
    return urls.judge(_read(spark, tables_dir, "pages"), urls.rule_table(spark, urls.RULES))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    return pages.extract(_read(spark, tables_dir, "pages"), pages.example_model())


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's weight and draw for the target mix of sources, languages and topics."""
    mixed = mixing.mix(_read(spark, tables_dir, "documents"))
    return mixed.select("row.doc_id", "row.source", "row.lang", "topic", "tokens", "weight", "probability", "chosen")


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of each document and whether it is good enough to keep."""
    docs = _read(spark, tables_dir, "documents")
    return quality.grade(docs, quality.train(docs, quality.ratings(_read(spark, tables_dir, "labels"))))


def _held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the ids is held out from learning."""
    docs = _read(spark, tables_dir, "documents")
    lexicon = toxicity.learn(docs, _read(spark, tables_dir, "labels").where(~_held_out("doc_id")))
    return toxicity.score(docs, lexicon).select("doc_id", _held_out("doc_id").alias("held_out"), "score", "predicted")


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document rearranged for filling in its middle, and of the text restored from that."""
    found = infill.infill(_read(spark, tables_dir, "documents"))
    restored = infill.restored(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )
