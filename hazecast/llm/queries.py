"""Queries over the text tables: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import main_text, quality, token_files
from hazecast.llm.collocations import collocations
from hazecast.llm.exact_duplicates import exact_duplicates
from hazecast.llm.near_vectors import near_vectors
from hazecast.session import run_folder, table_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.93."""
    return near_vectors(_table(spark, sf_dir, "embeddings"), least=0.93)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's labels are kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url", "html")
    texts = main_text.main_texts(pages, main_text.learn_costs(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept, by fixed limits and trees learned from labels."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _table(spark, sf_dir, "labels").select("doc_id", "quality").where(~held_out())
    return quality.judged(docs, quality.learn(docs, labels))


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with exactly equal texts, of which the one with the largest id stays."""
    groups = exact_duplicates(_table(spark, sf_dir, "documents"), largest=True)
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 tightest frequent phrases of each language."""
    return collocations(_table(spark, sf_dir, "documents"))
