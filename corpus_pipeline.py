"""From raw documents to packed training sequences, stage by stage.

Every stage is written as Parquet in the cluster's shared folder and read again by the next, so a lost executor costs at
most the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.folds import held_out
from staylens.llm.jobs import mixed_by_source
from staylens.llm.language import fit_languages, keep_recognised
from staylens.llm.mixing import text_size
from staylens.llm.packing import pack_documents
from staylens.llm.quality import fit_quality, keep_good
from staylens.llm.shingle_join import near_copies
from staylens.llm.storage import stored, tokenizer_path
from staylens.session import read_table


def recognised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_recognised(docs, fit_languages(docs.where(~held_out())))


def good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality, as the labels mark it."""
    return keep_good(docs, fit_quality(docs.where(~held_out()), read_table(spark, sf_dir, "labels")))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, null ids last.

    Ids may repeat or be null, so rows are told apart by a number of their own.  Rows with equal ids are ordered by a hash
    of all columns; the number decides only between rows that are the same.  Columns of any name pass unchanged.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")
    groups = near_copies(rows.select(F.col("row").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", F.xxhash64("document"), "row")
    ranked = rows.select("row", order.alias("order")).join(groups, "row")
    kept = ranked.groupBy("component_id").agg(F.min("order")["row"].alias("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    Documents without words are left out; columns of any name pass unchanged.
    """
    chosen, _ = mixed_by_source(docs.select("doc_id", "source", text_size().alias("size"), F.struct("*").alias("document")))
    return chosen.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", recognised),
    ("quality", good),
    ("near copies", distinct),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
