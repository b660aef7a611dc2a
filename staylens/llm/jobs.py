"""Jobs that apply the operators to the tables below a folder and return their digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.folds import held_out
from staylens.llm.language import fit_languages, identify_languages
from staylens.llm.licences import find_licences, fit_licences
from staylens.llm.main_text import extract_main_text, fit_weights
from staylens.llm.mixing import mix_sources, text_size, weighted_targets
from staylens.llm.packing import SPLIT, pack_documents
from staylens.llm.quality import fit_quality, score_quality
from staylens.llm.shingle_join import near_copies
from staylens.llm.storage import tokenizer_path
from staylens.llm.token_alignment import align_tokenizers
from staylens.llm.token_files import read_token_files, write_token_files
from staylens.llm.url_filter import judge_urls
from staylens.llm.vector_dedup import near_vectors
from staylens.llm.vector_search import top_inner_products
from staylens.llm.vectors import finite_vectors
from staylens.llm.whitening import whiten
from staylens.session import fresh_location, read_table

VECTOR_SCALE = 1024
WHITE_SCALE, WHITE_SHIFT = 64, 1_000_000
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5


def languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters."""
    docs = read_table(spark, root, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, root, "documents")
    found = score_quality(docs, fit_quality(docs.where(~held_out()), read_table(spark, root, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_copies(read_table(spark, root, "documents"))


def mixed_by_source(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs(doc_id, source, size)`` with ``copies``, and each source's size and target."""
    totals = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = weighted_targets(totals, SOURCE_WEIGHTS, MIX_SHARE)
    rows = [(s, n, targets[s]) for s, n in totals.items()]
    sources = docs.sparkSession.createDataFrame(rows, "source string, source_size long, target double")
    return mix_sources(docs.withColumn("sources", F.array("source")), targets), sources


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes that holds half as much again as all documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", text_size().alias("size"))
    mixed, sources = mixed_by_source(docs)
    rows = mixed.withColumnRenamed("source", "own")
    rows = rows.join(F.broadcast(sources), F.col("own").eqNullSafe(F.col("source")))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_path())


def top_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others, over whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_SCALE))
    vectors = finite_vectors(read_table(spark, root, "embeddings")).select("vec_id", whole.alias("v"))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def near_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, root, "embeddings"))


def judged_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by the longest host and path rule that fits its url."""
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in URL_RULES.items()])
    return judge_urls(read_table(spark, root, "pages"), spark.range(1).select(F.inline(rules)))


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, root, "pages")
    return extract_main_text(pages, fit_weights(pages))


def licences_job(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_licences(read_table(spark, root, "documents"), fit_licences())


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to seekable files, and digest what is read back from them."""
    folder = fresh_location(spark, "token_files")
    write_token_files(read_table(spark, root, "documents"), tokenizer_path(name="word_bpe_49k.json"), folder)
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer meet in every document."""
    ranks, pieces = tokenizer_path(name="byte_bpe_50k.tiktoken"), tokenizer_path(name="piece_bpe_32k.model")
    return align_tokenizers(read_table(spark, root, "documents"), ranks, SPLIT, pieces)


def whitened_job(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen strongest whitened components of all embeddings, over whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * WHITE_SCALE) + WHITE_SHIFT)
    return whiten(finite_vectors(read_table(spark, root, "embeddings")).select("vec_id", whole.alias("v")))
