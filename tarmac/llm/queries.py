"""Jobs over a folder of text tables, one function for each.

Every job reads whole tables as Parquet from `folder` and returns its result as
a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import find_passages
from tarmac.llm.embeddings import link_embeddings
from tarmac.llm.language_id import fit_languages, is_held_out, predict_languages
from tarmac.llm.language_model import score_texts
from tarmac.llm.ngram_join import group_documents
from tarmac.llm.pieces import encode_pieces
from tarmac.llm.source_audit import audit_sources
from tarmac.llm.token_counts import count_tokens
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.llm.url_rules import UrlRule, judge_urls
from tarmac.session import temporary_path

#: The site's crawl rules: hosts and paths to leave out, and exceptions from them.
URL_RULES = [
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
]


def vocabulary(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", is_held_out(F.col("doc_id"), 4))
    trees = fit_languages(docs.where(~F.col("held_out")))
    return predict_languages(docs.drop("lang"), trees).select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability, learned from six sevenths of them, next to that under word counts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"), 7)
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl rules let through, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document takes, and whether it exceeds a context of 1,024."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary("byte_bpe_50k.json")).drop("text")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as SentencePiece numbers, and whether decoding restores it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(docs, vocabulary("piece_bpe_32k.model")).drop("text")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of equal label: links and group of each."""
    return link_embeddings(read_table(spark, folder, "embeddings"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passages of the benchmark, up to a tenth of their characters edited."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return group_documents(read_table(spark, folder, "documents"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each apart."""
    return audit_sources(read_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files, and returns each one's place, length and checksum as read back from them."""
    path = temporary_path(spark, "documents-as-tokens")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    # This vocabulary splits words at white space and drops it.
    write_token_files(docs, path, vocabulary("word_bpe_49k.json"), end_id=2, by_word=True)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
