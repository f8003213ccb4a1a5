"""Prepares a corpus for training: four stages, each read from what the one before it wrote.

1. Language: documents in none of the labelled ones' languages are dropped, or
   without labels those that have no letter.
2. Near duplicates: of each group, the document with the smallest doc_id stays.
3. Benchmark: documents that hold a benchmark passage are dropped.
4. Pieces: what is left is encoded for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import find_passages
from tarmac.llm.language_id import fit_languages, fit_limits, predict_languages, within_limits
from tarmac.llm.ngram_join import group_documents
from tarmac.llm.pieces import encode_pieces
from tarmac.llm.queries import read_table, vocabulary
from tarmac.session import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language learned from the labelled ones.

    The nearest learned language also has to fit: a text that takes far more bits
    a byte than the labelled texts of that language is in none of them. Where no
    document is labelled, no language can be told, and all that have a letter stay.
    """
    trees = fit_languages(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The other columns go along in one, so that none is taken for a prediction of the same name.
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    judged = predict_languages(docs.select("text", others), trees)
    return judged.where(within_limits(fit_limits(docs))).select("text", "others.*").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is linked by 0.8 or more of its five-word shingles."""
    groups = group_documents(docs, n=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(found, "benchmark-documents"), "doc_id", "left_anti").select(*docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document with the numbers of its SentencePiece pieces in place of its text."""
    return encode_pieces(docs, vocabulary("piece_bpe_32k.model")).drop("text", "restored")


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`, each one's result written down for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
