"""Runnable jobs over a folder of Parquet tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import clusters, filters, language, licences, lines, minhash, mixing, neighbours, phrases, pieces, quality, vectors
from fleetlens.llm.storage import stored
from fleetlens.session import configure, scratch_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A SentencePiece model file's bytes; the folder defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_language_model(docs.filter(~in_fold(4, 2)))
    found = language.identify_language(docs, model)
    return found.select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.find_licences(_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors within each label."""
    return vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    model = quality.train_quality_model(docs, _table(spark, tables_dir, "labels").filter(~in_fold(5, 0)))
    return quality.score_quality(docs, model).select("doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return pieces.encode_texts(_table(spark, tables_dir, "documents"), piece_model())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of each document."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.cycled_weights(docs, (3, 1, 2)))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_runs(docs)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes per source, in every order of application."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    with scratch_dir(spark, "filter-audit") as folder:
        judged = filters.judged_documents(docs, labels, folder)
        return stored(filters.audit_filters(judged, list("ABCDE")), "filter-interactions")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster among eight, by exact k-means."""
    return clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"))


def documents_without_repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in earlier ones too, and a digest of the rest."""
    found = phrases.remove_repeated_phrases(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
