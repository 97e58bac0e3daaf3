"""From raw documents to token ids for training: the stages of a text corpus, in order.

Each stage is a function of ``(spark, docs, tables_dir)``. All but the last
return documents with the columns they received; :func:`run` writes each
stage's result to the shared folder and hands the written table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import language, lines, minhash, mixing, pieces
from fleetlens.llm.queries import piece_model
from fleetlens.llm.storage import stored
from fleetlens.session import configure

# Text in a language or script that is not among the learned ones scores near 0, short clean text seldom under 0.01.
LEAST_LANGUAGE_SCORE = 0.005


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that no known language fits.

    The languages are learned from the documents' own ``lang``. Every row is
    judged by itself, whether its ``doc_id`` is null or shared.
    """
    configure(spark)
    model = language.train_language_model(docs)
    found = language.rows_with_language(docs, model)
    return found.filter(F.col("has_letters") & ((F.col("score") >= LEAST_LANGUAGE_SCORE) | F.lit(model is None))).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete passages that stand earlier in the corpus, and documents of which nothing is left."""
    configure(spark)
    left = lines.remove_repeated_runs(docs)
    changed = F.col("removed_lines") > 0
    left = left.filter(~changed | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return left.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest ``doc_id``.

    Documents whose ``doc_id`` is null or not theirs alone are told apart by
    their text and come after all others.
    """
    configure(spark)
    doubtful = stored(docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select(F.struct("doc_id").alias("shared")), "doubtful-ids")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    if doubtful.isEmpty():
        rows = row.select("row", F.col("row.doc_id").alias("key"))
    else:
        by_text = F.lit(2**62) + F.shiftrightunsigned(F.xxhash64("row.text"), 2)
        rows = row.join(doubtful, F.col("row.doc_id").eqNullSafe(F.col("shared.doc_id")), "left").select(
            "row", F.when(F.col("shared").isNull(), F.col("row.doc_id")).otherwise(by_text).alias("key")
        ).dropDuplicates(["key"])
    groups = minhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    return rows.join(groups.filter("not kept").select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights.

    Documents without a ``doc_id`` take part like all others, told apart by their text.
    """
    configure(spark)
    key = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    taken = mixing.mix_sources(docs.withColumn("doc_id", key), mixing.cycled_weights(docs, (3, 1, 2))).filter("taken > 0")
    taken = taken.groupBy(F.col("doc_id").alias("key")).agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("times"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    chosen = docs.select(key.alias("key"), row).join(stored(taken, "chosen-documents"), "key")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    configure(spark)
    return pieces.encode_texts(docs, piece_model())


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``tables_dir`` and return the last one's result."""
    docs = configure(spark).read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
