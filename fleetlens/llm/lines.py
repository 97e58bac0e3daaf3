"""Removing repeated passages: runs of lines that already stand earlier in the corpus.

The corpus is read as one sequence of line ids. Prefix doubling ranks its
suffixes by their first 1, 2, 4, ... lines: each round joins the rank of a
position with the rank as many lines further on. Suffixes that share a rank
form an interval of the suffix array with that longest common prefix; the
interval's rank is its first position in the corpus, so "does this stand
earlier?" needs no further lookup. Positions that are alone in their interval
can start no repeated run and drop out, so each round works on less.

A run of any length is identified by two overlapping ranks. Maximal repeated
runs are the union of the shortest runs of ``min_words`` words in them, taken
from every first and every last line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored
from fleetlens.operators.sequence import with_position
from fleetlens.session import scratch_dir

MIN_WORDS = 50
_DOC = ["doc_id", "text_hash"]


def _line_rows(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line with words: its place among them and the shortest runs that start and end there."""
    # Equal rows of a table are one document here, and share their result.
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    lines = texts.select(*_DOC, F.posexplode("lines").alias("line", "content"))
    lines = lines.select(*_DOC, "line", F.btrim("content", F.lit(" \t\r\f\u000b")).alias("content"), F.regexp_count("content", F.lit(r"\S+")).alias("words"))
    lines = lines.filter("words > 0").select(
        *_DOC, "line", "words", F.xxhash64("content").alias("id_a"), F.xxhash64(F.lit(1), F.reverse("content")).alias("id_b")
    )
    lines = lines.dropDuplicates([*_DOC, "line"])
    document = Window.partitionBy(*_DOC)
    lines = lines.withColumn("place", F.row_number().over(document.orderBy("line"))).withColumn(
        "upto", F.sum("words").over(document.orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    )
    total = F.max("upto").over(document)
    # Every line has a word, so line counts within a span of words are the lengths of the shortest runs.
    ahead = F.count("line").over(document.orderBy("before").rangeBetween(0, min_words - 1))
    behind = F.count("line").over(document.orderBy("upto").rangeBetween(1 - min_words, 0))
    return lines.withColumn("before", F.col("upto") - F.col("words")).select(
        *_DOC, "line", "place", "id_a", "id_b",
        F.when(total - F.col("before") >= min_words, ahead).alias("ahead"),
        F.when(F.col("upto") >= min_words, behind).alias("behind"),
    )


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``(position, rank)`` of the rows whose keys occur more than once; the rank is their first position."""
    shared = rows.groupBy(*keys).agg(F.min("position").alias("rank"), F.max("position").alias("last")).filter("rank < last")
    return rows.join(shared.drop("last"), keys).select("position", "rank")


def _later_copies(runs: DataFrame, ranks: DataFrame, reach: int) -> DataFrame:
    """Runs ``(start, length)`` that stand earlier too, as the positions ``from`` to ``until`` to delete."""
    head = ranks.select(F.col("position").alias("start"), F.col("rank").alias("head"))
    tail = ranks.select(F.col("position").alias("tail_at"), F.col("rank").alias("tail"))
    keyed = (
        runs.withColumn("tail_at", F.col("start") + F.col("length") - reach)
        .join(head, "start").join(tail, "tail_at").select("start", "length", "head", "tail")
    )
    keys = ["length", "head", "tail"]
    first = keyed.groupBy(*keys).agg(F.min("start").alias("first"), F.max("start").alias("last")).filter("first < last")
    until = F.col("start") + F.col("length") - 1
    # A copy that overlaps its original leaves the original whole.
    return (
        keyed.join(first.drop("last"), keys).filter(F.col("start") > F.col("first"))
        .select(F.greatest("start", F.col("first") + F.col("length")).alias("from"), until.alias("until"))
        .filter(F.col("from") <= F.col("until")).groupBy("from").agg(F.max("until").alias("until"))
    )


def _same_document() -> Column:
    """Whether the rows of ``r`` and ``n`` belong to one document."""
    doc_id, text_hash = (F.col(f"r.{c}").eqNullSafe(F.col(f"n.{c}")) for c in _DOC)
    return doc_id & text_hash


def _deleted_lines(docs: DataFrame, min_words: int, folder: str) -> DataFrame:
    """The numbers of the lines to delete, ``gone``, for every document that has any; intermediate tables go to ``folder``."""
    rows = stored(_line_rows(docs, min_words), "lines", folder)
    stride = (rows.agg(F.max("place")).first()[0] or 0) + min_words + 1
    numbers = with_position(rows.filter("place = 1").select(*_DOC), _DOC, "number")
    rows = stored(
        rows.alias("r").join(numbers.alias("n"), _same_document())
        .select("r.*", (F.col("number") * F.lit(stride).cast("long") + F.col("place")).alias("position")),
        "line-positions", folder,
    )
    ranks = stored(_ranked(rows, ["id_a", "id_b"]), "ranks", folder)
    runs = rows.join(ranks, "position").select("position", "ahead", "behind")
    runs = stored(
        runs.select(F.col("position").alias("start"), F.col("ahead").alias("length"))
        .union(runs.select(F.col("position") - F.col("behind") + 1, "behind"))
        .filter("length is not null").distinct(),
        "runs", folder,
    )
    reach, deleted = 1, None
    while True:
        found = _later_copies(runs.filter((F.col("length") >= reach) & (F.col("length") < 2 * reach)), ranks, reach)
        deleted = found if deleted is None else deleted.union(found)
        if 2 * reach > min_words:
            break
        further = ranks.select((F.col("position") - reach).alias("position"), F.col("rank").alias("tail"))
        ranks = stored(_ranked(ranks.withColumnRenamed("rank", "head").join(further, "position"), ["head", "tail"]), "ranks", folder)
        reach *= 2

    spans = stored(deleted.groupBy(F.col("from").alias("position")).agg(F.max("until").alias("until")), "later-copies", folder)
    number = F.floor(F.col("position") / stride)
    reached = F.max("until").over(Window.partitionBy("number").orderBy("position").rowsBetween(Window.unboundedPreceding, 0))
    touched = spans.select(number.alias("number")).distinct()
    return (
        rows.withColumn("number", number).join(touched, "number").join(spans, "position", "left")
        .select(*_DOC, "line", "position", reached.alias("reached"))
        .filter(F.col("position") <= F.col("reached")).groupBy(*_DOC).agg(F.collect_list("line").alias("gone"))
    )


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every run of lines of at least ``min_words`` words that stands earlier in the corpus.

    The corpus is ordered by ``doc_id`` (null first), then line. Lines are
    compared without white space at their ends; blank lines neither count nor
    break a run, and stay. Returns the rows of ``docs`` with all their columns,
    ``text`` without the later copies, and ``removed_lines``, their number
    (replacing a column of that name). A document all of whose lines stand
    earlier ends with an empty or blank text. Null texts stay null. Rows equal
    in ``doc_id`` and ``text`` are one document and get the same result. An
    empty table gives an empty result.
    """
    with scratch_dir(docs.sparkSession, "repeated-runs") as folder:
        gone = stored(_deleted_lines(docs, min_words, folder), "deleted-lines")

    others = [c for c in docs.columns if c not in ("text", "removed_lines")]
    packed = docs.select(
        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"),
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"),
    )
    # The deleted lines grow with the corpus, so the join is planned for that at every size.
    joined = packed.alias("r").join(gone.hint("merge").alias("n"), _same_document(), "left").select("row", "lines", "gone")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    )
    removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))
    columns = [text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, removed.alias("removed_lines"))
