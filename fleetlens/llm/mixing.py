"""Mixing the sources of a corpus to target weights.

Works like a weighted fair queue. Every source's documents stand in a shuffled
order, as often as its target allows; a document's virtual time is the words
its source has sent by its middle, divided by the source's target. Taking
documents in the order of virtual time serves all sources in proportion at any
point, and the mix ends where the total budget is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored
from fleetlens.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
BUDGET, MOST_REPEATS = 1.5, 2
# Shuffled documents and virtual times are summed in this many bins, so no task sees a whole source.
BINS = 1 << 12


def cycled_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``(source, weight)``: the weights dealt in turn to the sources by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    return docs.select("source").distinct().select("source", dealt.alias("weight"))


def _targets(sizes: DataFrame, weights: DataFrame, budget: float, most: int) -> DataFrame:
    """Share the budget by weight; what exceeds ``most`` times a source's size goes to the others."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    rows = totals.join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.source", "source_size", (F.col("source_size") * most).alias("most"), F.coalesce("weight", F.lit(0.0)).alias("weight")
    )
    # Sources reach their limit in this order; the level at which the rest share is the highest of these.
    order = Window.orderBy((F.col("most") / F.nullif("weight", F.lit(0.0))).asc_nulls_last(), "source")
    every = Window.partitionBy(F.lit(0))
    rows = rows.select(
        "*",
        F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("full"),
        F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("open"),
        (F.sum("source_size").over(every) * budget).alias("budget"),
    )
    level = F.max(F.when(F.col("open") > 0, (F.col("budget") - F.col("full")) / F.col("open"))).over(every)
    return rows.withColumn("level", level).select(
        "source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.lit(0.0)).cast("double").alias("target")
    )


def mix_sources(docs: DataFrame, weights: DataFrame, budget: float = BUDGET, most: int = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has ``source`` and ``weight``; a source without a weight gets
    nothing. The mix is ``budget`` times the words of ``docs``, and takes no
    document more than ``most`` times. Reads ``doc_id``, ``text`` and
    ``source``. Returns one row per row of ``docs``: ``doc_id``, ``size`` (its
    words), ``source_size``, ``target`` (both of its source) and ``taken``
    (words the mix takes of it, a multiple of ``size``). Null is a source like
    any other. Null and empty texts have size 0 and take no room. The order
    depends on ``doc_id`` alone, so reruns agree; rows that repeat a ``doc_id``
    follow each other. An empty table gives an empty result.
    """
    with scratch_dir(docs.sparkSession, "source-mix") as folder:
        return stored(_taken(docs, weights, budget, most, folder), "source-mix")


def _taken(docs: DataFrame, weights: DataFrame, budget: float, most: int, folder: str) -> DataFrame:
    """The result of :func:`mix_sources`; intermediate tables go to ``folder``."""
    sizes = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("shuffled", F.xxhash64("doc_id"))
        .withColumn("bin", F.pmod("shuffled", F.lit(BINS)).cast("int")),
        "document-sizes", folder,
    )
    targets = stored(_targets(sizes, weights, budget, most), "source-targets", folder)

    binned = sizes.groupBy("source", "bin").agg(F.sum("size").alias("in_bin"))
    before = F.sum("in_bin").over(Window.partitionBy("source").orderBy("bin")) - F.col("in_bin")
    starts = binned.select("source", "bin", before.alias("before")).alias("b").join(
        targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))
    ).select("b.source", "bin", "before", "source_size", "target")
    inside = F.sum("size").over(Window.partitionBy("source", "bin").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    queued = stored(
        sizes.withColumn("inside", inside).alias("d")
        .join(starts.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.bin") == F.col("b.bin")))
        .select("doc_id", "size", "source_size", "target", (F.col("before") + F.col("inside") - F.col("size") / 2).alias("middle")),
        "queued-documents", folder,
    )

    copies = queued.filter("size > 0 and target > 0").select("size", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(most - 1)), lambda i: (F.col("middle") + i * F.col("source_size")) / F.col("target")
    )).alias("time"))
    room = queued.agg(F.sum("size")).first()[0] or 0
    end = _time_of(copies, room * budget)
    times = F.floor((F.col("target") * end - F.col("middle")) / F.nullif("source_size", F.lit(0))) + 1
    taken = F.col("size") * F.greatest(F.lit(0), F.least(F.lit(most), F.coalesce(times, F.lit(0))))
    return queued.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def _time_of(copies: DataFrame, room: float) -> float:
    """The virtual time at which documents taken in order have used ``room`` words.

    Times are summed by bin first; only the bin where the room ends is sorted.
    """
    timed = copies.withColumn("slot", F.least(F.floor(F.col("time") * BINS), F.lit(2 * BINS)))
    slots = timed.groupBy("slot").agg(F.sum("size").alias("words"))
    used = F.sum("words").over(Window.orderBy("slot"))
    last = slots.select("slot", "words", used.alias("used")).filter(F.col("used") > room).orderBy("slot").first()
    if last is None:
        return float("inf") if copies.isEmpty() else copies.agg(F.max("time")).first()[0]
    upto = F.sum("size").over(Window.orderBy("time", "size").rowsBetween(Window.unboundedPreceding, 0))
    fits = timed.filter(F.col("slot") == last["slot"]).select("time", upto.alias("upto")).filter(F.col("upto") <= room - (last["used"] - last["words"]))
    end = fits.agg(F.max("time")).first()[0]
    return last["slot"] / BINS if end is None else end
