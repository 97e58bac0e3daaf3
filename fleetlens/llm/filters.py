"""How the filters of a text corpus interact: what each removes alone, after others, and on average.

Every document fails some set of the filters, so the number of documents that
fail exactly each set tells all there is to know. It is counted in one pass.
From it follows how many documents any coalition of filters removes, and hence
what each filter removes at each step of each order.

A filter's fair share is its Shapley value. It comes from the potential of Hart
and Mas-Colell (1989): the potential of a coalition is what it removes plus the
potentials of the coalitions with one filter less, divided by its size. A
filter's share is the potential of all filters minus the potential without it,
so 32 coalitions of five filters stand for their 120 orders.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 50, 65, 5


def text_failures() -> dict[str, Column]:
    """The filters that judge a text alone, by letter; each is true for a ``text`` that fails it.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of
    the characters are capitals A-Z. D: a character of markup or code.
    """
    words = F.array_remove(F.split("text", WHITE_SPACE), "")
    n = F.size(words)
    return {
        "A": n < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * n,
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def judged_documents(docs: DataFrame, labels: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per document: ``source``, whether it fails each filter, and its labels ``good`` and ``toxic``.

    Filter E fails a text that a document with a smaller ``doc_id`` has too. A
    null text counts as an empty one. A document without ``doc_id`` is neither
    smaller nor larger than others, so it never fails E and makes none fail.
    Of several labels of one document, any that says good or toxic counts.
    Texts are read once; what is found in them is kept under ``folder``.
    """
    text = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    judged = stored(
        text.select("doc_id", "source", F.sha2("text", 256).alias("digest"), *[c.alias(k) for k, c in text_failures().items()]),
        "judged-texts", folder,
    )
    # The first document of each text is joined by id as well, so a group of copies meets in no single task.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (
        judged.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
        .select(
            "source", "A", "B", "C", "D", (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("E"),
            *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
        )
    )


def _potentials(removed: Column, filters: int) -> Column:
    """Potential of every coalition, times the factorial of its size to keep whole numbers.

    Coalitions are numbered by their filters' bits, so those with one filter
    less have smaller numbers and are known first.
    """
    orders = F.array(*[F.lit(factorial(i)).cast("long") for i in range(filters + 1)])

    def potential(known: Column, coalition: Column) -> Column:
        own = F.get(orders, F.bit_count(coalition) - 1) * F.get(removed, coalition)
        for i in range(filters):
            own = own + F.when(coalition.bitwiseAND(1 << i) != 0, F.get(known, coalition.bitwiseXOR(F.lit(1 << i)))).otherwise(0)
        return F.concat(known, F.array(own))

    return F.aggregate(F.sequence(F.lit(1), F.lit(2**filters - 1)), F.array(F.lit(0).cast("long")), potential)


def audit_filters(judged: DataFrame, names: list[str], part: str = "source") -> DataFrame:
    """What every filter removes at every step of every order, for each part of the corpus.

    ``judged`` has one row per document: the column ``part`` (null counts as an
    empty string), a boolean column per filter of ``names`` that is true where
    the document fails it, and the booleans ``good`` and ``toxic``. Null counts
    as false. Other columns are ignored. Every name is one character.

    Returns one row per ``part``, ``filter_order`` and ``step`` (from 1; its
    filter is that character of the order): ``kept`` after the step and
    ``removed`` in it; ``redundant``, documents failing this filter that were
    removed before; ``unique_fails``, those failing no other filter;
    ``good_lost`` and ``toxic_lost`` among the removed; and ``shapley``, what
    the filter removes summed over all orders. An empty table gives an empty
    result. Orders grow with the factorial of the filters, so keep them few.
    """
    n, everything = len(names), 2 ** len(names) - 1
    failed = sum((F.when(F.col(f"`{name}`"), 1 << i).otherwise(0) for i, name in enumerate(names)), F.lit(0))
    counts = judged.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("all"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def by_coalition(column: str) -> Column:
        hit = [F.when(F.col("failed").bitwiseAND(F.lit(c)) != 0, F.col(column)).otherwise(0) for c in range(everything + 1)]
        return F.array(*[F.sum(c) for c in hit]).alias(column)

    removed = counts.groupBy("part").agg(F.sum("all").alias("documents"), *[by_coalition(c) for c in ("all", "good", "toxic")])
    removed = removed.withColumn("potential", _potentials(F.col("all"), n))

    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[j] for j in order), "step": step, "filter": 1 << i, "before": before})
            before |= 1 << i
    # The steps depend on the number of filters alone, and every part takes all of them.
    plan = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, filter int, before int>>")
    every = removed.select("*", F.inline(plan))

    def gained(column: str) -> Column:
        return F.get(column, F.col("before").bitwiseOR(F.col("filter"))) - F.get(column, F.col("before"))

    without = F.lit(everything).bitwiseXOR(F.col("filter"))
    return every.select(
        "part", "filter_order", "step",
        (F.col("documents") - F.get("all", F.col("before").bitwiseOR(F.col("filter")))).alias("kept"),
        gained("all").alias("removed"),
        (F.get("all", F.col("filter")) - gained("all")).alias("redundant"),
        (F.get("all", F.lit(everything)) - F.get("all", without)).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(everything)) - n * F.get("potential", without)).alias("shapley"),
    )
