"""How document filters interact: what each removes alone, together and in every order.

Filters applied one after another hide each other's work: a document removed
by the first never reaches the second.  The audit treats the filters as
players of a game whose worth, for a coalition, is the number of documents
that the coalition removes.  The game's potential, built up coalition by
coalition, gives each filter's Shapley value as the difference that leaving
it out makes; differences of worths give every step of every order.
"""

from __future__ import annotations

from functools import reduce
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[ \t-\r]+"


#: The failure condition of each filter, on a text and its word counts.  E, a
#: text that an earlier document holds, takes the whole table to tell.
FAILURES = {"A": "words < 200",
            "B": "100 * distinct_words < 50 * words",
            "C": "100 * regexp_count(text, '[A-Z]') > 2 * length(text)",
            "D": "text rlike '[#$%&*|]'",
            "E": "false"}


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part by the filters they fail: part, failed, n, good, toxic.

    ``failed`` has bit i set for a document that fails filter i of ABCDE.
    The part is the source, or an empty string.  A null text counts as empty.  Of the rows with one text,
    those with the smallest doc_id are no copies; a row without an id comes
    after all others.  Of several labels of one document any counts.

    Equal texts fail the same of the filters that look at the text alone, so
    they are added up before they meet: one row per part and pair of labels.
    """
    last = F.lit((1 << 63) - 1)
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("id"), F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    split = texts.withColumn("split", F.array_remove(F.split("text", _SPACE), ""))
    counted = split.withColumns({"words": F.size("split"), "distinct_words": F.size(F.array_distinct("split"))})
    mask = reduce(Column.__add__, (F.when(F.expr(failure), 1 << i).otherwise(0) for i, failure in enumerate(FAILURES.values())))
    rows = counted.select("id", "part", mask.alias("mask"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("same"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("is_good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("is_toxic"))
    is_good, is_toxic = (F.coalesce(mark, F.lit(False)).alias(mark) for mark in ("is_good", "is_toxic"))
    kind = ["same", "mask", "part", "is_good", "is_toxic"]
    by_id = rows.join(marks, "id", "left").select("same", "mask", "part", is_good, is_toxic, "id").groupBy(*kind, "id").agg(F.count("*").alias("n"))
    alike = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    originals = alike.groupBy("same").agg(F.min("first.id").alias("original"), F.collect_list(F.struct("mask", "part", "is_good", "is_toxic", "n", "first")).alias("kinds"))
    each = originals.select("original", F.inline("kinds"))
    first = F.when(F.col("first.id") == F.col("original"), F.col("first.n")).otherwise(0)
    copy = 1 << list(FAILURES).index("E")
    marked = each.select("part", "is_good", "is_toxic", F.inline(F.array(
        F.struct(F.col("mask").alias("failed"), first.cast("long").alias("n")),
        F.struct((F.col("mask") + copy).alias("failed"), (F.col("n") - first).alias("n")))))
    return marked.groupBy("part", "failed").agg(F.sum("n").alias("n"), *(
        F.sum(F.when(F.col(f"is_{mark}"), F.col("n")).otherwise(0)).alias(mark) for mark in ("good", "toxic")))


def with_potentials(games: DataFrame, players: int) -> DataFrame:
    """Add the Hart-Mas-Colell potential of each coalition, times the factorial of its size.

    ``games`` has each coalition's worth, by bit mask, in the array n_removed.
    A potential is the mean, over the members, of the worth and the potential
    without that member; the factor keeps all numbers whole.
    """
    games = games.withColumn("potential0", F.lit(0).cast("long"))
    for size in range(1, players + 1):
        grown = {}
        for coalition in (c for c in range(1 << players) if c.bit_count() == size):
            without = (F.col(f"potential{coalition ^ 1 << i}") for i in range(players) if coalition >> i & 1)
            grown[f"potential{coalition}"] = reduce(Column.__add__, without, factorial(size - 1) * F.col("n_removed")[coalition])
        games = games.withColumns(grown)
    return games


def filter_interactions(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Every step of every order of the filters, for each part.

    ``counts`` is what ``failure_counts`` returns.  Returns part,
    filter_order, step (from 1; its filter is that letter of the order) and
    of the part's documents: kept (after this step), removed (here),
    redundant (failing this filter, but removed earlier), unique_fails
    (failing no other filter), good_lost and toxic_lost (removed here, with
    that label) and shapley (removed by this filter over all orders).
    """
    players = len(filters)
    coalitions, everyone = range(1 << players), (1 << players) - 1
    removed = (F.expr(f"array({', '.join(f'sum(if(failed & {coalition} != 0, {name}, 0))' for coalition in coalitions)}) as {name}_removed")
               for name in ("n", "good", "toxic"))
    games = counts.groupBy("part").agg(F.sum("n").alias("documents"), *removed)
    games = with_potentials(games, players)
    shapley = F.array(*(F.col(f"potential{everyone}") - players * F.col(f"potential{everyone ^ 1 << i}") for i in range(players)))
    orders = games.select("part", "documents", "n_removed", "good_removed", "toxic_removed", shapley.alias("values"), F.lit("").alias("filter_order"))
    letters = F.array(*map(F.lit, filters))
    for _ in filters:
        unused = F.filter(letters, lambda letter: F.instr(F.col("filter_order"), letter) == 0)
        orders = orders.withColumn("next", F.explode(unused)).withColumn("filter_order", F.concat("filter_order", "next")).drop("next")

    def bits(letters: Column) -> Column:
        return reduce(Column.__add__, (F.when(F.contains(letters, F.lit(letter)), 1 << i).otherwise(0) for i, letter in enumerate(filters)))

    steps = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(players))))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    steps = (steps.withColumns({"before": bits(F.substring("filter_order", F.lit(1), F.col("step") - 1)), "own": bits(own), "place": F.instr(F.lit(filters), own) - 1})
                  .withColumn("after", F.col("before") + F.col("own")))

    def gained(name: str) -> Column:
        worths = F.col(f"{name}_removed")
        return worths[F.col("after")] - worths[F.col("before")]

    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - F.col("n_removed")[F.col("after")]).alias("kept"), gained("n").alias("removed"),
        (F.col("n_removed")[F.col("own")] - gained("n")).alias("redundant"),
        (F.col("n_removed")[everyone] - F.col("n_removed")[everyone - F.col("own")]).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"), F.col("values")[F.col("place")].alias("shapley"))
