"""Mixing sources to target weights by pivotal dependent rounding, with built-in functions only.

A source's target divided by its size says how often its documents are taken: a whole number
of copies and a fraction, which is the chance of one copy more. The pivotal method settles
these chances: two documents exchange words of expected copies, in a direction drawn so that
both keep their chance, until one of them is certain to be taken or left. What a source takes in all
stays the same at every step.

Documents settle in small groups. Each group leaves one open document, and these meet in
groups again, up a tree with one root per source. A source of any size is thus spread over
many tasks; some documents wait for the root, where otherwise only long ones arrive. The last
open document of a source has none to exchange with and is taken if that is nearer to the
target; shorter ones that settled in the same group then change sides where that makes up for
the difference. Draws come from hashes of document ids, so that every run
agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import staged
from tidemark.llm.text import quoted
from tidemark.operators.joins import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]++"
GROUP = 64
_NEARLY = 1e-9


def source_targets(sizes: DataFrame, weights: list[int], most: int) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row per source.

    The sources in code point order, null last, weigh ``weights``, repeated as needed, and share
    the sum of all sizes. No target exceeds ``most`` times its source's size; the others share
    the excess by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    at_limit = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    levels = limited.withColumn("level", (total - at_limit) / sharing)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(
        by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.least(F.col("limit"), level * F.col("weight")).cast("double").alias("target"))


def _draw(a: Column, b: Column) -> Column:
    """A number from 0 to 1 that two documents always draw."""
    return F.pmod(F.xxhash64(a["key"], b["key"], a["size"], b["size"]), F.lit(1 << 30)) / (1 << 30)


def _meet(state: Column, other: Column) -> Column:
    """Settle one of two documents and leave the other open with the rest of their expected words."""
    one, two = state["open"], other
    to_one = F.least(one["size"] - one["words"], two["words"])
    to_two = F.least(one["words"], two["size"] - two["words"])
    towards_one = _draw(one, two) * (to_one + to_two) < to_two
    one_settles = F.when(towards_one, one["size"] - one["words"] <= two["words"]).otherwise(one["words"] <= two["size"] - two["words"])
    settled, left = F.when(one_settles, one).otherwise(two), F.when(one_settles, two).otherwise(one)
    taken = towards_one == one_settles
    words = one["words"] + two["words"] - F.when(taken, settled["size"]).otherwise(0)
    return F.struct(_with_words(left, F.greatest(words, F.lit(0.0))).alias("open"),
                    F.concat(state["settled"], F.array(_settled(settled, taken))).alias("settled"))


def _with_words(doc: Column, words: Column) -> Column:
    return F.struct(words.alias("words"), *(doc[c].alias(c) for c in ("size", "key", "rows", "sure")))


def _settled(doc: Column, taken: Column) -> Column:
    return F.struct(*(doc[c].alias(c) for c in ("size", "key", "rows", "sure")), taken.cast("boolean").alias("taken"))


_SETTLED_TYPE = "array<struct<size:bigint,key:bigint,rows:bigint,sure:bigint,taken:boolean>>"


def _close(last: Column, settled: Column) -> Column:
    """All documents of a source's last group, the open one settled too."""
    taken = last["words"] * 2 >= last["size"]
    start = F.struct((F.when(taken, last["size"]).otherwise(0) - last["words"]).alias("excess"), F.array(_settled(last, taken)).alias("done"))

    def balance(state: Column, doc: Column) -> Column:
        changed = state["excess"] + F.when(doc["taken"], -doc["size"]).otherwise(doc["size"])
        better = F.abs(changed) < F.abs(state["excess"])
        return F.struct(F.when(better, changed).otherwise(state["excess"]).alias("excess"),
                        F.concat(state["done"], F.array(_settled(doc, doc["taken"] != better))).alias("done"))

    return F.aggregate(F.reverse(F.array_sort(settled)), start, balance, lambda state: state["done"])


def _settle_groups(left: DataFrame) -> DataFrame:
    """Per group of open documents ``doc``: those ``settled`` and, unless it is its source's only group, the one still ``open``.

    Documents meet from the longest to the shortest.
    """
    docs = F.array_sort(F.collect_list(F.struct((-F.col("doc.size")).alias("order"), F.xxhash64("doc.key").alias("h"), "doc")))
    gathered = left.groupBy("source", "group", "groups").agg(docs["doc"].alias("docs"))
    start = F.struct(F.get("docs", F.lit(0)).alias("open"), F.array().cast(_SETTLED_TYPE).alias("settled"))
    met = gathered.select("source", "group", "groups", F.aggregate(F.slice("docs", F.lit(2), F.size("docs")), start, _meet).alias("met"))
    last = F.col("groups") == 1
    return met.select("source", "group", "groups", F.when(~last, F.col("met.open")).alias("open"),
                      F.when(last, _close(F.col("met.open"), F.col("met.settled"))).otherwise(F.col("met.settled")).alias("settled"))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                weights: list[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How often the mix takes each document: ``key`` under its own name, ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken``, the words in all copies.

    A document's size is its number of words; a null text has none. Null is a source of its
    own. Rows that repeat an id, a source and a size are told apart only by their copies. Empty
    documents and sources are taken as often as others, or never, and count for nothing.
    """
    sized = staged(docs.select(quoted(docs, key).cast("long").alias("key"), quoted(docs, source).cast("string").alias("source"),
                               F.coalesce(F.regexp_count(quoted(docs, text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                   .groupBy("key", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sizes.drop("n"), list(weights), most)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    rates = targets.withColumn("copies", F.floor(rate + _NEARLY)).withColumn("chance", F.greatest(rate - F.col("copies"), F.lit(0.0)))
    groups = F.ceil(F.col("n") / GROUP).alias("groups")
    per_source = staged(rates.join(sizes.select(F.col("source").alias("s"), groups), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "rates")

    known = broadcast_if_small(per_source.select(F.col("source").alias("s"), "chance", "groups"))
    expected = F.col("chance") * F.col("rows")
    sure = F.floor(expected + _NEARLY)
    chances = (sized.join(known, F.col("source").eqNullSafe(F.col("s"))).withColumn("sure", sure)
               .withColumn("words", F.greatest(expected - F.col("sure"), F.lit(0.0)) * F.col("size")))
    certain = chances.filter("words = 0").select("source", "size", "key", "rows", "sure", F.lit(False).alias("taken"))
    doc = F.struct("words", "size", "key", "rows", "sure").alias("doc")
    place = F.pmod(F.xxhash64("key", "size"), F.lit(1 << 40))
    # The level at which a source's groups have come down to one, and about GROUP of its documents that wait for it.
    root = sum((F.col("groups") > GROUP ** level).cast("int") for level in range(7))
    waits = (root > 0) & (F.floor(place / F.col("groups")) % F.col("groups") == 0)
    open_docs = chances.filter("words > 0").select("source", F.when(waits, 0).otherwise(place % F.col("groups")).alias("group"),
                                                   F.when(waits, 1).otherwise(F.col("groups")).cast("long").alias("groups"),
                                                   F.when(waits, root).otherwise(0).alias("level"), doc)
    columns = ["source", "group", "groups", "doc"]
    left, settled, n_groups, level = open_docs.filter("level = 0").select(columns), certain, per_source.agg(F.max("groups")).first()[0] or 0, 0
    while n_groups:
        done = staged(_settle_groups(left), "settled")
        settled = settled.unionByName(done.select("source", F.explode("settled").alias("d")).select("source", "d.*"))
        level, n_groups = level + 1, -(-n_groups // GROUP) if n_groups > 1 else 0
        left = (done.filter("open is not null").select("source", F.floor(F.col("group") / GROUP).alias("group"),
                                                       F.ceil(F.col("groups") / GROUP).alias("groups"), F.col("open").alias("doc"))
                .unionByName(open_docs.filter(F.col("level") == level).select(columns)))

    named = broadcast_if_small(per_source.select(F.col("source").alias("s"), "source_size", "target", "copies"))
    each_row = settled.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    copies = F.col("copies") + (F.col("row") <= F.col("sure") + F.col("taken").cast("long")).cast("long")
    return (each_row.join(named, F.col("source").eqNullSafe(F.col("s")))
            .select(F.col("key").alias(key), "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")))
