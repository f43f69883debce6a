"""Mixing the sources of a corpus to target weights, in whole documents.

Every source gets a target number of words. A document should then be taken, say,
0.7 or 1.3 times, which is rounded at random such that the source's total stays
what it was: two documents with a fractional share are paired, words are moved from
one to the other until one of them is taken a whole number of times, and the other
goes on to the next pair. Which way the words move is random with odds that keep
every document's expected share.

This runs as a tree. Small groups of documents each leave one fractional document,
those are grouped again, and so on, until a source has one left. Long documents are
settled first. What the last of them takes too much or too little changes the share
of the shorter ones, so that a source misses its target by a short document at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.operators.joins import broadcast_lookup
from plover.operators.ranking import with_position
from plover.session import materialize

# Fractional documents settled together; of each such group one is left.
GROUP = 32
_WORD = r"[^\x20\x09-\x0D]+"
_UNIT = ["key", "id", "size", "rows", "surplus", "mass"]


def _chance(*seeds: Column) -> Column:
    """A repeatable number from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[float], growth: float, most: float) -> DataFrame:
    """Add a ``target`` to every source: its weighted share of all words.

    ``sizes`` has one row ``(source, source_size)`` per source. In the order of
    their names, null last, sources weigh ``weights`` in turn. Together they get
    ``growth`` times the words there are, but none more than ``most`` times its
    own; the others share the rest by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = materialize(
        with_position(sizes, [F.col("source").asc_nulls_last()], "place")
        .withColumn("weight", F.element_at(cycle, ((F.col("place") - 1) % len(weights) + 1).cast("int"))).drop("place"),
        "mix-sources")
    top = F.col("source_size") * F.lit(float(most))
    words = growth * (sources.agg(F.sum("source_size")).first()[0] or 0)
    unit = 0.0  # words per weight; it grows as sources reach their top
    while True:
        full = F.col("weight") * unit >= top
        at_top, sharing = sources.agg(F.sum(F.when(full, top).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (words - at_top) / sharing if sharing else unit
        if not higher > unit:
            return sources.select("source", "source_size", F.least(F.col("weight") * unit, top).alias("target"))
        unit = higher


def _settle(units: Column) -> Column:
    """Pair the units of an array one after the other: ``(open, done)``.

    A unit is taken whole when its ``mass`` is its size, and not at all at 0. Each
    pair leaves one unit open and puts the other among the ``done`` ones.
    """
    def unit(u: Column, mass: Column) -> Column:
        return F.struct(*[u[name].alias(name) for name in _UNIT[:-1]], mass.alias("mass"))

    def pair(state: Column, b: Column) -> Column:
        a = state["open"]
        both = a["mass"] + b["mass"]
        high, low = F.least(a["size"].cast("double"), both), F.greatest(F.lit(0.0), both - b["size"])
        odds = F.coalesce(F.try_divide(a["mass"] - low, high - low), F.lit(0.0))
        moved = F.when(_chance(a["key"], b["key"], a["mass"]) < odds, high).otherwise(low)

        def split(mass: Column) -> Column:
            settled = (mass <= 0) | (mass >= a["size"])
            left, right = unit(a, mass), unit(b, both - mass)
            return F.struct(F.when(settled, right).otherwise(left).alias("open"),
                            F.array_append(state["done"], F.when(settled, left).otherwise(right)).alias("done"))

        return F.get(F.transform(F.array(moved), split), F.lit(0))  # names ``moved``, which is used often

    rest = F.slice(units, 2, GROUP * 1_000)
    first = F.get(units, F.lit(0))
    return F.aggregate(rest, F.struct(unit(first, first["mass"]).alias("open"), F.slice(units, 1, 0).alias("done")), pair)


def _round_in_pairs(units: DataFrame) -> DataFrame:
    """Round every unit's mass to 0 or its size, keeping each source's sum but for its last unit.

    ``units`` has the columns ``source`` and those of ``_UNIT``, with sizes above 0.
    """
    done, level = [], 0
    while True:
        counts = materialize(units.groupBy("source").agg(F.count(F.lit(1)).alias("units")), "mix-counts")
        if counts.where("units > 1").isEmpty():
            break
        group = F.pmod(F.xxhash64("key", F.lit(level)), F.ceil(F.col("units") / GROUP))
        grouped = (broadcast_lookup(units, counts, "source").groupBy("source", group.alias("group"))
                   .agg(F.sort_array(F.collect_list(F.struct(*_UNIT))).alias("units")))
        settled = materialize(grouped.select("source", _settle(F.col("units")).alias("pairs")), "mix-level")
        done.append(settled.select("source", F.explode("pairs.done").alias("u")).select("source", "u.*"))
        units = settled.select("source", "pairs.open.*")
        level += 1
    last = F.when(_chance(F.col("key")) * F.col("size") < F.col("mass"), F.col("size").cast("double")).otherwise(0.0)
    result = units.withColumn("mass", last)
    for earlier in done:
        result = result.unionByName(earlier)
    return result


def _take(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """How often each document is taken, at its source's ``rate`` on average."""
    rate = F.col("rate")
    share = F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0) * F.col("rows")
    # Of equal rows a whole number gets one copy more; the last fraction is one unit's.
    units = (broadcast_lookup(docs, rates.select("source", "rate"), "source")
             .withColumn("surplus", F.floor(share)).withColumn("mass", (share - F.floor(share)) * F.col("size"))
             .select("source", *_UNIT))
    rounded = _round_in_pairs(materialize(units.where("size > 0"), "mix-units"))
    more = F.col("surplus") + F.when(F.col("mass") * 2 > F.col("size"), 1).otherwise(0)
    return (broadcast_lookup(rounded.withColumn("more", more), rates.select("source", "rate"), "source")
            .select("source", "id", "size", "rows", "more", F.floor("rate").alias("least")))


def mix_sources(docs: DataFrame, weights: Sequence[float], growth: float = 1.5, most: int = 2, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often to take every document, so that sources have given weights.

    Returns per input row ``(id, size, source_size, target, copies, taken)``: the
    document's words, its source's words and target (see ``source_targets``), how
    often the mix takes it, from 0 to ``most`` times, and the words this makes.
    Words are split at ASCII white space. Null and wordless texts have size 0 and
    are not taken. Null ids and sources are kept, and repeated rows share their
    copies evenly. The same documents always give the same mix.
    """
    # Equal names are joined below, so a null source gets a name that no other has.
    name = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(_WORD)), F.lit(0)).cast("bigint")
    rows = materialize(
        docs.select(name.alias("source"), F.col(id_col).alias("id"), size.alias("size"),
                    F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"))
        .groupBy("source", "id", "size", "key").agg(F.count(F.lit(1)).alias("rows")), "mix-documents")
    sizes = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                       (F.sum(F.col("size") * F.col("rows")) / F.sum("rows")).alias("mean"))
    named = sizes.select(F.when(F.col("source") != "", F.substring("source", 2, 1 << 30)).alias("source"), "source_size")
    targets = source_targets(named, weights, growth, most)
    sources = materialize(
        targets.withColumn("source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
        .join(sizes.select("source", "mean"), "source"), "mix-targets")

    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    sided = broadcast_lookup(rows, sources.select("source", "mean"), "source")
    long, short = sided.where("size > mean"), sided.where("size <= mean")
    taken_long = materialize(_take(long, sources.withColumn("rate", rate)), "mix-long")
    words = F.col("size") * (F.col("least") * F.col("rows") + F.col("more"))
    left = (sources.join(taken_long.groupBy("source").agg(F.sum(words).alias("taken")), "source", "left")
            .join(short.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("short")), "source", "left")
            .withColumn("rate", F.coalesce(F.try_divide(F.col("target") - F.coalesce("taken", F.lit(0)), F.col("short")), F.lit(0.0)))
            .withColumn("rate", F.greatest(F.lit(0.0), F.least(F.lit(float(most)), "rate"))))
    taken_short = _take(short, materialize(left, "mix-rest"))
    none = sided.where("size = 0").select("source", "id", "size", "rows", F.lit(0).alias("more"), F.lit(0).alias("least"))

    every = taken_long.unionByName(taken_short).unionByName(none)
    copies = (F.col("least") + F.when(F.col("nth") <= F.col("more"), 1).otherwise(0)).cast("bigint")
    return (broadcast_lookup(every, sources, "source")
            .withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))
