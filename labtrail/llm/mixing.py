"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source is wanted target / size times: a whole number of
copies and a fraction.  Fractions meet in pairs: words move at random from one
document to the other until one of them is wanted a whole number of times, and
the other goes on to the next pair.  Each document's expected share stays as it
was, and the words of the source add up to the target all along.
The pairs meet in a reduction tree: groups of about FAN_IN documents each leave one
open fraction, which meets the others of its source a level higher.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtrail.llm.numbering import numbered
from labtrail.llm.storage import saved

FAN_IN = 64
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key() -> Column:
    """A hash that tells rows of (doc_id, source, text) apart."""
    return F.struct(F.xxhash64("doc_id", "source", "text").alias("a"), F.xxhash64("text", "doc_id", F.lit(1)).alias("b"))


def source_targets(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Words to take per source, from ``sizes`` (source, size).

    Sources in code-point order, null last, weigh 1, 2, ... ``cycle`` and again.
    They share all words by weight; no target exceeds MAX_REPEATS times its
    source's size, and what is above goes to the others by weight.  The windows
    run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    most = MAX_REPEATS * F.col("source_size")
    by_need = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, rest = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_most").over(before), F.lit(0))) / F.sum("_weight").over(rest)
    return (
        totals.withColumns({"_weight": F.pmod(place - 1, F.lit(cycle)) + 1, "_most": most})
        .withColumn("_level", level)
        # sources before the first that can take its share in full are capped
        .withColumn("_level", F.min(F.when(F.col("_most") >= F.col("_level") * F.col("_weight"), F.struct(F.col("_most") / F.col("_weight"), "_level"))).over(Window.partitionBy())["_level"])
        .select("source", "source_size", F.least(F.col("_most").cast("double"), F.col("_level") * F.col("_weight")).alias("target"))
    )


def _settle(pair: Column, seed: int) -> Column:
    """Move words between the open document and the next until one is settled.

    ``pair`` has structs ``a`` and ``b`` of key, size and part (words still open,
    0 to size).  Returns the settled one, whether it is taken, and the open one.
    """
    a, b = pair["a"], pair["b"]
    to_a = F.least(a["size"] - a["part"], b["part"])
    to_b = F.least(a["part"], b["size"] - b["part"])
    chance = F.pmod(F.xxhash64(a["key"], b["key"], F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    a_gains = chance * (to_a + to_b) < to_b
    open_ = lambda x, part: F.struct(x["size"].alias("size"), x["key"].alias("key"), part.alias("part"))
    step = lambda x, taken, y, part: F.struct(x["key"].alias("key"), F.lit(taken).alias("taken"), open_(y, part).alias("open"))
    return (
        F.when(a_gains & (a["size"] - a["part"] <= b["part"]), step(a, 1, b, b["part"] - (a["size"] - a["part"])))
        .when(a_gains, step(b, 0, a, a["part"] + b["part"]))
        .when(a["part"] <= b["size"] - b["part"], step(a, 0, b, a["part"] + b["part"]))
        .otherwise(step(b, 1, a, a["part"] - (b["size"] - b["part"])))
    )


def _reduce(open_rows: DataFrame, seed: int) -> DataFrame:
    """One level of the tree: settle all but one document of each (source, branch)."""
    # the longest first: what stays open to the end is then mostly a short document
    member = F.struct("size", "key", "part")
    groups = open_rows.groupBy("source", "branch").agg(F.sort_array(F.collect_list(member), asc=False).alias("_all"))
    settled = "array<struct<key:struct<a:bigint,b:bigint,n:bigint>,taken:int>>"

    def meet(state: Column, item: Column) -> Column:
        done = _settle(F.struct(state["open"].alias("a"), item.alias("b")), seed)
        return F.struct(
            done["open"].alias("open"),
            F.concat(state["settled"], F.array(F.struct(done["key"].alias("key"), done["taken"].alias("taken")))).alias("settled"))

    start = F.struct(F.col("_all")[0].alias("open"), F.array().cast(settled).alias("settled"))
    return groups.select("source", "branch", F.aggregate(F.slice("_all", F.lit(2), F.size("_all")), start, meet).alias("_end"))


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How often to take each document: ``docs`` (doc_id, source, text) to one row each.

    Returns doc_id, source, size (words), source_size, target, copies and taken
    (copies times size), and ``row_key``.  A document is
    taken at most MAX_REPEATS times; the words taken of a source differ from its
    target by half a document at most.  Documents without words cost nothing and
    are taken once.  Null sources form one source.  Rows that repeat in full have
    the same ``row_key`` but are rounded one by one.  An empty table gives an empty one.
    """
    rows = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_key().alias("row_key"),
                             F.monotonically_increasing_id().alias("_row")), "rows")
    # the repeats of a row are told apart by number
    key = F.struct("row_key.a", "row_key.b", F.col("_repeat").alias("n"))
    sized = saved(numbered(rows, "row_key", ["_row"], "_repeat").withColumn("key", key).drop("_row", "_repeat"), "sizes")
    targets = saved(source_targets(sized.select("source", "size")), "targets").withColumnRenamed("source", "_source")
    wanted = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("_times", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
        .withColumn("_whole", F.floor("_times").cast("int"))
    )
    branches = F.ceil(F.col("_n") / FAN_IN)
    counts = sized.filter("size > 0").groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("_n"))
    level = saved(
        wanted.filter((F.col("_times") > F.col("_whole")) & (F.col("size") > 0))
        .join(counts, F.col("source").eqNullSafe(F.col("_source")))
        .select("source", F.pmod(F.xxhash64("key", F.lit(seed)), branches).alias("branch"), "key",
                F.col("size").cast("double").alias("size"), ((F.col("_times") - F.col("_whole")) * F.col("size")).alias("part")), "open")
    rounded = None
    while True:
        top = (level.agg(F.max("branch")).first()[0] or 0) == 0
        ends = saved(_reduce(level, seed), "level")
        done = ends.select(F.explode("_end.settled").alias("_s")).select("_s.key", "_s.taken")
        rounded = done if rounded is None else rounded.unionByName(done)
        left = ends.select("source", F.floor(F.col("branch") / FAN_IN).alias("branch"), "_end.open.*")
        if top:
            # one document per source is left: the nearer whole number keeps the target best
            last = left.select("key", (F.col("part") * 2 >= F.col("size")).cast("int").alias("taken"))
            rounded = rounded.unionByName(last)
            break
        level = left
    copies = F.col("_whole") + F.coalesce("taken", F.lit(0))
    return (
        wanted.join(rounded, "key", "left")
        .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                (copies * F.col("size")).cast("long").alias("taken"), "row_key")
    )
