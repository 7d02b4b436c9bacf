"""Link texts whose word shingles overlap, by adaptive multi-match prefixes.

Two similar sets share several elements within short prefixes, if both are in the
same order.  A longer prefix demands more shared elements, so it meets fewer
unlike texts but costs more to read.  The join works in steps:

1. Every text sends a prefix of its shingles, in order of their hash, and long enough that
   similar texts share a tenth of their size.  Texts that share less drop out.
2. The shared shingles of the others are put in order from rare to common.  Each text
   picks how many matches to demand, by the estimated cost of reading and verifying.
3. Each text is compared with a central text that it shares shingles with, its hub, in turns.
   This links large groups of near copies without comparing all their pairs.
4. Texts whose hubs belong to one group take the most frequent of these as their common hub, and so do texts
   without a hub that share many shingles with it.  Those of different groups that have the same hub are compared
   by what sets them apart from it.
   These differences are short, and two of them tell exactly how similar the texts are.
5. The other texts of different groups are paired by their prefixes and verified.

Bit signatures of the sets bound what two texts can share, and rule out most pairs beforehand.

Equal sets are one node throughout, known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtrail.llm.components import components
from labtrail.llm.storage import saved
from labtrail.llm.words import combine, mix, word_hashes

WORDS = 5
TEXTS = 256
PERCENT = 75
DEMANDS = (1, 2, 4, 8, 16)
VERIFY_COST = 50
LEAST_GAIN = 0.01
SIGN_WORDS = 16
HUBS = 16
SALTS = 32
LEAST_FAMILY = 8
#: Sets of a and b shingles are similar if WEIGHT times the shingles that only one has are at most a + b.
WEIGHT = (100 + PERCENT) // (100 - PERCENT)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of WORDS words; a shorter text is one run.

    Words are hashed for TEXTS texts at a time, which bounds the memory.
    """
    for at in range(0, len(texts), TEXTS):
        words, bounds, _ = word_hashes(texts.slice(at, TEXTS))
        runs = combine(words, tuple(range(WORDS)))
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= WORDS:
                yield np.unique(runs[start:end - WORDS + 1])
            elif end > start:
                yield mix(combine(words[start:end], tuple(range(end - start))) + np.uint64(end - start))
            else:
                yield np.zeros(0, np.uint64)


def _name(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(shingles)), shingles.sum(dtype=np.uint64)])).sum(dtype=np.uint64).astype(np.int64))


def _least_shared(size: int) -> int:
    """How many shingles the hash-ordered prefix of a set adds beyond the first that must match."""
    return max(1, size // 10)


def _ceil_share(size: int) -> int:
    return -(-size * PERCENT // 100)


def _name_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), _name(s) if len(s) else None) for s in shingle_sets(batch.column("text"))]
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array([s[0] for s in sets], pa.int64()), pa.array([s[1] for s in sets], pa.int64())],
            names=["doc_id", "n_shingles", "node"])


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 1: rows of shingle, node and size; equal sets of a batch are sent once."""
    for batch in batches:
        sent, parts, nodes, sizes = set(), [], [], []
        for shingles in shingle_sets(batch.column("text")):
            size = len(shingles)
            if size and (node := _name(shingles)) not in sent:
                sent.add(node)
                parts.append(shingles[:size - _ceil_share(size) + _least_shared(size)])
                nodes.append(node)
                sizes.append(size)
        if parts:
            count = [len(p) for p in parts]
            yield pa.record_batch(
                [pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), count)),
                 pa.array(np.repeat(np.array(sizes, np.int32), count))], names=["shingle", "node", "size"])


def _adapt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 2: from (node, size, shared) to one row per prefix shingle, with the matches demanded."""
    for batch in batches:
        rows = []
        for node, size, shared in zip(*(batch.column(c) for c in ("node", "size", "shared")), strict=True):
            size = size.as_py()
            texts, shingles = (shared.values.field(i).to_numpy() for i in (0, 1))
            must = _least_shared(_ceil_share(size))
            read = np.cumsum(texts - 1)
            cost = {}
            for demand in DEMANDS:
                if demand <= must:
                    reads = read[len(texts) - must + demand - 1]
                    cost[demand] = reads + VERIFY_COST * reads / demand
            demand = min(cost, key=cost.get)
            length = len(texts) - must + demand
            rows.append((shingles[:length], node.as_py(), size, demand, len(texts), np.arange(length, dtype=np.int32)))
        if rows:
            count = [len(r[0]) for r in rows]
            column = lambda i, kind: pa.array(np.repeat(np.array([r[i] for r in rows], kind), count))
            yield pa.record_batch(
                [pa.array(np.concatenate([r[0] for r in rows])), column(1, np.int64), column(2, np.int32), column(3, np.int32), column(4, np.int32),
                 pa.array(np.concatenate([r[5] for r in rows]))],
                names=["shingle", "node", "size", "demand", "common", "place"])


def _sign(shingles: np.ndarray) -> np.ndarray:
    """A bit for each value that the low bits of the shingles take."""
    bits = np.zeros(SIGN_WORDS * 64, np.uint8)
    bits[(shingles % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def _node_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of node and text; of texts with equal sets, a task sends one."""
    sent = set()
    for batch in batches:
        rows, nodes = [], []
        for row, shingles in enumerate(shingle_sets(batch.column("text"))):
            if len(shingles) and (node := _name(shingles)) not in sent:
                sent.add(node)
                rows.append(row)
                nodes.append(node)
        yield pa.record_batch([pa.array(nodes, pa.int64()), batch.column("text").take(pa.array(rows, pa.int64()))], names=["node", "text"])


def _sign_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``sign`` to rows of node and shingles."""
    for batch in batches:
        signs = [_sign(shingles.values.to_numpy().view(np.uint64)) for shingles in batch.column("shingles")]
        yield batch.append_column("sign", pa.array(signs, pa.list_(pa.int64())))


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        longs = pa.list_(pa.int64())
        yield pa.record_batch(
            [batch.column("node"), pa.array([s.view(np.int64) for s in sets], longs), pa.array([_sign(s) for s in sets], longs)],
            names=["node", "shingles", "sign"])


def _side(sets: DataFrame, name: str) -> DataFrame:
    return sets.select(F.col("node").alias(name), F.col("shingles").alias(f"_{name}"))


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar."""
    shared = F.size(F.array_intersect("_a", "_b"))
    return (
        pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b")
        .filter(shared * 100 >= PERCENT * (F.size("_a") + F.size("_b") - shared)).select("a", "b")
    )


def _differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """node, its hub, the shingles that only one of the two has, and ``excess``: WEIGHT times their count less the node's size.

    Two sets are similar if WEIGHT times the shingles that only one has are no more than both sizes together.
    """
    apart = F.concat(F.array_except("_a", "_b"), F.array_except("_b", "_a"))
    return (
        pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b")
        .select(F.col("a").alias("node"), F.col("b").alias("hub"), apart.alias("shingles"), F.size("_a").alias("size"), F.size("_b").alias("hub_size"))
        .withColumn("excess", F.size("shingles") * WEIGHT - F.col("size"))
    )


def _similar_to_hub(apart: DataFrame) -> DataFrame:
    return apart.filter(F.size("shingles") * WEIGHT <= F.col("size") + F.col("hub_size")).select(F.col("node").alias("a"), F.col("hub").alias("b"))


def _share_hubs(apart: DataFrame, groups: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``apart`` with one common hub for all texts whose hubs are of one group, and the comparisons with it.

    The common hub itself has no row.  A text that has little in common with it keeps its own hub.
    """
    used = apart.groupBy("hub").agg(F.count("*").alias("_texts"))
    used = used.join(groups.select(F.col("node").alias("hub"), F.col("root").alias("family")), "hub", "left").withColumn("family", F.coalesce("family", "hub"))
    common = used.groupBy("family").agg(F.max_by("hub", F.struct("_texts", "hub")).alias("common"), F.count("*").alias("_hubs")).filter("_hubs > 1")
    other = saved(used.join(common, "family").filter("hub != common").select("hub", "common"), "hubs")
    moved = apart.join(other, "hub").select(F.col("node").alias("a"), F.col("common").alias("b"))
    again = saved(_differences(moved.filter("a != b"), sets), "again")
    near = again.filter(F.size("shingles") <= F.col("size"))
    gone = near.select("node").unionByName(moved.filter("a = b").select(F.col("a").alias("node")))
    return apart.join(gone, "node", "left_anti").unionByName(near), again


def _late_hubs(prefixes: DataFrame, apart: DataFrame) -> DataFrame:
    """Pairs of a text without a hub and the hub of LEAST_FAMILY texts or more that has a third of its prefix."""
    hubs = saved(apart.groupBy(F.col("hub").alias("node")).agg(F.count("*").alias("_texts")).filter(F.col("_texts") >= LEAST_FAMILY), "large")
    held = prefixes.join(hubs, "node").groupBy("shingle").agg(F.max_by("node", F.struct("_texts", "node")).alias("hub"))
    alone = prefixes.join(apart.select("node").unionByName(hubs.select("node")), "node", "left_anti")
    length = F.col("common") + F.col("demand") - F.greatest(F.lit(1), F.floor(F.ceil(F.col("size") * PERCENT / 100) / 10))
    return (
        alone.join(held, "shingle").groupBy("node", "hub", length.alias("_length")).count().filter("count * 3 >= _length")
        .groupBy(F.col("node").alias("a")).agg(F.max_by("hub", F.struct("count", "hub")).alias("b"))
    )


def _family_links(apart: DataFrame, groups: DataFrame) -> DataFrame:
    """The similar pairs (a, b) of texts that have the same hub and belong to different groups.

    What only one of two texts has is what only one of their differences has, so
    the shingles that the differences share decide.  Pairs that are similar without
    sharing any are both similar to their hub, and in its group already.
    """
    rows = _with_root(apart.select("node", "hub", "shingles", "excess"), groups)
    main = (
        rows.groupBy("hub", "root").count()
        .groupBy("hub").agg(F.count("*").alias("_roots"), F.max_by("root", F.struct("count", "root")).alias("main"))
        .filter("_roots > 1").select("hub", "main")
    )
    kinds = "hub long, node long, shingles array<long>, excess long, root long, main long, sign array<long>"
    # one hub may have a large part of all texts, so they are spread over SALTS keys
    main = main.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int"))
    signed = salted.join(main, ["hub", "_salt"]).select("hub", "node", "shingles", F.col("excess").cast("long"), "root", "main").mapInArrow(_sign_sets, kinds)
    each = saved(signed.select("hub", "node", "excess", "root", "main", *_signature(), F.explode("shingles").alias("shingle")), "apart")
    # most differences are a text's own, and only the few that others share go on
    common = each.groupBy("hub", "shingle").agg(F.min("root").alias("_low"), F.max("root").alias("_high")).filter("_low != _high")
    each = each.join(saved(common.select("hub", "shingle"), "common"), ["hub", "shingle"], "left_semi")
    other = each.drop("main").select("hub", "shingle", *(F.col(c).alias(f"_{c}") for c in each.columns if c not in ("hub", "shingle", "main")))
    needed = F.col("excess") + F.col("_excess")
    return (
        each.filter("root != main").join(other, ["hub", "shingle"])
        .filter(_once() & (_may_share() * 2 * WEIGHT >= needed))
        .groupBy(F.least("node", "_node").alias("a"), F.greatest("node", "_node").alias("b"))
        .agg(F.count("*").alias("_shared"), F.first(needed).alias("_needed")).filter(F.col("_shared") * 2 * WEIGHT >= F.col("_needed")).select("a", "b")
    )


def _signature() -> tuple[Column, Column]:
    """``sign`` as a struct, and ``spare``: how many shingles set no bit of their own."""
    bits = F.aggregate("sign", F.lit(0), lambda total, word: total + F.bit_count(word))
    return F.struct(*(F.get("sign", F.lit(i)).alias(f"_{i}") for i in range(SIGN_WORDS))).alias("sign"), (F.size("shingles") - bits).alias("spare")


def _once() -> Column:
    """Whether two texts belong to different groups; the pair is met once for each shingle."""
    return ((F.col("_root") == F.col("main")) | (F.col("node") < F.col("_node"))) & (F.col("root") != F.col("_root"))


def _may_share() -> Column:
    """The most that two sets can share: a shingle for each common bit, and those that set no bit of their own."""
    common = sum(F.bit_count(F.col(f"sign._{i}").bitwiseAND(F.col(f"_sign._{i}"))) for i in range(SIGN_WORDS))
    return F.least("spare", "_spare") + common


def _overlap() -> Column:
    """How many shingles sets of these sizes must share to be similar."""
    return F.floor(((F.col("size") + F.col("_size")) * PERCENT + 99 + PERCENT) / (100 + PERCENT))


def _prefix_share(size: str) -> Column:
    """What the hash-ordered prefix of a set adds to its size less the overlap it was made for."""
    return F.greatest(F.lit(1), F.floor(F.col(size) / 10)) - F.ceil(F.col(size) * PERCENT / 100)


def _may_match() -> Column:
    """Whether a shared prefix shingle can belong to a similar pair; columns of the second text begin with _."""
    early = F.least("demand", "_demand") - _overlap() - F.least(_prefix_share("size"), _prefix_share("_size"))
    return (
        _once() & (F.col("hub") != F.col("_hub")) & _fits("size", "_size")
        & (F.col("place") < F.col("common") + early) & (F.col("_place") < F.col("_common") + early)
        & (_may_share() >= _overlap())
    )


def _fits(one: str, other: str) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return (F.col(one) * 100 >= F.col(other) * PERCENT) & (F.col(other) * 100 >= F.col(one) * PERCENT)


def _with_root(prefixes: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add the group that each text belongs to so far; alone, a text is its own."""
    if groups is None:
        return prefixes.withColumn("root", F.col("node"))
    return prefixes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _hub_pairs(rows: DataFrame, order: Column, signs: DataFrame) -> DataFrame:
    """Pair each text with one of another group: of the first texts by ``order`` that hold its shingles, and
    that it may be similar to, that with most of them."""
    hubs = rows.groupBy("shingle").agg(F.min_by(F.struct("node", "size", "root"), order).alias("hub"))
    met = (
        rows.join(hubs, "shingle").filter((F.col("root") != F.col("hub.root")) & _fits("size", "hub.size"))
        .groupBy("node", "size", F.col("hub.node").alias("_node"), F.col("hub.size").alias("_size")).count()
    )
    return (
        met.join(signs, "node").join(signs.select(*(F.col(c).alias(f"_{c}") for c in signs.columns)), "_node")
        .filter(_may_share() >= _overlap())
        .groupBy(F.col("node").alias("a")).agg(F.max_by("_node", F.struct("count", "_node")).alias("b"))
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that can be
    reached over similar texts.  White space and the case of A-Z don't matter.
    Texts without words are linked with nothing.  Rows with a null doc_id take
    part, but never name a group unless it has no other.  Repeated rows give their row again.
    """
    named = saved(docs.select("doc_id", "text").mapInArrow(
        _name_texts, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, node long"), "named")
    by_shingle = Window.partitionBy("shingle")
    shared = (
        docs.select("text").mapInArrow(_prefixes, "shingle long, node long, size int")
        .withColumns({"_texts": F.count("*").over(by_shingle), "_low": F.min("node").over(by_shingle), "_high": F.max("node").over(by_shingle)})
        .filter("_low != _high")
        .groupBy("node", "size").agg(F.sort_array(F.collect_set(F.struct("_texts", "shingle"))).alias("shared"))
        .filter(F.size("shared") >= F.greatest(F.lit(1), F.floor(F.ceil(F.col("size") * PERCENT / 100) / 10)))
    )
    prefixes = saved(shared.mapInArrow(_adapt, "shingle long, node long, size int, demand int, common int, place int"), "prefixes")
    nodes = prefixes.select("node").distinct()
    sets = saved(
        docs.select("text").mapInArrow(_node_texts, "node long, text string")
        .join(nodes, "node", "left_semi").dropDuplicates(["node"])
        .mapInArrow(_whole_sets, "node long, shingles array<long>, sign array<long>"), "sets")

    # step 3: first the text that has most of its shingles in common with others, which is nearest to a group's origin,
    # then any of some HUBS texts of each group, others in each turn, while that links many
    signs = saved(sets.select("node", *_signature()), "signs")
    central = F.struct(-F.col("common") / (F.col("size") + _prefix_share("size")), -F.col("size"), "node")
    apart = saved(_differences(_hub_pairs(_with_root(prefixes, None), central, signs), sets), "differences")
    linked = _similar_to_hub(apart)
    turn, joined, gain = 0, 0, 1
    while gain > joined * LEAST_GAIN:
        if turn:
            order = F.struct(F.xxhash64("node", F.lit(turn), F.pmod("shingle", F.lit(HUBS))), "node")
            linked = saved(linked.unionByName(_compare(_hub_pairs(_with_root(prefixes, groups), order, signs), sets)), "linked")
        groups = saved(components(linked), "groups")
        merged = groups.agg(F.count("*") - F.countDistinct("root")).first()[0]
        gain, joined, turn = merged - joined, merged, turn + 1

    # step 4: a hub that has little in common with a text is no help, so such a text is left to step 5
    apart, again = _share_hubs(apart.filter(F.size("shingles") <= F.col("size")), groups, sets)
    apart = saved(apart, "families")
    late = saved(_differences(_late_hubs(prefixes, apart), sets).filter(F.size("shingles") <= F.col("size")), "late")
    apart = apart.unionByName(late)
    linked = linked.unionByName(_similar_to_hub(again.unionByName(late))).unionByName(_family_links(apart, groups))

    # step 5: everything else, except pairs within a group or of one hub
    open_rows = saved(
        _with_root(prefixes, groups).join(apart.select("node", "hub"), "node", "left").withColumn("hub", F.coalesce("hub", "node")), "open")
    main = (
        open_rows.groupBy("shingle", "root").agg(F.count("*").alias("count"), F.min("hub").alias("_low"), F.max("hub").alias("_high"))
        .groupBy("shingle").agg(
            F.count("*").alias("_roots"), F.max_by("root", F.struct("count", "root")).alias("main"), F.min("_low").alias("_low"), F.max("_high").alias("_high"))
        .filter("_roots > 1 AND _low != _high").select("shingle", "main")
    )
    rest = saved(open_rows.join(main, "shingle").join(signs, "node"), "rest")
    other = rest.drop("main").select("shingle", *(F.col(c).alias(f"_{c}") for c in rest.columns if c not in ("shingle", "main")))
    met = (
        rest.filter("root != main").join(other, "shingle").filter(_may_match())
        .groupBy(F.least("node", "_node").alias("a"), F.greatest("node", "_node").alias("b"))
        .agg(F.count("*").alias("_met"), F.first(F.least("demand", "_demand")).alias("_least"))
        .filter("_met >= _least").select("a", "b")
    )
    links = linked.unionByName(_compare(met, sets))
    roots = components(links)
    grouped = named.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = grouped.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(names, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
