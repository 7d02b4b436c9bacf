"""Find benchmark passages in a corpus by spaced-seed hashing.

A seed is a fixed mask over a window of words: some positions are read, others
ignored.  A passage in which single words were replaced still agrees with the
benchmark under some mask at some place.  Each such hit is verified by laying
the whole benchmark text over the document at that place and counting equal words.
Where too few are equal, the runs of equal words at that place and those near it are
chained while most words agree: this finds long quotes of a part, and texts in
which words were put in or left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.llm.words import combine, word_hashes

# positions read in a window of eight words: any one replaced word, and most pairs, leave a mask whole
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 2, 3, 6, 7), (0, 1, 4, 6, 7))
# for texts of eight or nine words: one word put in or left out leaves four in a row
SHORT_MASK, SHORT_WORDS = (0, 1, 2, 3), 10
MIN_WORDS = 8
MIN_OVERLAP = 0.7
QUOTE_WORDS = 13
SHIFTS = range(-3, 4)
BLOCK_ITEMS = 20_000
FILTER_BITS = 20


def _equal_runs(words: np.ndarray, passage: np.ndarray, begins: set[int], low: int, high: int) -> list[tuple[int, int, int]]:
    """(first word, its place in ``passage``, length) of the runs of equal words, with the passage laid at each of ``begins``."""
    runs = []
    for begin in begins:
        start, stop = max(begin, low), min(begin + len(passage), high)
        equal = np.zeros(max(0, stop - start) + 2, np.int8)
        equal[1:-1] = words[start:stop] == passage[start - begin:stop - begin]
        edges = np.flatnonzero(np.diff(equal)).reshape(-1, 2)
        runs += [(start + a, start + a - begin, b - a) for a, b in edges.tolist()]
    return sorted(runs)


def _chains(runs: list[tuple[int, int, int]], least: float, enough: float) -> Iterator[tuple[int, int, int]]:
    """(first word, end word, equal words) of chains of ``runs`` with ``enough`` equal words, the best first, without overlaps.

    Of the words from a chain's beginning to each of its runs, a share of ``least`` or more is equal.
    """
    open_, found = [], []
    for at, place, length in runs:
        # no later run can be reached from chains that would lose all their gain on the way
        open_ = [c for c in open_ if c[0] > (at - c[1]) * least]
        best = (length * (1 - least), at + length, place + length, at, length)
        for gain, end, place_end, first, equal in open_:
            cut = max(0, end - at, place_end - place)
            if cut < length:
                skipped = max(at + cut - end, place + cut - place_end)
                before = gain - skipped * least
                if before >= 0:
                    best = max(best, (before + (length - cut) * (1 - least), at + length, place + length, first, equal + length - cut))
        open_.append(best)
        if best[4] >= enough:
            found.append(best)
    taken = []
    for _, end, _, first, equal in sorted(found, reverse=True):
        if all(end <= a or first >= b for a, b in taken):
            taken.append((first, end))
            yield first, end, equal


class SeedTable:
    """Seeds of a block of benchmark texts, ready to probe with documents."""

    def __init__(self, ids: list[int], texts: list[str | None], min_words: int):
        self.ids = np.array(ids, np.int64)
        self.words, self.bounds, _ = word_hashes(pa.array(texts, pa.string()))
        self.seeds = []
        item = np.repeat(np.arange(len(ids)), np.diff(self.bounds))
        length = np.diff(self.bounds)
        self.short = {}
        for k in np.flatnonzero((length > 0) & (length < min_words)).tolist():
            self.short.setdefault(self.words[self.bounds[k]:self.bounds[k + 1]].tobytes(), []).append(k)
        self.min_words = min_words
        for mask in (*MASKS, SHORT_MASK):
            seeds = combine(self.words, mask)
            inside = item[:len(seeds)] == item[max(mask):max(mask) + len(seeds)]
            sought = (length >= min_words) & ((length < SHORT_WORDS) | (mask != SHORT_MASK))
            place = np.flatnonzero(inside & sought[item[:len(seeds)]])
            if not len(place):
                continue
            order = np.argsort(seeds[place], kind="stable")
            place = place[order]
            known = np.zeros(1 << FILTER_BITS, bool)
            known[seeds[place] >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds.append((mask, known, seeds[place], place, item[place]))

    def hits(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (item, place in ``words`` where the item would begin) of all seed hits."""
        found = [np.zeros((0, 3), np.int64)]
        for mask, known, seeds, place, item in self.seeds:
            probes = combine(words, mask)
            at = np.flatnonzero(known[probes >> np.uint64(64 - FILTER_BITS)])
            low, high = np.searchsorted(seeds, probes[at]), np.searchsorted(seeds, probes[at], "right")
            count = high - low
            which = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            begin = np.repeat(at, count) - (place[which] - self.bounds[item[which]])
            text = np.searchsorted(bounds, np.repeat(at, count), "right") - 1
            found.append(np.stack([text, item[which], begin], 1))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, words: np.ndarray, bounds: np.ndarray, least: float) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item id, first word, end word, equal words) of every verified hit."""
        for (text, item), hits in groupby(self.hits(words, bounds).tolist(), lambda hit: hit[:2]):
            passage = self.words[self.bounds[item]:self.bounds[item + 1]]
            low, high = int(bounds[text]), int(bounds[text + 1])
            whole, parts = [], set()
            for _, _, begin in hits:
                start, stop = max(begin, low), min(begin + len(passage), high)
                equal = int((words[start:stop] == passage[start - begin:stop - begin]).sum())
                if equal >= least * len(passage):
                    whole.append((start, stop, equal))
                else:
                    parts.update(begin + shift for shift in SHIFTS)
            chains = _chains(_equal_runs(words, passage, parts, low, high), least, min(QUOTE_WORDS, least * len(passage)))
            rest = [c for c in chains if all(c[1] <= start or c[0] >= stop for start, stop, _ in whole)]
            for start, stop, equal in whole + rest:
                yield text, int(self.ids[item]), start - low, stop - low, equal
        length = np.diff(bounds)
        for text in np.flatnonzero((length > 0) & (length < self.min_words)).tolist() if self.short else ():
            for item in self.short.get(words[bounds[text]:bounds[text + 1]].tobytes(), ()):
                yield text, int(self.ids[item]), 0, int(length[text]), int(length[text])


def contaminated(docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP,
                 min_words: int = MIN_WORDS) -> DataFrame:
    """Benchmark passages in ``docs`` (doc_id, text), from ``benchmark`` (item_id, text).

    One row per document, benchmark text and place: doc_id, item_id, first_word,
    end_word (exclusive) and equal_words.  A place counts if it holds at least
    ``min_overlap`` of the benchmark text's words, or QUOTE_WORDS of them in a
    stretch where that share of the words is equal; words put in or left out count
    as unequal.  Case and white space don't matter.
    Benchmark texts under ``min_words`` words say too little within other text, and
    count only where they are the whole document; null texts are empty.  A repeated document or benchmark row gives its rows again.

    The benchmark is held against all documents in blocks of BLOCK_ITEMS texts,
    one pass over the documents each, so that no task ever holds more than a block.
    """
    spark = docs.sparkSession
    ids = benchmark.filter("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    result, block = None, []

    def scan(block: list) -> DataFrame:
        table = spark.sparkContext.broadcast(SeedTable([r.item_id for r in block], [r.text for r in block], min_words))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, bounds, _ = word_hashes(batch.column("text"))
                rows = list(table.value.overlaps(words, bounds, min_overlap))
                columns = np.array(rows, np.int64).reshape(-1, 5).T
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(columns[0])), *(pa.array(c) for c in columns[1:])],
                    names=["doc_id", "item_id", "first_word", "end_word", "equal_words"])

        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", "text").mapInArrow(
            find, f"doc_id {kind}, item_id long, first_word long, end_word long, equal_words long")

    for row in ids.toLocalIterator():
        block.append(row)
        if len(block) == BLOCK_ITEMS:
            result = scan(block) if result is None else result.unionByName(scan(block))
            block = []
    if block or result is None:
        result = scan(block) if result is None else result.unionByName(scan(block))
    return result
