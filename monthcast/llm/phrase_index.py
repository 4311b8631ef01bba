"""Benchmark passages in training text, found through a positional index.

The index keeps, for blocks of documents, every word's sorted list of
positions. A phrase is looked up from its rarest word in the block: that
word's positions, shifted to the phrase's start, are intersected with the
lists of the other words, next rarest first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.scratch import stored
from monthcast.llm.text import ALPHANUMERIC, split_words, text_chunks

WINDOW = 10
BLOCK_BYTES = 4 << 20
#: Bytes of test text that are sent to the tasks at a time.
QUERY_BYTES = 2 << 20
#: Places that are tried at once, or those of a single phrase if it has more.
CANDIDATES = 1 << 17

INDEX_SCHEMA = (
    "block long, doc_ids array<long>, first array<int>, words binary, lists binary, positions binary"
)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids, column = batch.column(0), batch.column(1)
        for rows, offsets, data in text_chunks(column, BLOCK_BYTES):
            words = split_words(offsets, data, ALPHANUMERIC)
            order = np.argsort(words.hashes, kind="stable")
            terms, starts = np.unique(words.hashes[order], return_index=True)
            lists = np.append(starts, order.size).astype("<i4")
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "block": block,
                        "doc_ids": ids[rows].to_pylist(),
                        "first": words.first.astype(np.int32),
                        "words": terms.astype("<u8").tobytes(),
                        "lists": lists.tobytes(),
                        "positions": order.astype("<i4").tobytes(),
                    }
                ],
                schema=pa.schema(
                    [
                        ("block", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())),
                        ("first", pa.list_(pa.int32())),
                        ("words", pa.binary()),
                        ("lists", pa.binary()),
                        ("positions", pa.binary()),
                    ]
                ),
            )
            block += 1


def build_phrase_index(documents: DataFrame) -> DataFrame:
    """Store the word positions of every whole text, in blocks of documents.

    ``documents`` needs ``doc_id`` (integer) and ``text``; a null text has no
    words. One row for each block of about 4 MB of text: its documents, where
    each one's words start, the sorted hashes of its words, and each word's
    positions.
    """
    source = documents.select(F.col("doc_id").cast("long"), "text")
    return stored(source.mapInArrow(_indexed, INDEX_SCHEMA), "phrase-index")


class _Phrases:
    """Windows of the test texts, with the items that each belongs to."""

    def __init__(self, items: pa.Table, window: int):
        column = items["text"].combine_chunks()
        self.items = items["item_id"].to_pylist()
        self.owner, self.lengths, table = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, window), np.uint64)
        for _, offsets, data in text_chunks(column, 1 << 40):
            words = split_words(offsets, data, ALPHANUMERIC)
            n = np.where(words.counts > 0, np.maximum(words.counts - window, 0) + 1, 0)
            self.owner = np.repeat(np.arange(n.size), n)
            start = words.first[self.owner] + np.arange(self.owner.size) - np.repeat(np.cumsum(n) - n, n)
            self.lengths = np.minimum(words.counts[self.owner], window)
            padded = np.append(words.hashes, np.zeros(window, np.uint64))
            table = padded[start[:, None] + np.arange(window)]
            table[np.arange(window) >= self.lengths[:, None]] = 0
        self.words, places = np.unique(table, return_inverse=True)
        self.places = places.reshape(-1, window)


def _occurrences(phrases: _Phrases, words, lists, positions, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, start) of every match in a block."""
    if not words.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(words, phrases.words), words.size - 1)
    known = words[at] == phrases.words
    counts = np.where(known, np.diff(lists)[at], 0).astype(np.int64)
    width = phrases.places.shape[1]
    beyond = np.arange(width) >= phrases.lengths[:, None]
    frequency = np.where(beyond, np.iinfo(np.int64).max, counts[phrases.places])
    order = np.argsort(frequency, axis=1, kind="stable")
    rarest = np.take_along_axis(frequency, order[:, :1], 1)[:, 0]
    rarest = np.where(phrases.lengths > 0, rarest, 0)
    keys = np.repeat(np.arange(words.size, dtype=np.int64), np.diff(lists)) << 32 | positions
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    until = np.cumsum(rarest)
    cuts = np.searchsorted(until, np.arange(0, until[-1] if until.size else 0, CANDIDATES), side="right")
    for low, high in zip(cuts, np.append(cuts[1:], rarest.size)):
        # every position of the rarest word, shifted to the phrase's start
        own = rarest[low:high]
        phrase = np.repeat(np.arange(low, high), own)
        nth = np.arange(phrase.size) - np.repeat(np.cumsum(own) - own, own)
        term = at[phrases.places[phrase, order[phrase, 0]]]
        start = positions[lists[term] + nth] - order[phrase, 0]
        for k in range(1, width):
            live = k < phrases.lengths[phrase]
            word = order[phrase, k]
            term = at[phrases.places[phrase, word]]
            wanted = (term.astype(np.int64) << 32) + np.maximum(start + word - slop, 0)
            found = keys[np.minimum(np.searchsorted(keys, wanted), keys.size - 1)]
            fits = (found >= wanted) & (found <= (term.astype(np.int64) << 32) + start + word + slop)
            fits &= known[phrases.places[phrase, word]]
            keep = ~live | fits
            phrase, start = phrase[keep], start[keep]
        matches.append((phrase, start))
    phrase, start = (np.concatenate(side) for side in zip(*matches))
    return phrase, start


def _searched(items: pa.Table, window: int, slop: int):
    phrases = _Phrases(items, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column(1)[i].values
                first = batch.column(2)[i].values.to_numpy()
                words, lists, positions = (
                    np.frombuffer(batch.column(c)[i].as_buffer(), kind)
                    for c, kind in ((3, "<u8"), (4, "<i4"), (5, "<i4"))
                )
                phrase, start = _occurrences(phrases, words, lists, positions, slop)
                end = start + phrases.lengths[phrase]
                doc = np.searchsorted(first, start, side="right") - 1
                inside = (start >= 0) & (end <= first[np.minimum(doc + 1, first.size - 1)])
                matches = [[] for _ in range(len(ids))]
                for d, p, s, e in zip(doc[inside], phrase[inside], start[inside], end[inside]):
                    matches[d].append({"item_id": phrases.items[phrases.owner[p]], "start": s - first[d], "end": e - first[d]})
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column(0)[i].as_py()] * len(ids), pa.int64()),
                        pa.array(np.arange(len(ids))),
                        ids,
                        pa.array(np.diff(first).astype(np.int64)),
                        pa.array(matches, pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
                    ],
                    names=["block", "place", "doc_id", "n_words", "matches"],
                )

    return run


def find_phrases(index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Look up every window of ``window`` consecutive words of every item.

    ``items`` needs ``item_id`` and ``text``. An item of fewer words is one
    window; one without words has none. With ``slop`` 0 a match is the exact
    phrase; else each word may stand up to ``slop`` places from where the
    phrase has it. Returns one row for each indexed document: ``doc_id``,
    ``n_words`` and ``matches``, an array of (item_id as text, start, end) in
    words, end exclusive. Items go to the tasks in blocks of bounded size.
    """
    items = items.where("text is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / QUERY_BYTES))
    schema = (
        "block long, place long, doc_id long, n_words long, "
        "matches array<struct<item_id:string,start:long,end:long>>"
    )
    parts = [
        index.mapInArrow(
            _searched(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).toArrow(), window, slop), schema
        )
        for b in range(blocks)
    ]
    found = parts[0]
    if blocks > 1:
        for part in parts[1:]:
            found = found.union(part)
        found = found.groupBy("block", "place").agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("matches")).alias("matches"),
        )
    return found.select("doc_id", "n_words", "matches")


def words_covered(matches) -> F.Column:
    """Number of words inside any of an array of spans."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], m["end"])))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        spans,
        none,
        lambda seen, m: F.struct(
            (seen["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], seen["end"]))).alias("n"),
            F.greatest(seen["end"], m["end"]).alias("end"),
        ),
        lambda seen: seen["n"],
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a matching
    window) and ``item_ids`` (sorted), one row for each document.
    """
    found = find_phrases(build_phrase_index(documents), benchmark, window)
    return found.select(
        "doc_id",
        "n_words",
        words_covered("matches").alias("n_hit"),
        F.array_sort(F.array_distinct("matches.item_id")).alias("item_ids"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop the documents that hold a window of a benchmark item."""
    hit = stored(
        contamination(documents, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("hit_id")),
        "contaminated",
    )
    return documents.join(hit, documents["doc_id"] == hit["hit_id"], "left_anti")
