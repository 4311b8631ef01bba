"""Near-duplicate documents by order-sensitive min-hashing.

Each text is a sequence of k-mers (five consecutive words), labelled with
their occurrence number so that repeats count. A sketch draws the two k-mers
of least hash and keeps them in text order; texts that share most of their
k-mers in the same order share most sketches. Texts that meet in a sketch
are aligned, and links that hold are joined into classes. Where many texts
share a template and so their sketches, those with rare k-mers in common meet,
and at last all that share a common one and are in no class together.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.components import components
from monthcast.llm.scratch import stored
from monthcast.llm.text import NOT_BLANK, binary_column, mixed, split_words, text_chunks

K = 5
SKETCHES = 16
SIMILARITY = 0.8
#: Up to so many texts that meet are all compared with each other at once.
CROWD = 16

_STEP = np.uint64(0x9FB21C651E98DF25)
_LOW = np.uint64(0xFFFFFF)


def _occurrences(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """How often each value came before in its group."""
    keys = values ^ mixed(groups.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    new = np.ones(keys.size, bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    at = np.arange(keys.size)
    counts = np.empty(keys.size, np.uint64)
    counts[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return counts


def labelled_kmers(codes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's k-mers with their occurrence numbers.

    ``first`` holds where each text's words start in ``codes``. A text of
    fewer than k words has one k-mer, all its words. Returns the hashes and
    the text that each belongs to.
    """
    codes = codes.astype(np.uint64)
    counts = np.diff(first)
    text = np.repeat(np.arange(counts.size), counts)
    left = first[1:][text] - np.arange(codes.size)
    padded = np.concatenate([codes + np.uint64(1), np.zeros(k, np.uint64)])
    kmers = np.zeros(codes.size, np.uint64)
    for j in range(k):
        kmers = kmers * _STEP + np.where(left > j, padded[j : j + codes.size], np.uint64(0))
    whole = (left >= k) | (left == counts[text])
    kmers, text = mixed(kmers[whole]), text[whole]
    return mixed(kmers + _occurrences(kmers, text) * _STEP), text


def _sketches(kmers: np.ndarray, text: np.ndarray, n_texts: int, n: int) -> np.ndarray:
    """n keys for each text that has k-mers (rows of the others stay 0)."""
    out = np.zeros((n_texts, n), np.uint64)
    if not kmers.size:
        return out
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    single = np.diff(np.append(starts, kmers.size)) == 1
    place = np.arange(kmers.size, dtype=np.uint64)
    factors = np.random.default_rng(7).integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1)
    for j, factor in enumerate(factors):
        drawn = ((kmers * factor) & ~_LOW) | place
        one = np.minimum.reduceat(drawn, starts) & _LOW
        drawn[one] = ~np.uint64(0)
        two = np.where(single, one, np.minimum.reduceat(drawn, starts) & _LOW)
        ordered = kmers[np.minimum(one, two)] * _STEP + kmers[np.maximum(one, two)]
        out[text[starts], j] = mixed(ordered + np.uint64(j))
    return out


def _described(k: int, n_sketches: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column(0), batch.column(1)
            for rows, offsets, data in text_chunks(column):
                words = split_words(offsets, data, NOT_BLANK)
                # whole hashes decide which texts meet, so different short texts never do
                kmers, text = labelled_kmers(words.hashes, words.first, k)
                codes = (words.hashes >> np.uint64(32)).astype("<u4")
                n = offsets.size - 1
                keys = _sketches(kmers, text, n, n_sketches)
                raw = data.tobytes()
                present = column[rows].is_valid().to_pylist()
                spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), present)
                digests = [hashlib.blake2b(raw[a:b], digest_size=16).digest() if p else None for a, b, p in spans]
                bounds = words.first.tolist()
                full = words.counts > 0
                lengths = np.concatenate([[0], np.cumsum(full * n_sketches)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids[rows],
                        binary_column(digests),
                        binary_column([codes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]),
                        pa.ListArray.from_arrays(lengths, pa.array(keys[full].ravel().view(np.int64))),
                    ],
                    names=["id", "digest", "words", "sketches"],
                )

    return run


def longest_chain(places: np.ndarray) -> int:
    """Length of the longest strictly rising subsequence."""
    if places.size < 2 or (places[1:] > places[:-1]).all():
        return int(places.size)
    tails: list[int] = []
    for x in places.tolist():
        at = bisect_left(tails, x)
        tails[at : at + 1] = [x]
    return len(tails)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of labelled k-mers that two texts have in common, in order.

    Aligns the k-mers along a band around the diagonal. Texts of similarity
    ``least`` leave so few k-mers unmatched that no matched one lies outside
    the band, so the band costs no link.
    """
    band = (1 / least - 1) * min(a.size, b.size)
    if abs(a.size - b.size) > band:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    at_a, at_b = at_a[near], at_b[near]
    common = longest_chain(at_b[np.argsort(at_a)])
    return common / max(1, a.size + b.size - common)


def _stored_kmers(words: bytes, k: int) -> np.ndarray:
    codes = np.frombuffer(words, "<u4")
    return labelled_kmers(codes, np.array([0, codes.size]), k)[0]


def _listed_kmers(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                kmers = _stored_kmers(words.as_py(), k)
                columns = [np.full(kmers.size, one), kmers.view(np.int64), np.full(kmers.size, kmers.size)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "key", "size"])

    return run


def _verified(k: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hubs: dict[int, np.ndarray] = {}
            kept = []
            columns = [batch.column(i) for i in range(4)]
            for i in range(batch.num_rows):
                hub, other, hub_words, other_words = (c[i].as_py() for c in columns)
                if hub not in hubs:
                    if len(hubs) > 500:
                        hubs.clear()
                    hubs[hub] = _stored_kmers(hub_words, k)
                if aligned_similarity(hubs[hub], _stored_kmers(other_words, k), least) >= least:
                    kept.append((hub, other))
            u, v = zip(*kept) if kept else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows up to three apart that agree in their first two keys."""
    held = np.zeros((0, 3), np.int64)
    for batch in batches:
        rows = np.vstack([held, np.column_stack([batch.column(i).to_numpy() for i in range(3)])])
        pairs = []
        for apart in (1, 2, 3):
            a, b = rows[:-apart], rows[apart:]
            same = (a[:, :2] == b[:, :2]).all(1) & (a[:, 2] != b[:, 2])
            same &= np.arange(apart, len(rows)) >= len(held)
            pairs.append(np.sort(np.column_stack([a[same, 2], b[same, 2]]), axis=1))
        held = rows[-3:]
        found = np.unique(np.vstack(pairs), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["hub", "other"])


def _all_pairs(meetings: DataFrame) -> DataFrame:
    """Every two ids that share a key."""
    other = meetings.select(F.col("key").alias("other_key"), F.col("id").alias("other"))
    pairs = meetings.join(other, (F.col("key") == F.col("other_key")) & (F.col("id") < F.col("other")))
    return pairs.select(F.col("id").alias("hub"), "other")


def _rarest_kmers(texts: DataFrame, k: int, least: float) -> DataFrame:
    """The rarest k-mers of each text, one of which any two similar texts share.

    Two texts of similarity ``least`` each lack at most a share of
    1 - ``least`` of their k-mers in the other. So with all k-mers in one
    order, rare ones first, the first that they share comes within that share
    and one more in both. Returns ``id``, ``size`` (the text's k-mers),
    ``left`` (those from this one on in the order), ``n`` (the k-mer's texts)
    and ``key``.
    """
    kmers = stored(texts.select("id", "words").mapInArrow(_listed_kmers(k), "id long, key long, size long"), "kmers")
    counts = stored(kmers.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "kmer-counts")
    # k-mers of one text only come first in the order, but nothing meets there
    alone = F.col("size") - F.size("ranked")
    first = F.floor(F.col("size") * (1 - least) + 1e-6) + 1 - alone
    rarest = (
        kmers.join(counts, "key")
        .groupBy("id", "size")
        .agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("ranked"))
        .select(
            "id", "size", alone.alias("alone"),
            F.posexplode(F.slice("ranked", 1, F.greatest(first, F.lit(0)).cast("int"))).alias("place", "kmer"),
        )
        .select("id", "size", (F.col("size") - F.col("alone") - F.col("place")).alias("left"), "kmer.*")
    )
    return stored(rarest, "rare-kmers")


def _by_rare_kmers(rarest: DataFrame) -> DataFrame:
    """Pairs (hub, other) of texts that share one of their rarest k-mers.

    Texts that meet in a rare k-mer are all compared. Those that share only
    common ones differ in the rest; the shortest of them has the least of
    that, so it is closest to all and is their hub.
    """
    common = rarest.where(F.col("n") > CROWD)
    hubs = stored(common.groupBy("key").agg(F.min_by("id", F.struct("size", "id")).alias("hub")), "kmer-hubs")
    by_hub = common.join(hubs, "key").where("id <> hub").select("hub", F.col("id").alias("other"))
    return _all_pairs(rarest.where(F.col("n") <= CROWD).select("key", "id")).union(by_hub)


def _still_apart(rarest: DataFrame, links: DataFrame, least: float) -> DataFrame:
    """Pairs of texts that share a common k-mer but no class so far.

    In each crowd, the texts outside its largest class are paired with all
    texts of other classes that can be similar if this k-mer is the first
    that they share: at most the k-mers from it on are common to both. Texts
    of one class need no further link, so no class is missed.
    """
    common = rarest.where(F.col("n") > CROWD).select("key", "id", "size", "left")
    classes = components(links)
    common = common.join(classes, F.col("id") == F.col("node"), "left")
    common = common.withColumn("class", F.coalesce("component", "id")).drop("node", "component")
    common = stored(common, "crowds")
    sizes = common.groupBy("key", "class").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("n"))
    split = stored(largest.where("n > 1").select("key", "largest"), "split-crowds")
    outside = common.join(split, "key").where(F.col("class") != F.col("largest")).select(
        "key", "largest", *[F.col(c).alias(f"hub_{c}") for c in ("id", "size", "left", "class")]
    )
    most = F.least("left", "hub_left")
    fits = most * (1 + least) >= least * (F.col("size") + F.col("hub_size")) - 1e-6
    # two texts outside the largest class meet twice, from either side
    once = (F.col("class") == F.col("largest")) | (F.col("hub_id") < F.col("id"))
    pairs = outside.join(common, "key").where((F.col("class") != F.col("hub_class")) & fits & once)
    return pairs.select(F.least("hub_id", "id").alias("hub"), F.greatest("hub_id", "id").alias("other")).distinct()


def _candidates(texts: DataFrame, n_sketches: int, k: int, least: float) -> tuple[DataFrame, DataFrame]:
    """Pairs (hub, other) that meet in a sketch, linear in the texts.

    Up to ``CROWD`` texts in a bucket are all paired. In a larger one, every
    text is paired with one hub, the text that meets most others over all its
    buckets: among variants of one text that is the text itself, which each
    variant is closest to. Where a bucket gathers texts that share just a
    template, its hub may be a stranger. So texts of large buckets also meet
    by their rare k-mers, and are sorted by several sketches in a row and
    paired with their neighbours, which agree in the most sketches.

    Also returns the rarest k-mers of the texts in large buckets, by which
    :func:`_still_apart` finds the pairs that this misses.
    """
    texts = texts.where(F.size("sketches") > 0)
    keys = texts.select("id", F.explode("sketches").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keys.join(sizes, "key"), "buckets")
    together = _all_pairs(shared.where(F.col("n") <= CROWD).select("key", "id"))
    large = shared.where(F.col("n") > CROWD)
    met = stored(large.groupBy("id").agg(F.sum("n").alias("met")), "met")
    large = large.select("key", "id").join(met, "id")
    hubs = large.groupBy("key").agg(F.min_by("id", F.struct(-F.col("met"), "id")).alias("hub"))
    by_hub = large.join(hubs, "key").where("id <> hub").select("hub", F.col("id").alias("other"))

    runs = [
        F.struct(*(F.col("sketches")[(i + j * stride) % n_sketches].alias(f"k{j}") for j in range(4)))
        for stride in (1, 3)
        for i in range(n_sketches)
    ]
    order = ["k0", "k1", "k2", "k3", "id"]
    crowded = texts.join(met.select("id"), "id", "left_semi")
    in_a_row = crowded.select("id", F.explode(F.array(*runs)).alias("run")).select("run.*", "id")
    in_a_row = in_a_row.repartitionByRange(*order).sortWithinPartitions(*order).select("k0", "k1", "id")
    in_a_row = in_a_row.mapInArrow(_neighbours, "hub long, other long")
    rarest = _rarest_kmers(crowded, k, least)
    pairs = together.union(by_hub).union(in_a_row).union(_by_rare_kmers(rarest))
    # a pair may be found from both of its sides
    one_way = pairs.groupBy(F.least("hub", "other"), F.greatest("hub", "other"))
    return one_way.agg(F.min(F.struct("hub", "other")).alias("pair")).select("pair.*"), rarest


def near_duplicate_classes(
    documents: DataFrame,
    k: int = K,
    n_sketches: int = SKETCHES,
    least_similarity: float = SIMILARITY,
) -> DataFrame:
    """Put every document in a class of near-duplicates.

    ``documents`` needs ``doc_id`` (integer) and ``text``. Returns ``doc_id``,
    ``class_id`` (the least doc_id of the class) and ``n_links`` (verified
    links between this text and different ones), one row for each doc_id.
    Among many copies of one text, ``n_links`` counts the links that were
    needed to join them, not every pair.

    Equal texts are one class, empty ones too; only the least id of equal
    texts takes part in the search. Texts without words match nothing else.
    Documents with a null text, and those that match nothing, are classes of
    their own. Rows that share a doc_id are one document: their texts' classes
    join. Rows without a doc_id are left out.
    """
    schema = "id long, digest binary, words binary, sketches array<long>"
    source = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    texts = stored(source.mapInArrow(_described(k, n_sketches), schema), "texts")
    # stored first: the join can then split a text that very many documents share
    equal = stored(texts.where("digest is not null").groupBy("digest").agg(F.min("id").alias("least")), "distinct")
    equal = stored(texts.select("id", "digest").join(equal, "digest").select("id", "least").distinct(), "equal")
    heads = texts.join(equal.where("id = least").select("id"), "id", "left_semi")
    pairs, rarest = _candidates(heads.select("id", "words", "sketches"), n_sketches, k, least_similarity)

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = (
            pairs.join(texts.select(F.col("id").alias("hub"), F.col("words").alias("hub_words")), "hub")
            .join(texts.select(F.col("id").alias("other"), F.col("words").alias("other_words")), "other")
            .select("hub", "other", "hub_words", "other_words")
        )
        return stored(pairs.mapInArrow(_verified(k, least_similarity), "u long, v long"), "similar")

    links = similar(pairs)
    if not rarest.where(F.col("n") > CROWD).isEmpty():
        # a pair compared before was not similar, and isn't now
        links = links.union(similar(_still_apart(rarest, links, least_similarity)))
    classes = components(links.union(equal.select("id", "least")))
    degree = links.union(links.select("v", "u")).groupBy(F.col("u").alias("id")).agg(F.count("*").alias("n_links"))
    return (
        texts.select("id")
        .distinct()
        .join(classes, F.col("id") == F.col("node"), "left")
        .join(degree, "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.coalesce("component", "id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


def without_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """Keep one document of each class, the one of least doc_id.

    Rows without a doc_id stay: nothing is known to repeat them.
    """
    classes = near_duplicate_classes(documents, **settings)
    extra = stored(classes.where("doc_id <> class_id").select(F.col("doc_id").alias("repeated_id")), "repeated")
    return documents.join(extra, documents["doc_id"] == extra["repeated_id"], "left_anti")
