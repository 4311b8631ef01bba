"""Text probabilities from a log-bilinear language model.

The model predicts a word's class from the classes before it: frequent words
are classes of their own, all others share one by their last letters. Inside
a class, words have their smoothed share of the training text. Vectors are
trained by noise-contrastive estimation; scoring normalises over all classes
with batched matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.scratch import stored
from monthcast.llm.text import LOWER, NOT_BLANK, binary_column, split_words, text_chunks

SHARD_BYTES = 4 << 20
ENDINGS = 256
#: Frequent words that are classes of their own; the end of a text is one more.
FREQUENT = 255
CLASSES = FREQUENT + 1 + ENDINGS
END_CLASS = FREQUENT
CONTEXT = 3
DIMENSIONS = 24
BATCH = 512
NOISE = 32
#: The training words are dealt out to so many rounds; each is an example once.
ROUNDS = 2
RATE = 0.1

_SHARDS = (
    "shard long, doc_ids array<long>, train array<boolean>, first binary, places binary, "
    "words array<long>, endings array<int>, counts array<int>"
)


#: Places take most of a shard's room and shrink to less than half.
_CODEC = "zstd"


@dataclass
class Vocabulary:
    """Corpus counts: all training tokens and words, the frequent words in
    order of their hash, and words and tokens of each class of endings."""

    n_tokens: int
    n_words: int
    n_texts: int
    frequent: np.ndarray
    frequent_class: np.ndarray
    class_counts: np.ndarray
    class_sizes: np.ndarray

    def classes(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        own = END_CLASS + 1 + endings.astype(np.int64)
        if self.frequent.size:
            at = np.minimum(np.searchsorted(self.frequent, words), self.frequent.size - 1)
            own = np.where(self.frequent[at] == words, self.frequent_class[at], own)
        return own


def _by_class(classes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum of the vectors of each class."""
    places = classes.reshape(-1, 1) * DIMENSIONS + np.arange(DIMENSIONS)
    sums = np.bincount(places.ravel(), vectors.ravel(), CLASSES * DIMENSIONS)
    return sums.reshape(CLASSES, DIMENSIONS).astype(np.float32)


@dataclass
class LogBilinear:
    """Context vectors, how each place before the word weighs their
    dimensions, output vectors and biases."""

    context: np.ndarray
    weighing: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray) -> LogBilinear:
        rng = np.random.default_rng(1)
        vectors = lambda: rng.normal(0, 0.1, (CLASSES, DIMENSIONS)).astype(np.float32)
        return cls(vectors(), np.ones((CONTEXT, DIMENSIONS), np.float32), vectors(), np.log(shares).astype(np.float32))

    @property
    def parts(self) -> tuple[np.ndarray, ...]:
        return self.context, self.weighing, self.output, self.bias

    def packed(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.parts])

    def unpacked(self, values: np.ndarray) -> LogBilinear:
        cuts = np.cumsum([x.size for x in self.parts])[:-1]
        return LogBilinear(*(v.reshape(x.shape).copy() for v, x in zip(np.split(values, cuts), self.parts)))

    def predicted(self, before: np.ndarray) -> np.ndarray:
        return np.einsum("bcd,cd->bd", self.context[before], self.weighing)

    def log_share(self, before: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target after its context, over all classes.

        Contexts repeat, and each is normalised once.
        """
        _, one, place = np.unique(before @ CLASSES ** np.arange(CONTEXT), return_index=True, return_inverse=True)
        queries = np.empty((one.size, DIMENSIONS), np.float32)
        totals = np.empty(one.size, np.float32)
        outputs = np.column_stack([self.output, self.bias]).T
        longest, highest = np.linalg.norm(self.output, axis=1).max(), self.bias.max()
        for at in range(0, one.size, 2048):
            rows = slice(at, at + 2048)
            query = queries[rows] = self.predicted(before[one[rows]])
            scores = np.column_stack([query, np.ones(len(query), np.float32)]) @ outputs
            top = np.float32(0)
            # no score exceeds this bound, and mostly it is far from where exponentials overflow
            if np.linalg.norm(query, axis=1).max() * longest + highest > 80:
                top = scores.max(1)
                scores -= top[:, None]
            np.exp(scores, out=scores)
            totals[rows] = np.log(scores @ np.ones(CLASSES, np.float32)) + top
        own = self.bias[target] - totals[place]
        for at in range(0, target.size, 1 << 16):
            rows = slice(at, at + (1 << 16))
            own[rows] += np.einsum("bd,bd->b", queries[place[rows]], self.output[target[rows]])
        return own

    def train(self, before: np.ndarray, target: np.ndarray, shares: np.ndarray, seed: int) -> None:
        """One pass of noise-contrastive estimation, adaptive step sizes.

        Tells each word from ``NOISE`` draws of the classes' plain shares,
        which all examples of a batch have in common.
        """
        rng = np.random.default_rng(seed)
        squares = [np.full(x.shape, 1e-2, np.float32) for x in self.parts]
        log_noise = (np.log(shares) + np.log(NOISE)).astype(np.float32)
        order = rng.permutation(target.size)
        draws = rng.choice(CLASSES, (target.size // BATCH + 1, NOISE), p=shares)
        for step, at in enumerate(range(0, target.size, BATCH)):
            rows = order[at : at + BATCH]
            context, word, noise = before[rows], target[rows], draws[step]
            vectors = self.context[context]
            query = np.einsum("bcd,cd->bd", vectors, self.weighing)
            own = (query * self.output[word]).sum(1) + self.bias[word] - log_noise[word]
            other = query @ self.output[noise].T + self.bias[noise] - log_noise[noise]
            up = 1 / (1 + np.exp(np.clip(own, -30, 30)))
            down = -1 / (1 + np.exp(-np.clip(other, -30, 30)))
            pull = up[:, None] * self.output[word] + down @ self.output[noise]
            outputs = np.concatenate([word, noise])
            slopes = [
                _by_class(context, pull[:, None, :] * self.weighing),
                np.einsum("bcd,bd->cd", vectors, pull),
                _by_class(outputs, np.concatenate([up[:, None] * query, down.T @ query])),
                np.bincount(outputs, np.concatenate([up, down.sum(0)]), CLASSES).astype(np.float32),
            ]
            for part, square, slope in zip(self.parts, squares, slopes):
                slope /= rows.size
                square += slope**2
                part += RATE * slope / np.sqrt(square)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of texts as places in a list of their distinct words."""
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids, train = batch.column(0), batch.column(2)
        for rows, offsets, data in text_chunks(batch.column(1), SHARD_BYTES):
            words = split_words(offsets, data, NOT_BLANK)
            distinct, one, places = np.unique(words.hashes, return_index=True, return_inverse=True)
            last = LOWER[data[words.ends[one] - 1]].astype(np.int64)
            before = np.maximum(words.ends[one] - 2, words.starts[one])
            endings = (last * 31 + LOWER[data[before]] * 7) % ENDINGS
            learnt = np.repeat(train[rows].to_numpy(zero_copy_only=False), words.counts)
            counts = np.bincount(places[learnt], minlength=distinct.size)
            whole = lambda x, kind: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, kind))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int64()),
                    whole(ids[rows], pa.int64()),
                    whole(train[rows], pa.bool_()),
                    binary_column([words.first.astype("<i4").tobytes()]),
                    binary_column([pa.compress(places.astype("<i4").tobytes(), _CODEC, asbytes=True)]),
                    whole(distinct.view(np.int64), pa.int64()),
                    whole(endings.astype(np.int32), pa.int32()),
                    whole(counts.astype(np.int32), pa.int32()),
                ],
                names=["shard", "doc_ids", "train", "first", "places", "words", "endings", "counts"],
            )
            shard += 1


def _vocabulary(totals: DataFrame, n_texts: int) -> Vocabulary:
    """Counts over all training text; only class totals reach the driver."""
    seen = totals.where("total > 0")
    sums = seen.agg(F.sum("total"), F.count("*")).first()
    top = seen.orderBy(F.desc("total"), "word").limit(FREQUENT).select("word", "total", "ending").toPandas()
    counts, sizes = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for row in seen.groupBy("ending").agg(F.sum("total").alias("total"), F.count("*").alias("n")).collect():
        counts[END_CLASS + 1 + row.ending], sizes[END_CLASS + 1 + row.ending] = row.total, row.n
    np.subtract.at(counts, END_CLASS + 1 + top["ending"].to_numpy(np.int64), top["total"].to_numpy(np.int64))
    np.subtract.at(sizes, END_CLASS + 1 + top["ending"].to_numpy(np.int64), 1)
    counts[: len(top)] = top["total"]
    counts[END_CLASS] = n_texts
    frequent = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    return Vocabulary(
        (sums[0] or 0) + n_texts, sums[1] + (n_texts > 0), n_texts, frequent[order], order, counts, sizes
    )


class _Shard:
    """A shard's tokens in a row: each text's words, then its end."""

    def __init__(self, batch: pa.RecordBatch, i: int, classes: np.ndarray):
        column = lambda name: batch.column(batch.schema.get_field_index(name))[i]
        first = np.frombuffer(column("first").as_buffer(), "<i4")
        places = pa.decompress(column("places").as_buffer(), 4 * int(first[-1]), _CODEC)
        places = np.frombuffer(places, "<i4")
        self.doc_ids, self.train = column("doc_ids").values, column("train").values
        self.places = np.insert(places, first[1:], -1)
        self.text = np.repeat(np.arange(first.size - 1), np.diff(first) + 1)
        self.classes = np.append(classes, END_CLASS)[self.places]

    def before(self, at: np.ndarray) -> np.ndarray:
        """Classes of the tokens before each place; before a text stands an end."""
        back = at[:, None] - np.arange(1, CONTEXT + 1)
        inside, back = back >= 0, np.maximum(back, 0)
        inside &= self.text[back] == self.text[at][:, None]
        return np.where(inside, self.classes[back], END_CLASS)


def _trained(model: LogBilinear, vocabulary: Vocabulary, shares: np.ndarray, step: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, examples = model.unpacked(model.packed()), 0
        for batch in batches:
            for i in range(batch.num_rows):
                words, endings = (batch.column(batch.schema.get_field_index(c))[i].values for c in ("words", "endings"))
                classes = vocabulary.classes(words.to_numpy().view(np.uint64), endings.to_numpy())
                shard = _Shard(batch, i, classes)
                learnt = np.flatnonzero(shard.train.to_numpy(zero_copy_only=False)[shard.text])
                at = learnt[step::ROUNDS]
                own.train(shard.before(at), shard.classes[at], shares, step)
                examples += at.size
        yield pa.RecordBatch.from_arrays(
            [binary_column([(own.packed().astype(np.float64) * examples).tobytes()]), pa.array([examples])],
            names=["sums", "examples"],
        )

    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, examples = 0.0, 0
    for batch in batches:
        for sums, n in zip(batch.column(0), batch.column(1)):
            total, examples = total + np.frombuffer(sums.as_buffer()), examples + n.as_py()
    if examples:
        yield pa.RecordBatch.from_arrays([binary_column([total.tobytes()]), pa.array([examples])], names=["sums", "examples"])


def _fitted(shards: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Train on every task's shards and average the models, ``ROUNDS`` times."""
    shares = (vocabulary.class_counts + 1.0) / (vocabulary.class_counts + 1.0).sum()
    model = LogBilinear.start(shares)
    source = shards.select("shard", "doc_ids", "train", "first", "places", "words", "endings")
    for step in range(ROUNDS):
        sums = source.mapInArrow(_trained(model, vocabulary, shares, step), "sums binary, examples long")
        tasks = max(1, shards.rdd.getNumPartitions())
        while tasks > 1:  # add up in a tree, so no task gets more than 64 models
            tasks = -(-tasks // 64)
            sums = sums.repartition(tasks).mapInArrow(_added, "sums binary, examples long")
        mean = sums.where("examples > 0").first()
        if mean is None:
            break
        model = model.unpacked((np.frombuffer(mean.sums) / mean.examples).astype(np.float32))
    return model


def _scored(model: LogBilinear, vocabulary: Vocabulary):
    unit = vocabulary.n_tokens + vocabulary.n_words + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                totals, kinds = (
                    batch.column(batch.schema.get_field_index(c))[i].values.to_numpy() for c in ("totals", "classes")
                )
                shard = _Shard(batch, i, kinds)
                counts = np.append(totals, vocabulary.n_texts)[shard.places]
                classes = shard.classes
                share = (counts + 1) / (vocabulary.class_counts[classes] + vocabulary.class_sizes[classes] + 1)
                score = np.log(np.where(classes <= END_CLASS, 1.0, share))
                score += model.log_share(shard.before(np.arange(classes.size)), classes)
                n = len(shard.doc_ids)
                total = lambda values: np.bincount(shard.text, values, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        shard.doc_ids,
                        shard.train,
                        pa.array(np.bincount(shard.text, minlength=n)),
                        pa.array(total(counts > 0).astype(np.int64)),
                        pa.array(total(np.log10((counts + 1) / unit))),
                        pa.array(total(score) / np.log(10)),
                    ],
                    names=["doc_id", "train", "n_tokens", "n_known", "base_score", "score"],
                )

    return run


def text_log_probabilities(documents: DataFrame) -> DataFrame:
    """Train on the marked texts and score all of them.

    ``documents`` needs ``doc_id``, ``text`` and ``train`` (boolean; null
    counts as false). Words are lower case, split at blanks; each text closes
    with one end token, so null and empty texts have one token. Returns
    ``doc_id``, ``train``, ``n_tokens``, ``n_known`` (tokens seen in training
    text), ``train_tokens``, ``base_score`` (log10 of the smoothed single-word
    probability) and ``score`` (log10 probability by the model).
    """
    source = documents.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.col("train"), F.lit(False)).alias("train")
    )
    shards = stored(source.mapInArrow(_counted, _SHARDS), "words")
    entries = F.arrays_zip("words", "endings", "counts")
    words = shards.select("shard", F.posexplode(entries).alias("place", "entry")).select("shard", "place", "entry.*")
    totals = words.groupBy(F.col("words").alias("word")).agg(
        F.sum("counts").alias("total"), F.min("endings").alias("ending")
    )
    totals = stored(totals, "totals")
    n_texts = shards.agg(F.sum(F.size(F.filter("train", lambda x: x)))).first()[0] or 0
    vocabulary = _vocabulary(totals, n_texts)
    model = _fitted(shards, vocabulary)
    # each shard gets the totals and classes of its own words, in its own order
    named = documents.sparkSession.createDataFrame(
        list(zip(vocabulary.frequent.view(np.int64).tolist(), vocabulary.frequent_class.tolist())),
        "frequent long, own_class int",
    )
    kind = F.coalesce("own_class", F.col("ending") + END_CLASS + 1).cast("int").alias("kind")
    totals = totals.join(F.broadcast(named), F.col("word") == F.col("frequent"), "left").select("word", "total", kind)
    in_order = F.array_sort(F.collect_list(F.struct("place", "total", "kind")))
    own = (
        words.select("shard", "place", "words")
        .join(totals, F.col("words") == F.col("word"))
        .groupBy(F.col("shard").alias("own"))
        .agg(in_order.alias("found"))
        .select("own", F.col("found.total").alias("totals"), F.col("found.kind").alias("classes"))
    )
    complete = shards.select("shard", "doc_ids", "train", "first", "places").join(own, F.col("shard") == F.col("own"), "left")
    complete = complete.withColumns(
        {
            "totals": F.coalesce("totals", F.array().cast("array<long>")),
            "classes": F.coalesce("classes", F.array().cast("array<int>")),
        }
    )
    schema = "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double"
    return complete.mapInArrow(_scored(model, vocabulary), schema).withColumn(
        "train_tokens", F.lit(vocabulary.n_tokens).cast("long")
    )
