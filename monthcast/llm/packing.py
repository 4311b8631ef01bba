"""Packing of token sequences: whole documents, as few sequences as possible.

How documents fit together depends on their lengths alone, and there are at
most as many lengths as a sequence has places. So Spark encodes the documents
and counts their lengths, the plan is made from those counts in the same time
for any number of documents, and Spark then gives every document its place.

The plan is a branch-and-bound search by bin completion: take the largest
length left, list the ways to fill the rest of its sequence that no other way
dominates, and follow them one by one, as often each as the counts allow. A
best-fit packing is the solution to beat, and branches whose lower bound
can't beat it are cut.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.bpe import END, WordEncoder
from monthcast.llm.scratch import stored
from monthcast.llm.text import binary_column, give_back_memory, kept_in_process, text_chunks

CAPACITY = 4096
END_ID = 1

#: Effort of the search: sequences it may fill in all, ways to fill one, and
#: steps to list those ways. The best packing found so far stands when it ends.
MAX_NODES = 20_000
MAX_FILLINGS = 12
MAX_STEPS = 200

#: Lengths and how often each occurs in a sequence.
Filling = tuple[tuple[int, int], ...]
#: Fillings and how many sequences each makes.
Plan = list[tuple[Filling, int]]


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    For every threshold: pieces above half the capacity need a sequence each,
    and those from the threshold up to half must go into what is left beside
    them, where not even a piece of the threshold's length is too much.
    """
    if not counts:
        return 0
    lengths = np.array(sorted(counts), np.int64)
    times = np.array([counts[n] for n in lengths.tolist()], np.int64)
    number = np.concatenate([[0], np.cumsum(times)])
    total = np.concatenate([[0], np.cumsum(times * lengths)])
    half = np.searchsorted(lengths, capacity // 2, side="right")
    small = np.arange(half + 1)
    threshold = np.append(lengths[:half], capacity // 2 + 1)
    large = np.searchsorted(lengths, capacity - threshold, side="right")
    large = np.maximum(large, half)
    beside = (number[large] - number[half]) * capacity - (total[large] - total[half])
    more = -(-(total[half] - total[small] - beside) // capacity)
    return int((number[-1] - number[half] + np.maximum(more, 0)).max())


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Longest pieces first, each into the fullest sequence that has room."""
    room: dict[int, list[tuple[Filling, int]]] = {}
    done: Plan = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        fitting = iter(sorted(r for r in room if r >= length))
        while left:
            size = next(fitting, None)
            sequences = room.pop(size) if size else [((), left)]
            size = size or capacity
            while sequences and left:
                filling, times = sequences.pop()
                each = min(size // length, left)
                used = min(times, left // each)
                if used < times and filling:
                    sequences.append((filling, times - used))
                left -= used * each
                filled, rest = (*filling, (length, each)), size - each * length
                if rest:
                    room.setdefault(rest, []).append((filled, used))
                else:
                    done.append((filled, used))
            if sequences:
                room.setdefault(size, []).extend(sequences)
    return done + [filled for group in room.values() for filled in group]


def _dominated(filling: Filling, waste: int, counts: dict[int, int], lengths: list[int]) -> bool:
    """Whether a longer piece that is left out could stand in for one or two
    pieces of the filling: the shorter ones are easier to place elsewhere."""
    used_up = [n for n, times in filling if times == counts[n]]
    pieces = [n for n, times in filling for _ in range(min(times, 2))][:8]
    for size in (1, 2):
        for few in combinations(pieces, size):
            low, high = sum(few) + (size == 1), sum(few) + waste
            between = bisect_right(lengths, high) - bisect_left(lengths, low)
            if between > sum(low <= n <= high for n in used_up):
                return True
    return False


def fillings(counts: dict[int, int], room: int) -> list[Filling]:
    """Ways to fill ``room``, fullest first, without those that others dominate."""
    if counts.get(room):
        return [((room, 1),)]
    lengths = sorted(n for n, times in counts.items() if times and n <= room)
    found: list[tuple[int, Filling]] = []
    # each entry: how many of the lengths are open, room left, filling, shortest piece left out
    todo: list[tuple[int, int, Filling, int]] = [(len(lengths), room, (), room + 1)]
    for _ in range(MAX_STEPS):
        if not todo or len(found) == MAX_FILLINGS:
            break
        open_lengths, left, filling, least_out = todo.pop()
        open_lengths = min(open_lengths, bisect_right(lengths, left))
        if not open_lengths:
            # a piece that was left out must not fit into what remains
            if left < least_out and not _dominated(filling, left, counts, lengths):
                found.append((left, filling))
            continue
        length = lengths[open_lengths - 1]
        for each in range(min(counts[length], left // length) + 1):
            out = min(least_out, length) if each < counts[length] else least_out
            more = (*filling, (length, each)) if each else filling
            todo.append((open_lengths - 1, left - each * length, more, out))
    # the effort may end before any is found
    return [f for _, f in sorted(found, key=lambda x: x[0])] or [best_fit_into(counts, lengths, room)]


def best_fit_into(counts: dict[int, int], lengths: list[int], room: int) -> Filling:
    """Longest pieces first, as many as fit."""
    filling = []
    for length in reversed(lengths):
        each = min(counts[length], room // length)
        if each:
            filling.append((length, each))
            room -= each * length
    return tuple(filling)


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Fill as few sequences as the search finds with pieces of these lengths."""
    counts = {n: times for n, times in counts.items() if times}
    best = best_fit(counts, capacity)
    fewest, bound = sum(times for _, times in best), least_sequences(counts, capacity)
    # each entry: pieces left, sequences so far, a filling, how often to use it, and those before it
    todo: list[tuple] = [(counts, 0, (), 0, None)]
    for _ in range(MAX_NODES):
        if not todo or fewest == bound:
            break
        left, sequences, filling, times, before = todo.pop()
        if filling:
            left = left | {n: left[n] - each * times for n, each in filling}
            left = {n: number for n, number in left.items() if number}
            sequences, before = sequences + times, (filling, times, before)
        if not left:
            if sequences < fewest:
                fewest, best = sequences, []
                while before:
                    best.append(before[:2])
                    before = before[2]
            continue
        if sequences + least_sequences(left, capacity) >= fewest:
            continue
        largest = max(left)
        beside = fillings(left | {largest: left[largest] - 1}, capacity - largest)
        for filling in reversed(beside):
            whole = dict(filling)
            whole[largest] = whole.get(largest, 0) + 1
            most = min(left[n] // each for n, each in whole.items())
            # as often as it goes; once only is the other way, tried later
            for times in sorted({1, most}):
                todo.append((left, sequences, tuple(whole.items()), times, before))
    return best


class RankEncoder(WordEncoder):
    """Encodes words by the ranks of their tokens, many words in one call.

    A token's rank is the place of the merge that makes it. Needs a
    vocabulary in which every token is made by one merge.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)

        def spelled(token: str) -> bytes:
            # words hold no line ends, so one can close them
            return (token.removesuffix(END) + "\n" if token.endswith(END) else token).encode()

        letters = sorted(self.letters.values())
        order = [bytes([b]) for b in range(256)]
        order += [x.encode() for x in letters if len(x.encode()) > 1] + [spelled(x + END) for x in letters]
        order += [spelled(self.tokens[i]) for i in self.halves]
        ranks = {token: rank for rank, token in enumerate(order)}
        self.by_rank = np.zeros(len(order), "<u4")
        for token, i in self.ids.items():
            if spelled(token) in ranks:
                self.by_rank[ranks[spelled(token)]] = i
        self.closes = np.array([t.endswith(END) for t in self.tokens])
        self.ranked = tiktoken.Encoding("words", pat_str="[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        if not words:
            return {}
        ids = self.by_rank[self.ranked.encode_ordinary("\n".join(words) + "\n")]
        ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
        packed = ids.tobytes()
        return {word: packed[a:b] for word, a, b in zip(words, [0, *ends], ends)}


def _pieces(documents: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Token ids of every document, cut where they exceed the capacity.

    ``nth`` numbers the pieces of one length within their ``part``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())
    name = f"ranks_{abs(hash(tokenizer_file))}"
    end = np.uint32(END_ID).tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "token_ids", "part", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_process(name, lambda: RankEncoder(content.value))
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for rows, _, _ in text_chunks(batch.column(1)):
                ids = encoder.encode_batch([t or "" for t in batch.column(1)[rows].to_pylist()])
                row, piece, nth, cut = [], [], [], []
                for n, tokens in enumerate(ids):
                    tokens += end
                    for i, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        cut.append(tokens[at : at + 4 * capacity])
                        row.append(n)
                        piece.append(i)
                        nth.append(seen[len(cut[-1]) // 4])
                        seen[len(cut[-1]) // 4] += 1
                piece = np.array(piece, np.int32)
                columns = [piece, piece.astype(np.int64) * capacity, np.array([len(c) // 4 for c in cut], np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[rows].take(pa.array(row)),
                        *map(pa.array, columns),
                        pa.array([zlib.crc32(c) for c in cut], pa.int64()),
                        binary_column(cut),
                        pa.array([part] * len(cut), pa.int32()),
                        pa.array(nth, pa.int64()),
                    ],
                    names=names,
                )
        encoder.forget()
        give_back_memory()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, token_ids binary, part int, nth long"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _places(plan: Plan):
    """A column function: sequence and offset of the nth piece of a length."""
    rows, given, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length, each in filling:
            nth = given.get(length, 0)
            rows.append((length << 44 | nth, nth, each, sequence, offset))
            given[length] = nth + each * times
            offset += each * length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        length, nth = length.to_numpy(), nth.to_numpy()
        row = table[np.searchsorted(table[:, 0], length << 44 | nth, side="right") - 1]
        which, within = np.divmod(nth - row[:, 1], row[:, 2])
        return pd.DataFrame({"sequence_id": row[:, 3] + which, "offset": row[:, 4] + within * length})

    return place


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document's token ids into sequences of at most ``capacity``.

    Each document is its ids and an end id. Only longer ones are cut, into
    pieces of the full capacity and a last one that may be shorter. Returns a
    row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (unsigned), ``token_ids``
    (little-endian 32-bit numbers), ``sequence_id`` and ``offset``, its place
    in that sequence; sequences have no gaps. A text that is null or empty is an end id alone.
    Repeated ids and texts are documents of their own; other columns are left
    out.
    """
    pieces = stored(_pieces(documents, tokenizer_file, capacity), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("number"))
    lengths = {r.length: r.number for r in counts.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    place = _places(plan_packing(lengths, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("number").over(earlier), F.lit(0)).alias("before"))
    return (
        pieces.join(before, ["part", "length"])
        .withColumn("place", place("length", F.col("before") + F.col("nth")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "token_ids", "place.sequence_id", "place.offset")
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and the ``token_ids`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, piece: F.concat(ids, piece["token_ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("token_ids"))
