"""Alignment of the tokens that two tokenizers cut the same texts into.

A byte-level BPE (A) and a sentencepiece model (B) each cut the bytes of a
text. Where tokens of both end, a group of A tokens and a group of B tokens
spell the same bytes. Tokens whose byte ranges overlap are linked, and the
corpus-wide counts of linked ids tell which A id goes with which B id.

The ends of both cuts are merged along a merge path: diagonals of the grid of
A ends by B ends divide the merge into pieces of equal work, and a binary
search finds where the path crosses each diagonal. All pieces then advance
together, one end a step.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.bpe import _byte_letters
from monthcast.llm.scratch import stored
from monthcast.llm.text import binary_column, kept_in_process, text_chunks

#: Text whose tokens are stored together, as one row.
SLICE_BYTES = 2 << 20
#: Ends that each piece of a merge takes.
PIECE = 256

#: How byte-level BPE vocabularies of this kind split a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Overlaps:
    """Linked tokens of two cuts in text order, and where their groups end."""

    a: np.ndarray
    b: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray


def merge_path(a_ends: np.ndarray, b_ends: np.ndarray) -> Overlaps:
    """Merge two ascending lists of token ends that have the same last end.

    Returns the numbers of the tokens that overlap, one entry a pair, and for
    every common end how many tokens of each list lie before it.
    """
    total = a_ends.size + b_ends.size
    beyond = np.full(PIECE + 1, np.iinfo(np.int64).max)
    a_ends, b_ends = np.concatenate([a_ends, beyond]), np.concatenate([b_ends, beyond])
    diagonals = np.arange(0, total, PIECE)
    low = np.maximum(0, diagonals - (b_ends.size - beyond.size))
    high = np.minimum(diagonals, a_ends.size - beyond.size)
    while (is_open := low < high).any():
        middle = (low + high) >> 1
        earlier = a_ends[middle] <= b_ends[diagonals - 1 - middle]
        low = np.where(is_open & earlier, middle + 1, low)
        high = np.where(is_open & ~earlier, middle, high)
    i, j = low, diagonals - low
    a, b = (np.empty((PIECE, diagonals.size), np.int64) for _ in range(2))
    common = np.empty(a.shape, bool)
    before = np.where(i > 0, a_ends[i - 1], -1)
    for step in range(PIECE):
        end_a, end_b = a_ends[i], b_ends[j]
        from_a = end_a <= end_b
        a[step], b[step], common[step] = i, j, ~from_a & (end_b == before)
        before = np.where(from_a, end_a, before)
        i, j = i + from_a, j + ~from_a
    # a group may start in one piece and end in another: its ends lie in order over all pieces
    a, b, common = (x.T.ravel()[:total] for x in (a, b, common))
    return Overlaps(a[~common], b[~common], a[common], b[common] + 1)


def _byte_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of every id of a byte-level BPE vocabulary."""
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    byte = {letter: b for b, letter in enumerate(_byte_letters())}
    tokens = [b""] * (1 + max(vocabulary.values()))
    for token, i in vocabulary.items():
        if set(token) <= byte.keys():
            tokens[i] = bytes([byte[letter] for letter in token])
    return tokens


class _Tokenizers:
    """Both tokenizers, and the bytes of their tokens.

    The byte-level ids are merge ranks: an id is smaller than those that are
    made from it later. Merging by rank then gives the same ids as the
    tokenizer file's list of merges, several times faster.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        spec = json.loads(tokenizer_json)
        self.a_tokens = _byte_tokens(tokenizer_json)
        special = {t["id"] for t in spec["added_tokens"]}
        ranks = {token: i for i, token in enumerate(self.a_tokens) if token and i not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_tokens = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in x]) for x in (self.a_tokens, self.b_tokens))
        self.listing = _listing(max(len(self.a_tokens), len(self.b_tokens)))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both; none where a cut doesn't spell the text."""
        spelled = (" " + text).encode()
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        for ids, tokens in ((a, self.a_tokens), (b, self.b_tokens)):
            if not text or b"".join(map(tokens.__getitem__, ids)) != spelled:
                a = b = []
        return np.array(a, np.int32), np.array(b, np.int32)


def _one_list(values: pa.Array) -> pa.ListArray:
    """A column with one row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _listing(tokens: int) -> list[str]:
    """Every id as text, once with each mark that can follow it."""
    return [f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(tokens)]


def _group_texts(a: np.ndarray, b: np.ndarray, found: Overlaps, a_first: np.ndarray, b_first: np.ndarray,
                 listing: list[str]) -> list[str]:
    """The groups of each text: ``a,a|b;a|b,b``."""
    width = len(listing) // 4
    codes = np.empty(a.size + b.size, np.int64)
    a, b = a.copy(), b.copy()
    a[found.a_groups - 1] += width
    b[found.b_groups - 1] += 2 * width
    b[b_first[1:][np.diff(b_first) > 0] - 1] += width
    # within a group, its A tokens come first
    starts = np.concatenate([[0], found.b_groups[:-1]])[: found.b_groups.size]
    codes[np.arange(a.size) + np.repeat(starts, np.diff(found.a_groups, prepend=0))] = a
    codes[np.arange(b.size) + np.repeat(found.a_groups, np.diff(found.b_groups, prepend=0))] = b
    parts = list(map(listing.__getitem__, codes.tolist()))
    first = (a_first + b_first).tolist()
    return ["".join(parts[x:y]) for x, y in zip(first, first[1:])]


def _firsts(sizes: list[int]) -> np.ndarray:
    """Where each part begins, and the end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _compressed(numbers: np.ndarray) -> pa.Array:
    packed = pa.compress(numbers.astype("<i8").tobytes(), codec="zstd", asbytes=True)
    return binary_column([packed])


def _numbers(packed: pa.Scalar, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed.as_buffer(), decompressed_size=8 * n, codec="zstd"), "<i8")


def align_tokenizers(
    documents: DataFrame,
    byte_bpe_file: str,
    piece_file: str,
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Align the tokens of two tokenizers over every whole text.

    ``byte_bpe_file`` is a byte-level BPE in a tokenizers file whose ids
    follow its merges, ``piece_file`` a sentencepiece model that puts a space
    before each text; both cut that space and the text. Special tokens are not
    added, and their names in a text are plain text.

    Returns one row for each row of ``documents``:

    * ``doc_id``;
    * ``n_a``, ``n_b``: tokens; ``n_groups``: places where tokens of both end;
    * ``n_links``: pairs of tokens that share bytes;
    * ``groups``: ids of each group, as ``a1,a2|b1;a3|b2,b3``. These texts
      are longer than the documents; ``keep_groups`` says what to keep of
      them, such as a digest;
    * ``n_best``: links whose pair of ids is linked as often, in all texts, as
      any pair with the same B id; ``count_sum``: those numbers of links,
      summed over the text's links.

    A text that is null or empty, or that one of the tokenizers changes before
    it cuts it, has no tokens: its numbers are 0 and ``groups`` is empty.
    Repeated ids and texts are rows of their own.
    """
    with open(byte_bpe_file, encoding="utf-8") as file:
        a_content = file.read()
    with open(piece_file, "rb") as file:
        b_content = file.read()
    content = documents.sparkSession.sparkContext.broadcast((a_content, b_content))
    name = f"tokenizers_{abs(hash((byte_bpe_file, piece_file)))}"
    measures = ["n_a", "n_b", "n_groups", "n_links"]
    names = ["slice", "doc_ids", *measures, "groups", "pairs", "times", "links", "repeats", "n_repeats"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = kept_in_process(name, lambda: _Tokenizers(*content.value))
        slice_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, _, _ in text_chunks(batch.column(1), SLICE_BYTES):
                a, b = zip(*(both.encode(t or "") for t in batch.column(1)[rows].to_pylist()))
                a_first, b_first = (_firsts([x.size for x in side]) for side in (a, b))
                a, b = (np.concatenate(side).astype(np.int64) for side in (a, b))
                found = merge_path(np.cumsum(both.a_lengths[a]), np.cumsum(both.b_lengths[b]))
                groups = _group_texts(a, b, found, a_first, b_first, both.listing)
                pairs, link, times = np.unique(b[found.b] << 32 | a[found.a], return_inverse=True, return_counts=True)
                firsts = np.searchsorted(found.a, a_first)
                # each text's links, in the order of their pairs: small steps
                owner = np.repeat(np.arange(len(groups)), np.diff(firsts))
                links, repeats = np.unique(owner * max(pairs.size, 1) + link, return_counts=True)
                sizes = [a_first, b_first, np.searchsorted(found.a_groups, a_first, side="right"), firsts]
                lists = [*(pa.array(np.diff(x)) for x in sizes), pa.array(groups, pa.string()), pa.array(pairs), pa.array(times)]
                columns = [pa.array([slice_id]), *map(_one_list, [batch.column(0)[rows], *lists])]
                columns += [_compressed(np.diff(links, prepend=0)), _compressed(repeats), pa.array([repeats.size])]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                slice_id += 1

    id_type = documents.schema["doc_id"].dataType.simpleString()
    types = ["long", f"array<{id_type}>", *["array<long>"] * 4, "array<string>", *["array<long>"] * 2, "binary", "binary", "long"]
    slices = documents.select("doc_id", "text").mapInArrow(encode, ", ".join(map(" ".join, zip(names, types))))
    slices = stored(slices.withColumn("groups", F.transform("groups", keep_groups)), "aligned")

    linked = slices.select("slice", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    linked = linked.select("slice", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = linked.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.shiftright("pair", 32))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = linked.join(counts, "pair").groupBy("slice")
    known = known.agg(F.sort_array(F.collect_list(F.struct("pair", "count", "best"))).alias("known"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts, links, repeats, n, count, best = (batch.column(c)[row] for c in range(6))
                texts, n = texts.values, n.as_py()
                sums = [np.zeros(len(texts), np.int64)] * 2
                if n:
                    owner, link = np.divmod(np.cumsum(_numbers(links, n)), len(count))
                    firsts, repeats = np.searchsorted(owner, np.arange(len(texts) + 1)), _numbers(repeats, n)
                    values = (x.values.to_numpy(zero_copy_only=False)[link] for x in (best, count))
                    sums = [np.diff(_firsts(repeats * x)[firsts]) for x in values]
                yield pa.RecordBatch.from_arrays([texts, *map(pa.array, sums)], names=["text", "n_best", "count_sum"])

    texts = F.arrays_zip("doc_ids", *measures, "groups").alias("texts")
    slices = slices.select("slice", texts, "links", "repeats", "n_repeats").join(known, "slice", "left")
    slices = slices.select("texts", "links", "repeats", "n_repeats", "known.count", "known.best")
    text_type = slices.schema["texts"].dataType.elementType.simpleString()
    summed = slices.mapInArrow(add_up, f"text {text_type}, n_best long, count_sum long")
    return summed.select(
        F.col("text.doc_ids").alias("doc_id"), *(f"text.{c}" for c in (*measures, "groups")), "n_best", "count_sum"
    )
