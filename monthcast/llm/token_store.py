"""Token ids of a corpus in a grammar-compressed file format.

The ids of each shard are compressed with Re-Pair: the most frequent
neighbouring pairs become new symbols, again and again. Pairs inside words are
counted on the shard's distinct words, weighted by how often each occurs. A
shard stores its rules and the number of ids that each stands for, so that a
stretch of ids can be read without expanding what comes before.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.bpe import _byte_letters
from monthcast.llm.text import kept_in_process, text_chunks

SHARD_BYTES = 2 << 20
#: A pair must occur so often to be worth a rule.
LEAST_PAIRS = 8
#: Share of the symbols that a round must save for another to follow.
LEAST_SAVED = 0.05
KEPT_PIECES = 500_000
#: Pieces in one call of the merges, whose result takes much memory.
MERGED_AT_ONCE = 5_000
END_ID = 0

_OTHER, _WHITE, _LETTER, _DIGIT, _SIGN = range(5)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[:128] = [
    _WHITE if chr(b) in "\t\n\v\f\r " else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit()
    else _SIGN if chr(b).isprintable() else _OTHER
    for b in range(128)
]
_APOSTROPHE, _SPACE = b"' "


def _code(char: str) -> int:
    """The UTF-8 bytes of a character of two or three bytes, as one number."""
    return int.from_bytes(char.encode().ljust(3, b"\0"), "big")


_WIDE_SPACES = np.array([_code(chr(c)) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
_WIDE_LETTERS = np.array([_code(chr(c)) for c in range(0xC0, 0x250) if c not in (0xD7, 0xF7)])
#: First bytes of the characters above.
_LEADS = np.isin(np.arange(256), np.concatenate([_WIDE_SPACES, _WIDE_LETTERS]) >> 16)

#: A word or number, and signs after it: two inputs of the merges. Contractions
#: and letters that are younger than some Unicode tables are left to the tokenizer.
_PLAIN = re.compile("( ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+))([!-&(-/:-@[-`{-~]*)")

SHARD_SCHEMA = (
    "part int, shard long, doc_ids array<long>, first array<int>, n_tokens array<int>, "
    "first_rule int, rules binary, lengths binary, symbols binary"
)
_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("shard", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("first", pa.list_(pa.int32())),
        ("n_tokens", pa.list_(pa.int32())),
        ("first_rule", pa.int32()),
        ("rules", pa.binary()),
        ("lengths", pa.binary()),
        ("symbols", pa.binary()),
    ]
)


def _numbered_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each pair among the distinct pairs, and those."""
    bits = int(max(left.max(initial=0), right.max(initial=0))).bit_length()
    keys, place = left << bits | right, left.size.bit_length()
    if 2 * bits + place < 64:
        # plain sorting is several times faster than finding the order
        keys = np.sort(keys << place | np.arange(keys.size))
        order, keys = keys & (1 << place) - 1, keys >> place
    else:
        order = np.argsort(keys)
        keys = keys[order]
    is_new = np.diff(keys, prepend=-1) != 0
    code = np.empty(keys.size, np.int64)
    code[order] = np.cumsum(is_new) - 1
    return code, np.column_stack([keys[is_new] >> bits, keys[is_new] & (1 << bits) - 1])


class Grammar:
    """Re-Pair over sequences that lie one after another.

    ``symbols`` holds the sequences, ``owner`` the number of the sequence of
    each symbol; no pair spans two. ``rules`` are the pairs that symbols from
    ``first_rule`` on stand for.
    """

    def __init__(self, first_rule: int):
        self.first_rule = first_rule
        self.rules = np.zeros((0, 2), np.int64)
        #: Number of ids that each rule stands for.
        self.sizes = np.zeros(0, np.int64)

    def compress(self, symbols: np.ndarray, owner: np.ndarray, weight: np.ndarray | None = None):
        """Replace frequent pairs for as long as that pays.

        Each round takes all pairs that are frequent enough, the more frequent
        first where two overlap. ``weight`` counts a sequence several times.
        """
        while symbols.size > 1:
            inside = np.flatnonzero(owner[:-1] == owner[1:])
            code, pairs = _numbered_pairs(symbols[inside], symbols[inside + 1])
            counts = np.bincount(code, None if weight is None else weight[owner[inside]], len(pairs))
            frequent = np.flatnonzero(counts >= LEAST_PAIRS)
            # unlike pairs never tie, so overlaps have one winner
            rank = np.zeros(len(pairs), np.int32)
            rank[frequent[np.argsort(counts[frequent], kind="stable")]] = np.arange(1, frequent.size + 1)
            priority = np.zeros(symbols.size + 1, np.int32)
            priority[1 + inside] = rank[code]
            here = priority[1:-1]
            is_chosen = (here > priority[:-2]) & (here >= priority[2:])
            chosen = np.flatnonzero(is_chosen)
            if not chosen.size:
                break
            code = code[is_chosen[inside]]
            used = np.bincount(code, minlength=len(pairs)) > 0
            symbols = symbols.copy()
            symbols[chosen] = self.first_rule + len(self.rules) + (np.cumsum(used) - 1)[code]
            self.sizes = np.append(self.sizes, self._lengths_of(pairs[used]).sum(axis=1))
            self.rules = np.vstack([self.rules, pairs[used]])
            kept = np.ones(symbols.size, bool)
            kept[chosen + 1] = False
            symbols, owner = symbols[kept], owner[kept]
            if chosen.size < LEAST_SAVED * kept.size:
                break
        return symbols, owner

    def _lengths_of(self, symbols: np.ndarray) -> np.ndarray:
        """Number of ids that each symbol stands for."""
        return np.append(self.sizes, 1)[np.where(symbols < self.first_rule, -1, symbols - self.first_rule)]


class _Encoder:
    """The tokenizer, with the ids of pieces that it has met."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.first_rule = self.tokenizer.get_vocab_size()
        self.known: dict[str, bytes] = {}
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        spec = json.loads(tokenizer_json)
        cut = spec["pre_tokenizer"] or {}
        #: Whether plain pieces may go straight to the merges.
        self.direct = (
            not spec["normalizer"]
            and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut["add_prefix_space"]
            and not any(re.fullmatch(r" ?\w*[!-/:-@[-`{-~]*", t["content"]) for t in spec["added_tokens"])
        )
        self.added = [t["content"].encode() for t in spec["added_tokens"]]
        self.letters = dict(enumerate(_byte_letters()))
        #: The merges alone, for pieces that need no cutting.
        self.merges = Tokenizer(self.tokenizer.model)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.direct = self.direct and vocabulary.keys() >= set(self.letters.values())
        self.widths = np.zeros(max(self.first_rule, *vocabulary.values()) + 1, np.int64)
        self.widths[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4") for x in found]

    def _merge_plain(self, pieces: list[str]) -> None:
        """Learn words and numbers, which need no search for where to cut them."""
        known, signed = self.known, []
        new = [p for p in pieces if p.isascii() and ((word := p.removeprefix(" ")).isalpha() or word.isdigit())]
        for found in filter(None, map(_PLAIN.fullmatch, set(pieces).difference(new))):
            signed.append(found.groups())
        new = list({*new, *chain.from_iterable(signed)} - known.keys() - {""})
        for at in range(0, len(new), MERGED_AT_ONCE):
            part = new[at : at + MERGED_AT_ONCE]
            spelled = "\n".join(part).encode().decode("latin-1").translate(self.letters).split(self.letters[10])
            found = self.merges.encode_batch_fast([spelled], is_pretokenized=True, add_special_tokens=False)[0]
            ids = np.array(found.ids, "<u4")
            # the fast call tells no words apart, but tokens spell all their letters
            read = np.cumsum(self.widths[ids])
            ends = (4 * np.searchsorted(read, np.cumsum(list(map(len, spelled)))) + 4).tolist()
            raw = ids.tobytes()
            known.update(zip(part, (raw[a:b] for a, b in zip([0, *ends], ends))))
        for word, signs in signed:
            known[word + signs] = known[word] + known.get(signs, b"")

    def ids_of(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, as little-endian 32-bit numbers."""
        known = self.known
        if len(known) > KEPT_PIECES:
            known.clear()
        ids = list(map(known.get, pieces))
        new = [p for p, found in zip(pieces, ids) if found is None]
        if not new:
            return ids
        if self.direct:
            self._merge_plain(new)
            new = [p for p in new if p not in known]
        # pieces with text go to the tokenizer as lines of few long texts: a
        # line end before text is always an id of its own
        alone = len(self.line_end) != 1
        lines = [p for p in new if not (alone or "\n" in p or p.isspace())]
        for at in range(0, len(lines), 500):
            part = lines[at : at + 500]
            ids = self._encode(["\n".join(part)])[0]
            cuts = np.flatnonzero(ids == self.line_end[0])
            if cuts.size == len(part) - 1:
                raw, cuts = ids.tobytes(), (cuts * 4).tolist()
                for piece, a, b in zip(part, [-4, *cuts], [*cuts, len(raw)]):
                    known[piece] = raw[a + 4 : b]
        rest = [p for p in new if p not in known]
        known.update(zip(rest, (ids.tobytes() for ids in self._encode(rest))))
        return [known[p] for p in pieces]


def _borders(offsets: np.ndarray, data: np.ndarray, fine: bool) -> np.ndarray:
    """Where the pieces of a chunk's texts begin, and the end.

    The tokenizer never joins ids across these borders, and cuts a piece alone
    as it does in its text. Pieces are a space and what follows it, or white
    space that no word takes along; ``fine`` ones also end between letters,
    digits and signs.
    """
    kind = _KINDS[data]
    wide = np.flatnonzero(_LEADS[data])
    first, second, third = (data.take(wide + i, mode="clip").astype(np.int64) for i in range(3))
    code = first << 16 | second << 8 | np.where(first < 0xE0, 0, third)
    for codes, meaning in ((_WIDE_SPACES, _WHITE), (_WIDE_LETTERS, _LETTER)):
        at = wide[np.isin(code, codes)]
        kind[at] = kind[at + 1] = meaning
        kind[at[data[at] >= 0xE0] + 2] = meaning

    border = np.zeros(data.size + 1, bool)
    if fine:
        left, right = kind[:-1], kind[1:]
        # an apostrophe and letters may be a contraction
        border[1:-1] = (left != right) & (left > _WHITE) & (right > _WHITE) & (data[:-1] != _APOSTROPHE)
    edge = np.zeros(data.size + 1, bool)
    edge[offsets] = True
    white = np.zeros(data.size + 2, bool)
    white[1:-1] = kind == _WHITE
    starts = np.flatnonzero(white[1:-1] & (edge[:-1] | ~white[:-2]))
    ends = np.flatnonzero(white[1:-1] & (edge[1:] | ~white[2:])) + 1
    border[starts] = True
    # the last white character before a word stands alone, or is the word's if it is a space
    starts, ends = starts[~edge[ends]], ends[~edge[ends]]
    last = ends - 1
    for _ in range(2):
        last -= (data[last] & 0xC0) == 0x80
    border[last] = True
    border[ends[data[last] != _SPACE]] = True
    border[offsets] = True
    return np.flatnonzero(border)


def _compressed(offsets: np.ndarray, data: np.ndarray, encoder: _Encoder) -> dict:
    """One shard: rules, symbols, and each text's first symbol and length."""
    raw = data.tobytes()
    borders = _borders(offsets, data, encoder.direct)
    if any(token in raw for token in encoder.added):
        # added tokens are taken out of a text before it is cut
        bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        whole = np.array([any(token in raw[a:b] for token in encoder.added) for a, b in bounds])
        text = np.searchsorted(offsets, borders, side="right") - 1
        borders = borders[~np.append(whole, False)[text] | np.isin(borders, offsets)]
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), borders.size - 1, [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(raw)]
    ).dictionary_encode()
    sequence = pieces.indices.to_numpy()
    ids = encoder.ids_of(pieces.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist())
    sizes = np.fromiter(map(len, ids), np.int64) // 4
    #: each text's first piece
    first = np.searchsorted(borders, offsets)
    texts = np.arange(offsets.size - 1)
    grammar = Grammar(encoder.first_rule)
    flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
    owner = np.repeat(np.arange(sizes.size), sizes)
    flat, owner = grammar.compress(flat, owner, np.bincount(sequence, minlength=sizes.size))
    # put the compressed pieces in the texts' order, the end id after each text
    width = np.bincount(owner, minlength=sizes.size)
    start = np.cumsum(width) - width
    spread = width[sequence]
    place = np.concatenate([[0], np.cumsum(spread)])
    symbols = flat[np.repeat(start[sequence] - place[:-1], spread) + np.arange(place[-1])]
    bounds = place[first]
    symbols = np.insert(symbols, bounds[1:], END_ID)
    text = np.repeat(texts, np.diff(bounds) + 1)
    symbols, text = grammar.compress(symbols, text)
    lengths = np.diff(np.concatenate([[0], np.cumsum(sizes[sequence])])[first]) + 1
    return {
        "first": np.searchsorted(text, np.arange(offsets.size)).astype(np.int32),
        "n_tokens": lengths.astype(np.int32),
        "first_rule": encoder.first_rule,
        "rules": grammar.rules.astype("<i4").tobytes(),
        "lengths": grammar.sizes.astype("<i4").tobytes(),
        "symbols": symbols.astype("<i4").tobytes(),
    }


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every whole text and write the ids to a new folder ``path``.

    ``documents`` needs ``doc_id`` (integer) and ``text``; a null text is
    empty. Texts lie in ascending order of doc_id (nulls first), each closed
    by id 0: part by part, and shard by shard in each part.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())
    name = f"tokenizer_{abs(hash(tokenizer_file))}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_process(name, lambda: _Encoder(content.value))
        part, shard = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, column = batch.column(0), batch.column(1)
            for rows, offsets, data in text_chunks(column, SHARD_BYTES):
                row = _compressed(offsets, data, encoder)
                row |= {"part": part, "shard": shard, "doc_ids": ids[rows].to_pylist()}
                yield pa.RecordBatch.from_pylist([row], schema=_ARROW)
                shard += 1

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARD_SCHEMA).write.parquet(path)


def _expanded(symbols: np.ndarray, first_rule: int, rules: np.ndarray) -> np.ndarray:
    """The ids behind the symbols: rules give way to their pairs, all at once."""
    while (is_rule := symbols >= first_rule).any():
        ends = np.cumsum(1 + is_rule.astype(np.int64))
        pairs = rules[symbols[is_rule] - first_rule]
        wider = np.empty(ends[-1], symbols.dtype)
        wider[ends - 1] = symbols
        wider[ends[is_rule] - 2], wider[ends[is_rule] - 1] = pairs[:, 0], pairs[:, 1]
        symbols = wider
    return symbols


def read_span(shard: dict, text: int, start: int, end: int) -> list[int]:
    """Ids ``start`` to ``end`` of one text of a shard, expanding no others."""
    rules = np.frombuffer(shard["rules"], "<i4").reshape(-1, 2)
    first_rule, first = shard["first_rule"], shard["first"]
    symbols = np.frombuffer(shard["symbols"], "<i4")[first[text] : first[text + 1]]
    sizes = np.append(np.frombuffer(shard["lengths"], "<i4"), 1)
    ends = np.cumsum(sizes[np.where(symbols >= first_rule, symbols - first_rule, -1)])
    low = int(np.searchsorted(ends, start, side="right"))
    at = int(ends[low - 1]) if low else 0
    out: list[int] = []
    for symbol in symbols[low : int(np.searchsorted(ends, end)) + 1].tolist():
        todo = [symbol]
        while todo:
            symbol = todo.pop()
            if symbol >= first_rule:
                size = int(sizes[symbol - first_rule])
                if at + size <= start or at >= end:
                    at += size
                else:
                    a, b = rules[symbol - first_rule].tolist()
                    todo += [b, a]
            else:
                if start <= at < end:
                    out.append(symbol)
                at += 1
    return out


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in range(batch.num_rows):
            row = {name: batch.column(i)[shard] for i, name in enumerate(_ARROW.names)}
            rules = np.frombuffer(row["rules"].as_buffer(), "<i4").reshape(-1, 2)
            symbols = np.frombuffer(row["symbols"].as_buffer(), "<i4")
            raw = _expanded(symbols, row["first_rule"].as_py(), rules).tobytes()
            sizes = np.array(row["n_tokens"].as_py(), np.int64)
            ends = (4 * np.cumsum(sizes)).tolist()
            ids = [raw[a:b] for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["part"].as_py()] * len(ids), pa.int32()),
                    pa.array([row["shard"].as_py()] * len(ids), pa.int64()),
                    row["doc_ids"].values,
                    pa.array(np.cumsum(sizes) - sizes),
                    pa.array(sizes),
                    pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["part", "shard", "doc_id", "within", "n_tokens", "ids_crc32", "token_ids"],
            )


def read_tokens(spark, path: str) -> DataFrame:
    """Read the ids back: one row for each text.

    Returns ``doc_id``, ``start`` (ids of all texts before it), ``n_tokens``
    (with the end id), ``ids_crc32`` and ``token_ids`` (little-endian 32-bit
    numbers).
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # one small row a shard: the running sum needs no more
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    offsets = shards.select("part", "shard", size.alias("size"))
    offsets = offsets.select("part", "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    schema = "part int, shard long, doc_id long, within long, n_tokens long, ids_crc32 long, token_ids binary"
    return (
        shards.mapInArrow(_read, schema)
        .join(offsets, ["part", "shard"])
        .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "token_ids")
    )
