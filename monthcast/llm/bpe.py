"""Byte-pair encoding of whole texts through a trie of their distinct words.

The encoding of a prefix is the encoding of a shorter prefix plus one last
token. Words that begin alike share a path in the trie, so each common
prefix is encoded once. Covers tokenizers of the word-end kind: lower case,
white space dropped, ``</w>`` closing each word.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from monthcast.llm.text import binary_column, give_back_memory, kept_in_process, text_chunks

END = "</w>"
#: Encoded words that a worker keeps for later texts.
KEPT_WORDS = 200_000

_BLANK = re.compile("[\t-\r \x85\xa0  -     　]+")
_ODD_BLANK = re.compile("[\x1c-\x1f]")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes words with the vocabulary and merges of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens: list[str] = [""] * (1 + max([*self.ids.values(), *special.values()]))
        for token, i in [*self.ids.items(), *special.items()]:
            self.tokens[i] = token
        self.special = {token: np.uint32(i).tobytes() for token, i in special.items()}
        self.special_at = re.compile("|".join(map(re.escape, special)) or "(?!)")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        self.letters = {b: letter for b, letter in enumerate(_byte_letters())}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(self.ids[a], self.ids[b]): r for r, (a, b) in enumerate(merges)}
        self.halves = {self.ids[a + b]: (self.ids[a], self.ids[b]) for a, b in merges}
        self.inner = self._endings({t: i for t, i in self.ids.items() if not t.endswith(END)})
        self.closing = self._endings({t.removesuffix(END): i for t, i in self.ids.items() if t.endswith(END)})
        self.packed = [np.uint32(i).tobytes() for i in range(len(self.tokens))]
        self.joins: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _endings(ids: dict[str, int]) -> dict[str, int]:
        """Every ending of every token, with its id if it is one, else -1."""
        return dict.fromkeys((token[i:] for token in ids for i in range(len(token))), -1) | ids

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one side while ``token`` is put together,
        each with the rank of the merge that ends it."""
        border, until = [], float("inf")
        while True:
            border.append((token, until))
            if token not in self.halves:
                return border
            until = self.rank[self.halves[token]]
            token = self.halves[token][side]

    def _stay_apart(self, pair: int) -> bool:
        """Whether two tokens can be neighbours: no merge across their border
        comes before the merges that make them."""
        ends, begins = self._border(pair >> 20, 1), self._border(pair & 0xFFFFF, 0)
        self.joins[pair] = apart = not any(
            (rank := self.rank.get((a, b))) is not None and rank < until_a and rank <= until_b
            for a, until_a in ends
            for b, until_b in begins
        )
        return apart

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct words, given in the vocabulary's letters.

        Sorted words are their trie read depth first. The lists below hold
        the path to the present word: for each prefix its last token and all
        its ids. A word keeps the part of the path that it shares with the
        word before and adds the rest.
        """
        longest = max(map(len, words), default=0) + 1
        last, so_far = [0] * longest, [b""] * longest
        inner, closing, packed, joins, apart = self.inner, self.closing, self.packed, self.joins, self._stay_apart
        encoded, before = {}, ""
        for word in sorted(words):
            shared, end = 0, len(word)
            for a, b in zip(word[:-1], before[:-1]):
                if a != b:
                    break
                shared += 1
            before = word
            for n in range(shared + 1, end + 1):
                table = inner if n < end else closing
                i = n - 1
                while True:
                    # -1: no token, but the end of one
                    token = table[word[i:n]]
                    if token >= 0:
                        if not i:
                            break
                        pair = last[i] << 20 | token
                        if joins[pair] if pair in joins else apart(pair):
                            break
                    i -= 1
                last[n], so_far[n] = token, so_far[i] + packed[token]
            encoded[word] = so_far[end]
        return encoded

    def _encode_chunks(self, chunks: list[str]) -> None:
        """Learn the ids of stretches of text without white space."""
        whole = "\n".join(chunks)
        if self.special_at.search(whole):
            for chunk in filter(self.special_at.search, chunks):
                plain = self.special_at.split(chunk)
                self._encode_chunks([x for x in plain if x not in self.known])
                ids = [self.known[x] for x in plain]
                for i, match in enumerate(self.special_at.findall(chunk)):
                    ids[i] += self.special[match]
                self.known[chunk] = b"".join(ids)
            chunks = [c for c in chunks if c not in self.known]
            whole = "\n".join(chunks)
        # letter by letter, so no final form of sigma
        lower = unicodedata.normalize("NFC", whole).replace("Σ", "σ").lower().split("\n")
        find, letters = self.pieces.findall, self.letters
        pieces = [(c,) if c.isalpha() else find(c) for c in lower]
        distinct = set().union(*pieces)
        spelled = {p: p if p.isascii() and p.isprintable() else p.encode().decode("latin-1").translate(letters) for p in distinct}
        encoded = self._encode_words(list(spelled.values()))
        ids = {p: encoded[letters] for p, letters in spelled.items()}
        known = self.known
        for chunk, parts in zip(chunks, pieces):
            known[chunk] = ids[parts[0]] if len(parts) == 1 else b"".join([ids[p] for p in parts])

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        chunked = [(_BLANK.split(t) if _ODD_BLANK.search(t) else t.split()) for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.forget()
        self._encode_chunks(list(set().union(*chunked) - self.known.keys()))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in chunked]

    def forget(self) -> None:
        """Drop what earlier texts taught: a worker may stay idle after its task."""
        self.known.clear()
        self.joins.clear()

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(documents: DataFrame, tokenizer_file: str, decoded: bool = True) -> DataFrame:
    """Add each whole text's token ids and what they decode to.

    Keeps all columns of ``documents`` and adds ``token_ids`` (binary,
    little-endian 32-bit numbers) and, unless ``decoded`` is false,
    ``decoded_text``; columns of these names are replaced. A null text counts
    as empty and has no ids.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())
    added = {"token_ids": pa.binary(), **({"decoded_text": pa.string()} if decoded else {})}
    kept = [c for c in documents.columns if c.lower() not in added]
    name = f"encoder_{abs(hash(tokenizer_file))}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_process(name, lambda: WordEncoder(content.value))
        for batch in batches:
            for rows, offsets, _ in text_chunks(batch.column("text")):
                part = batch[rows]
                ids = encoder.encode_batch([t or "" for t in part.column("text").to_pylist()])
                new = [binary_column(ids)]
                if decoded:
                    new.append(pa.array([encoder.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], names=[*kept, *added])
        encoder.forget()
        give_back_memory()

    source = documents.select(*{*kept, "text"})
    schema = documents.select(*kept).schema.add("token_ids", "binary")
    return source.mapInArrow(run, schema.add("decoded_text", "string") if decoded else schema)
