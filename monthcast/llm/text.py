"""Word splitting and hashing over whole Arrow text columns.

Words are maximal runs of bytes of one class. Both classes keep every byte
above 0x7F, so splitting the UTF-8 bytes gives the same words as splitting
the characters.
"""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

#: Text that is worked on at once; a few dozen bytes of memory for each byte.
CHUNK_BYTES = 1 << 20


def _byte_class(*excluded: tuple[int, int]) -> np.ndarray:
    kept = np.ones(256, bool)
    for low, high in excluded:
        kept[low : high + 1] = False
    return kept


#: Everything but spaces, tabs and line ends.
NOT_BLANK = _byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, lower-case letters and all characters beyond ASCII.
ALPHANUMERIC = _byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)


def _kept() -> types.ModuleType:
    """What this Python worker keeps, emptied by the first task of another stage."""
    store = sys.modules.setdefault("_monthcast_kept", types.ModuleType("_monthcast_kept"))
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if vars(store).get("stage") != stage:
        vars(store).clear()
        store.stage = stage
    return store


def kept_in_process(name: str, build: Callable[[], object]) -> object:
    """``build()``, once per stage and Python worker: workers serve many tasks."""
    store = _kept()
    if not hasattr(store, name):
        setattr(store, name, build())
    return getattr(store, name)


def give_back_memory() -> None:
    """Return freed memory to the system: workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def forget_other_stages() -> None:
    """Free what this worker kept for earlier stages, for steps that keep nothing."""
    _kept()
    give_back_memory()


def text_chunks(
    column: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a string column into row slices of about ``max_bytes`` of text.

    Yields the slice, the byte offset of each text in the chunk (one more
    than there are texts) and the bytes. A text is never cut; nulls count as
    empty.
    """
    _kept()
    if not len(column):
        return
    texts = column.cast(pa.large_binary())
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first : last + 1]
        yield slice(first, last), own - own[0], data[own[0] : own[-1]]
        first = last
        give_back_memory()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


@dataclass(frozen=True)
class Words:
    """The words of a chunk: byte spans, hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def build(size: int = CHUNK_BYTES):
        return tuple(
            np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )

    return build(n) if n > CHUNK_BYTES else kept_in_process("powers", build)


def split_words(offsets: np.ndarray, data: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z, split every text of a chunk and hash its words."""
    parts, first = [], 0
    while first < offsets.size - 1:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = max(last, first + 1)
        own = offsets[first : last + 1]
        found = _split(own - own[0], data[own[0] : own[-1]], word_bytes)
        parts.append((found[0] + own[0], found[1] + own[0], found[2]))
        first = last
    starts, ends, hashes = (np.concatenate(x) for x in zip(*parts))
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def _split(offsets: np.ndarray, data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, ...]:
    data = LOWER[data]
    n = data.size
    inside = word_bytes[data]
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(n + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    power, inverse = _powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:n], out=sums[1:])
    return starts, ends, mixed((sums[ends] - sums[starts]) * inverse[starts])


def binary_column(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())
