"""Secrets in text: known forms, and strings that nothing nearby explains.

A candidate's novelty is the number of bytes that it adds to its compressed
surroundings, for each of its characters. The compressor starts from a
dictionary of common identifiers and placeholder values, so ordinary names
add little; random keys can't be compressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fixed forms, in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "novel")
NOVELTY = 0.6
CONTEXT = 256
#: How far before a candidate a sensitive word may stand.
REACH = 48

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SENSITIVE = re.compile(
    r"(?i:passw(?:or)?d|passphrase|secret|token|api[_-]?key|credential|private[_ -]?key|bearer|authorization|auth)",
    re.ASCII,
)
#: One of these is in every match of ``_SENSITIVE``, and plain search is quick.
_STEMS = ("passw", "passphrase", "secret", "token", "api", "credential", "private", "bearer", "auth")
_LEAST_LENGTH = 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{_LEAST_LENGTH},}}")

#: Names and values that code is full of and that are no secrets.
_IDENTIFIERS = """
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000 11111111 12345678 xxxxxxxx XXXXXXXX
access_token refresh_token client_secret client_id api_key apikey secret_key private_key public_key
aws_access_key_id aws_secret_access_key authorization bearer credentials password passwd username hostname
your_api_key_here your_token_here your_secret_here changeme change_me placeholder example_value insert_key_here
replace_with_your dummy_password test_password default_value not_a_secret redacted undefined localhost
configuration environment connection_string database_url application production development staging
function return self import class public static void const string number boolean object array length
get_value set_value read_file write_file request response session context handler message version
http https www example com org net index html json yaml config settings options parameters
"""


class NoveltyMeter:
    """Bytes that a string adds to its compressed surroundings."""

    def __init__(self, dictionary: str = _IDENTIFIERS):
        primed = zstandard.ZstdCompressionDict(dictionary.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compress = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False).compress

    def __call__(self, text: str, start: int, end: int) -> float:
        before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
        around = len(self._compress((after + before).encode()))
        # the candidate comes last, so that all of its surroundings can explain it
        return (len(self._compress((after + before + text[start:end]).encode())) - around) / (end - start)


def secret_spans(text: str, novelty: NoveltyMeter, least: float = NOVELTY) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, novelty) of each secret, in characters, end exclusive."""
    lower = text.lower()
    found = []
    if any(k in lower for k in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    spans = [(kind, a, b, novelty(text, a, b)) for kind, a, b in found]
    # the furthest end of all spans up to each start tells whether one reaches into a candidate
    by_start = sorted((a, b) for _, a, b in found)
    starts = [a for a, _ in by_start]
    furthest = [0, *accumulate((b for _, b in by_start), max)]
    reached = -1
    for word in _SENSITIVE.finditer(text) if any(stem in lower for stem in _STEMS) else ():
        # starts are looked for within reach only, but a candidate goes on to its real end
        while start := _CANDIDATE.search(text, max(word.end(), reached), word.end() + REACH + _LEAST_LENGTH):
            m = _CANDIDATE.match(text, start.start())
            a, b = m.span()
            reached = b
            mixed = re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
            if mixed and furthest[bisect_left(starts, b)] <= a:
                value = novelty(text, a, b)
                if value >= least:
                    spans.append(("novel", a, b, value))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(documents: DataFrame, least_novelty: float = NOVELTY) -> DataFrame:
    """Scan every whole text for secrets.

    ``documents`` needs ``doc_id`` and ``text``. Returns ``doc_id`` and
    ``spans``, an array of (kind, start, end, novelty). Always reported, with
    their novelty: values assigned to a password-like name (``assign``, 12
    characters or more), access key ids (``access``, 18 or more) and runs of
    hexadecimal digits (``hex``, 16 or more). A ``novel`` span is any other
    string of letters and digits shortly after a sensitive word that adds
    ``least_novelty`` bytes or more for each character. Null texts have none.
    """
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = NoveltyMeter()
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end", "novelty"), s)) for s in secret_spans(t.as_py() or "", novelty, least_novelty)]
                for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    source = documents.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:long,end:long,novelty:double>>")


def listed(spans) -> F.Column:
    """An array of spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
