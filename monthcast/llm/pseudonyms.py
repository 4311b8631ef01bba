"""Format-preserving pseudonyms for personal data in text.

Card numbers, telephone numbers, IP addresses, dates and e-mail addresses are
replaced by others of the same form. A keyed Feistel permutation over all
values of the form picks the replacement, so equal values stay equal across
documents and different ones stay different, but nobody without the key can
go back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from monthcast.llm.text import forget_other_stages

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY

#: Characters that stand for each other in the local part of an address.
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ")
_PLACE = {c: (kind, i) for kind, letters in enumerate(_ALPHABETS) for i, c in enumerate(letters)}

_FORMS = re.compile(
    r"(?P<email>[\w.%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?<![\w.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)"
    r"|(?<![\w-])(?P<date>\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?:(?=[Tt]\d\d)|(?![\w-]))"
    r"|(?<!\w)(?P<phone>"
    r"\+\d{1,3}[ -]?(?:\(\d{1,4}\)|\d{1,4})(?:[ -]?\d{2,4}){2,4}"
    r"|\+\d{1,3}\.\d{1,4}(?:\.\d{2,4}){2,4}"
    r"|(?:\([2-9]\d\d\) ?|(?<!\d[.-])[2-9]\d\d[.-])\d{3}[ .-]\d{4}(?![.-]\d)"
    r"|\(0\d{1,4}\) ?\d{2,4}(?:[ -]?\d{2,4}){1,3}"
    r")(?!\w)"
    # inside a longer row of numbers, a card starts with a group of four digits or more
    r"|(?<!\w)(?P<card>(?:(?<!\d[ -])|(?=\d{4}))\d(?:[ -]?\d){12,18})(?!\w)"
)
_GROUP = re.compile(r"\w+|.", re.DOTALL)
#: All forms hold a digit or an @; most stretches of text have neither.
_WORTH_A_LOOK = re.compile(r"[0-9@]")


class Permutation:
    """Keyed permutation of the numbers below any given size."""

    def __init__(self, key: bytes, rounds: int = ROUNDS):
        self.key = key
        self.rounds = rounds

    def _drawn(self, form: str, step: int, half: int, size: int) -> int:
        seed = f"{form}:{step}:{half}".encode()
        digest = hashlib.blake2b(seed, key=self.key, digest_size=16 + (size.bit_length() + 7) // 8)
        return int.from_bytes(digest.digest(), "big") % size

    def __call__(self, value: int, size: int, form: str) -> int:
        """Where ``value`` goes among ``range(size)``; each form has its own order."""
        left_size = max(2, int(size**0.5))
        right_size = -(-size // left_size)
        while True:
            left, right = divmod(value, right_size)
            for step in range(0, self.rounds, 2):
                left = (left + self._drawn(form, step, right, left_size)) % left_size
                right = (right + self._drawn(form, step + 1, left, right_size)) % right_size
            value = left * right_size + right
            if value < size:  # the halves' product may be larger: walk on until inside
                return value


def luhn_digit(digits: Sequence[int]) -> int:
    """Check digit that completes a card number."""
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _refilled(text: str, digits: str) -> str:
    """The text with its digits replaced, separators kept."""
    following = iter(digits)
    return "".join(next(following) if c.isdigit() else c for c in text)


def _card(text: str, permute: Permutation) -> str | None:
    digits = [int(c) for c in text if c.isdigit()]
    if len(digits) < 13:
        return None
    if luhn_digit(digits[:-1]) != digits[-1] or not any(digits):
        return None
    n = len(digits) - 1
    new = f"{permute(int(''.join(map(str, digits[:-1]))), 10**n, f'card{n}'):0{n}d}"
    return _refilled(text, new + str(luhn_digit([int(c) for c in new])))


def _ip(text: str, permute: Permutation) -> str | None:
    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255:
        return None
    new = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, "ip")
    return ".".join(map(str, new.to_bytes(4, "big")))


def _phone(text: str, permute: Permutation) -> str | None:
    country = re.match(r"\+\d{1,3}(?=[ (.-])", text)
    kept = country.end() if country else 2 * text.startswith("+")
    digits = "".join(c for c in text[kept:] if c.isdigit())
    if not 7 <= len(digits) <= 14:
        return None
    new = permute(int(digits), 10 ** len(digits), f"phone{text[:kept]}{len(digits)}")
    return text[:kept] + _refilled(text[kept:], f"{new:0{len(digits)}d}")


def _date(text: str, permute: Permutation) -> str | None:
    parts = re.split(r"\D", text)
    if "-" in text:
        orders = [(0, 1, 2)]
    elif "/" in text:
        orders = [(2, 0, 1), (2, 1, 0)]
    else:
        orders = [(2, 1, 0)]
    for order in orders:
        try:
            day = datetime.date(*(int(parts[i]) for i in order)).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < DAYS:
            return None
        new = datetime.date.fromordinal(permute(day, DAYS, "date") + FIRST_DAY)
        fields = dict(zip(order, (new.year, new.month, new.day)))
        # one-digit fields come out as short as the new value allows
        padded = any(p.startswith("0") for p in parts) or "-" in text
        shown = [f"{fields[i]:02d}" if padded else str(fields[i]) for i in range(3)]
        return re.search(r"\D", text)[0].join(shown)
    return None


def _email(text: str, permute: Permutation) -> str | None:
    """New letters and digits for the local part; case, signs and host stay."""
    local, _, host = text.partition("@")
    lower = [c.lower() for c in local]
    places = [_PLACE.get(c) for c in lower]
    form = "".join("." if p is None else str(p[0]) for p in places)
    value, size = 0, 1
    for place in filter(None, places):
        base = len(_ALPHABETS[place[0]])
        value, size = value * base + place[1], size * base
    if size == 1:
        return None
    signs = "".join(c for c, p in zip(lower, places) if p is None)
    value = permute(value, size, f"email{form}{signs}@{host.lower()}")
    new = []
    for c, place in zip(reversed(local), reversed(places)):
        if place is None:
            new.append(c)
            continue
        letters = _ALPHABETS[place[0]]
        value, at = divmod(value, len(letters))
        upper = letters[at].upper()
        new.append(upper if c.isupper() and len(upper) == 1 else letters[at])
    return "".join(reversed(new)) + "@" + host


_REPLACED: dict[str, Callable[[str, Permutation], str | None]] = {
    "card": _card,
    "date": _date,
    "email": _email,
    "ip": _ip,
    "phone": _phone,
}
KINDS = tuple(_REPLACED)


def _stretches(kind: str, text: str) -> Iterator[str]:
    """The match, then shorter ones: a number next to it may have been taken in."""
    yield text
    if kind in ("card", "phone"):
        for gap in reversed(list(re.finditer("[ .-]", text))):
            groups = re.findall(r"\d+", text[: gap.start()])
            if kind == "phone" or all(len(g) >= 4 for g in groups[:-1]):
                yield text[: gap.start()]


def pseudonymized_text(text: str, permute: Permutation) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind it had."""
    counts = dict.fromkeys(KINDS, 0)
    if not _WORTH_A_LOOK.search(text):
        return text, counts

    parts, done, at = [], 0, 0
    while match := _FORMS.search(text, at):
        kind, start = match.lastgroup, match.start()
        for value in _stretches(kind, match[0]):
            new = _REPLACED[kind](value, permute)
            if new is not None:
                counts[kind] += 1
                parts += [text[done:start], new]
                done = at = start + len(value)
                break
        else:  # what follows the first group may be a value of its own
            at = _GROUP.match(text, start).end()
    return "".join(parts) + text[done:], counts


def pseudonymize(documents: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace personal data in the column ``text``; all other columns stay.

    Validated values only: card numbers need a right check digit, IP addresses
    octets below 256, dates a calendar day from 1900 to 2099, telephone
    numbers a country code, an area code in brackets or the form 743-555-3824.
    Whatever fails stays as it is, but values inside it are found. Without a ``key``
    a new random one is drawn, so values stay linked within this call's
    result only. Null texts stay null.
    """
    permute = Permutation(key or secrets.token_bytes(32))
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_other_stages()
        for batch in batches:
            column = batch.column(at)
            # only texts with a digit or an @ are turned into Python strings
            some = pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False)
            if pc.any(some).as_py():
                new = [pseudonymized_text(t, permute)[0] for t in column.filter(some).to_pylist()]
                column = pc.replace_with_mask(column, some, pa.array(new, column.type))
            yield pa.RecordBatch.from_arrays(
                [column if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema
            )

    return documents.mapInArrow(run, documents.schema)


def count_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the number of validated values of each kind in its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permutation(b"counting")
        for batch in batches:
            counts = [pseudonymized_text(t or "", permute)[1] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[k] for c in counts], pa.int64()) for k in KINDS)],
                names=["doc_id", *(f"n_{k}" for k in KINDS)],
            )

    schema = "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS)
    return documents.selectExpr("cast(doc_id as long)", "text").mapInArrow(run, schema)
