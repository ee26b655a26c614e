"""Pseudonyms for personal numbers and dates that keep their format.

What looks like a card number, an account number, a phone number, an address or
a date of the right form is checked first, so that other numbers stay.  Its
characters are then read as one number and permuted, under a secret key, among
all numbers of the same format.  Equal values get equal pseudonyms in all
documents, so records stay linked, and whoever holds the key can undo it.  Only
where other numbers beside a card number would make its pseudonym be read with
other limits does it get a further one, so that undoing finds it.
"""

from __future__ import annotations

import hashlib
import hmac
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame

ROUNDS = 10
_SETS = {c: s for s in (string.digits, string.ascii_lowercase, string.ascii_uppercase) for c in s}
_HEX = {c: s for s in (string.digits, "abcdef", "ABCDEF") for c in s}
_DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days

#: Characters of an account number, by country.
IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL FK SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK MN", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL OM SO", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}


def permuted(value: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """Another number below `size`, one to one: a Feistel network, walked until it stays below."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def turn(side: int, k: int) -> int:
        message = f"{kind}/{size}/{k}/{side}".encode()
        return int.from_bytes(hmac.digest(key, message, "sha256"), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for k in range(ROUNDS):
            if undo:
                left, right = right ^ turn(left, ROUNDS - 1 - k), left
            else:
                left, right = right, left ^ turn(right, k)
        value = left << half | right
        if value < size:
            return value


def _permute_characters(text: str, key: bytes, kind: str, undo: bool, sets: dict[str, str] = _SETS) -> str:
    """Digits become digits and letters letters of the same case; signs stay."""
    value, size = 0, 1
    for c in text:
        if c in sets:
            value, size = value * len(sets[c]) + sets[c].index(c), size * len(sets[c])
    value, out = permuted(value, size, key, kind, undo), []
    for c in reversed(text):
        if c in sets:
            value, at = divmod(value, len(sets[c]))
            c = sets[c][at]
        out.append(c)
    return "".join(reversed(out))


def luhn(digits: str) -> int:
    """The check digit that these digits ask for."""
    return -sum(sum(divmod(int(d) * 2, 10)) if k % 2 == 0 else int(d) for k, d in enumerate(reversed(digits))) % 10


def _card(text: str, key: bytes, undo: bool) -> str | None:
    digits = regex.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or luhn(digits[:-1]) != int(digits[-1]):
        return None
    new = _permute_characters(digits[:-1], key, "card", undo)
    left = iter(f"{new}{luhn(new)}")
    return regex.sub(r"\d", lambda _: next(left), text)


def _iban(text: str, key: bytes, undo: bool) -> str | None:
    plain = text.replace(" ", "")
    number = lambda t: int("".join(str(int(c, 36)) for c in t[4:] + t[:4]))
    if number(plain) % 97 != 1:
        return None
    rest = _permute_characters(plain[4:], key, plain[:2], undo)
    left = iter(f"{plain[:2]}{98 - number(f'{plain[:2]}00{rest}') % 97:02d}{rest}")
    return regex.sub(r"\w", lambda _: next(left), text)


def _iban_end(text: str, start: int, end: int) -> int:
    """Where an account number ends that may have taken in the words after it."""
    size = IBAN_SIZES.get(text[start:start + 2])
    for at in range(start, end):
        if size is not None and text[at] != " ":
            size -= 1
            if size == 0:
                return at + 1 if at + 1 == end or text[at + 1] == " " else end
    return end


def _ip(text: str, key: bytes, undo: bool) -> str | None:
    parts = text.split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    value = permuted(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, key, "ip", undo)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(order: str) -> Callable[[str, bytes, bool], str | None]:
    """Changes dates whose parts stand in this order.

    A part of one digit stays one, and a month before its day stays before a day
    above 12, so the new date reads the same way.
    """

    def change(text: str, key: bytes, undo: bool) -> str | None:
        parts = dict(zip(order, regex.findall(r"\d+", text)))
        fits = lambda d: (d.month < 10 or len(parts["m"]) > 1) and (d.day < 10 or len(parts["d"]) > 1) and (order != "mdy" or d.day > 12)
        try:
            old = date(int(parts["y"]), int(parts["m"]), int(parts["d"]))
        except ValueError:
            return None
        days = (old - _DAYS[0]).days
        if not 0 <= days < _DAYS[1] or not fits(old):
            return None
        while True:
            days = permuted(days, _DAYS[1], key, "date", undo)
            new = _DAYS[0] + timedelta(days)
            if fits(new):
                break
        left = iter({"y": f"{new.year}", "m": f"{new.month:0{len(parts['m'])}d}", "d": f"{new.day:0{len(parts['d'])}d}"}[k] for k in order)
        return regex.sub(r"\d+", lambda _: next(left), text)

    return change


def _characters(kind: str) -> Callable[[str, bytes, bool], str]:
    return lambda text, key, undo: _permute_characters(text, key, kind, undo)


#: Country codes of phone numbers: of one digit, of two, else of three.
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
#: A day, a month and a year, the first two in either order.
DAY = r"(?<![\d./])(?P<value>\d{1,2}(?P<sign>[./])\d{1,2}(?P=sign)(?:19|20)\d{2})(?![\d/])"

#: Kinds of values, in the order they are tried where several start: how they look, and how they are checked and changed.
KINDS: dict[str, tuple[str, Callable[[str, bytes, bool], str | None]]] = {
    "email": (r"(?<=(?<![\w.+-])(?P<value>[A-Za-z0-9][A-Za-z0-9.+_-]*))@(?=[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)", _characters("email")),
    "secret": (r"(?i)\b(?:token|secret|passw(?:or)?d|api[_-]?key)\s*[=:]\s*[\"']?"
               r"(?P<value>[A-Za-z0-9]{16,}(?![\w@#$%^&*!+=-])|(?=[^\s\"']*[\d@#$%^&*!_+])[^\s\"'<>,;]{7,}[\w@#$%^&*!+=-])", _characters("secret")),
    "key": (r"\b(?:gh[pousr]_|github_pat_|glpat-|sk-|xox[abprs]-|AKIA)(?P<value>[A-Za-z0-9_-]{16,})", _characters("secret")),
    "iban": (r"\b(?P<value>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b", _iban),
    "date": (r"(?<![\d.-])(?P<value>(?:19|20)\d{2}-\d{2}-\d{2})(?![\d-])", _date("ymd")),
    "day": (DAY, _date("dmy")),
    "month": (DAY, _date("mdy")),
    "ip": (r"(?<![\d.])(?P<value>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)", _ip),
    "ipv6": (r"(?<![\w:.])(?=[A-Fa-f:]*\d)(?P<value>(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
             lambda text, key, undo: _permute_characters(text, key, "ipv6", undo, _HEX)),
    "phone": (r"(?<![\w+])\+" + COUNTRY + r"[ -]?(?P<value>\(?\d{1,4}\)?(?:[ -]?\d{2,4}){2,3})(?!\d)", _characters("phone")),
    "local phone": (r"(?<![\w(])(?P<value>\(\d{3}\) ?\d{3}-\d{4})(?!\d)", _characters("phone")),
}
_FORMS = [(kind, regex.compile(form)) for kind, (form, _) in KINDS.items()]
#: Numbers in a row, and what is read as one card number of them however its digits are grouped.
_ROW = regex.compile(r"(?<![\d.])\d(?:[ -]?\d){12,}+")
_CARD = regex.compile(r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)")
_DIGITS = regex.compile(r"\d+")


def _values(text: str) -> list[tuple[int, int, int, str]]:
    """What looks like a value anywhere in the text, in order: start, place of the kind, end, kind."""
    found = []
    for k, (kind, form) in enumerate(_FORMS):
        for value in form.finditer(text, overlapped=kind == "iban"):
            start, end = value.span("value")
            found.append((start, k, _iban_end(text, start, end) if kind == "iban" else end, kind))
    return sorted(found)


@lru_cache(maxsize=50_000)
def _changed(kind: str, value: str, key: bytes, undo: bool) -> str | None:
    return KINDS[kind][1](value, key, undo) if kind in KINDS else _card(value, key, undo)


def _is_card(text: str) -> bool:
    digits = regex.sub(r"\D", "", text)
    return luhn(digits[:-1]) == int(digits[-1])


def _readings(text: str, start: int, end: int) -> list[tuple[int, int, bool]]:
    """What may be a card number in a row of numbers: start, end, and whether its groups are shorter than usual.

    Up to four groups of four digits or more, and a short one after four, may be
    a card number anywhere in the row.  Others are read from the row's start on,
    as many as fit: in a table of small numbers, some run of them would nearly
    always pass.
    """
    groups = [group.span() for group in _DIGITS.finditer(text, start, end)]
    found = {found.span(): True for found in _CARD.finditer(text, start, end)}
    for i, (a, _) in enumerate(groups):
        size = 0
        for k, (b, z) in enumerate(groups[i:i + 5]):
            size += z - b
            if z - b < 4 and k < 4 or size > 19:
                break
            if size >= 13:
                found[a, z] = False
    return sorted((a, z, odd) for (a, z), odd in found.items())


def _change_cards(text: str, start: int, end: int, key: bytes, undo: bool) -> tuple[str, int]:
    """A part of the text with its card numbers replaced, and their number."""
    out, count = list(text[start:end]), 0
    passes = lambda places: [_is_card("".join(out[a:z])) for a, z in places]
    for row in _ROW.finditer(text, start, end):
        readings = _readings(text, *row.span())
        chosen: list[tuple[int, int]] = []
        for a, z, _ in sorted((r for r in readings if _is_card(text[r[0]:r[1]])), key=lambda r: (r[2], r[0], r[1])):
            at = bisect_left(chosen, (a, z))
            if (at == 0 or chosen[at - 1][1] <= a) and (at == len(chosen) or z <= chosen[at][0]):
                chosen.insert(at, (a, z))
        # Each new number leaves all readings around it as true or false as they were, so the same ones are chosen again.
        for a, z in reversed(chosen) if undo else chosen:
            near = readings[bisect_left(readings, (a - 37,)):bisect_left(readings, (z,))]
            near = [(b - start, y - start) for b, y, _ in near if y > a and (b, y) != (a, z)]
            before, new = passes(near), text[a:z]
            while True:
                new = _changed("card", new, key, undo)
                out[a - start:z - start] = new
                if passes(near) == before:
                    break
        count += len(chosen)
    return "".join(out), count


def pseudonymise(text: str | None, key: bytes, undo: bool = False) -> tuple[str | None, int]:
    """The text with its personal values replaced, and their number.  `undo` puts them back."""
    if not text:
        return text, 0
    out, done, count = [], 0, 0
    for start, _, end, kind in _values(text):
        new = _changed(kind, text[start:end], key, undo) if start >= done else None
        if new is not None:
            between, cards = _change_cards(text, done, start, key, undo)
            out += between, new
            done = end
            count += 1 + cards
    between, cards = _change_cards(text, done, len(text), key, undo)
    return "".join(out) + between, count + cards


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with pseudonyms and n_replaced for every row of docs (doc_id, text).

    `key` is the secret that the pseudonyms hang on.  Null texts stay null.
    Repeated rows and null ids stay; other columns are ignored.
    """
    secret = hashlib.sha256(key.encode()).digest()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = [pseudonymise(x, secret) for x in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text": [t for t, _ in done], "n_replaced": [n for _, n in done]})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_replaced long")
