"""Format-preserving pseudonyms for personal data in texts.

A value is found by its format and validated, then replaced by another value of the
same format through a keyed Feistel permutation. Equal values get equal pseudonyms in
every document, so links between documents survive, and no table of values is kept.
The holder of the key can undo the replacement; nobody else can.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from collections.abc import Iterator
from datetime import date, timedelta
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROUNDS = 8

# Characters that are permuted as one number: few enough for one hash to cover half of them.
BLOCK = 64

SLICE_ROWS = 256

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to 2099-12-31

# What each kind of value looks like, the most specific first.
FORMATS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9_.+-]*[A-Za-z0-9]@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}(?![\w-])",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])",
    "iban": r"\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "day": r"(?<![\d-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?:(?<![\d-])|(?<=\d-))\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\)[ ]?\d{3}-\d{4}|\d{3}[-.]\d{3}[-.]\d{4})(?!\d)",
}
KINDS = list(FORMATS)
ALONE = {kind: re.compile(form, re.ASCII) for kind, form in FORMATS.items()}
ANY = re.compile("|".join(f"(?P<{kind}>{form})" for kind, form in FORMATS.items()), re.ASCII)

# How card numbers are usually printed.
CARD_GROUPS = re.compile(r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", re.ASCII)

# Length of account numbers by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

# What stands in values that can have blanks or marks within.
SPACED = DIGITS + UPPER + " ()+./-"

# Every format has an at sign or two digits in a row or around a single mark.
HINT = re.compile(r"@|[0-9][ .()/-]?[0-9]|[0-9a-fA-F]{32}", re.ASCII)


class Permutation:
    """Keyed one-to-one mapping of ``0 .. size - 1`` for any size."""

    def __init__(self, secret: bytes):
        self.key = hashlib.blake2b(secret, digest_size=32).digest()

    def round(self, tweak: str, number: int, half: int) -> int:
        text = f"{tweak}:{number}:{half}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=64).digest())

    def swap(self, value: int, size: int, tweak: str, back: bool = False) -> int:
        """The partner of ``value``. Values outside the range on the way are permuted again."""
        left = 1 << (max(2, (size - 1).bit_length()) + 1) // 2
        while True:
            a, b = divmod(value, left)
            for number in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    a, b = (b - self.round(tweak, number, a)) % left, a
                else:
                    a, b = b, (a + self.round(tweak, number, b)) % left
            value = a * left + b
            if value < size:
                return value


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def iban_digits(country: str, rest: str) -> str:
    """The two check digits of an account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in rest + country + '00')) % 97:02d}"


class Pseudonyms:
    """Replaces the values of each known format with one key."""

    def __init__(self, secret: bytes):
        self.permutation = Permutation(secret)

    def letters(self, text: str, tweak: str, back: bool = False, hexadecimal: bool = False) -> str:
        """Permute the letters and digits of ``text``, each within its own kind.

        Up to ``BLOCK`` of them are permuted together. Every further block also depends on
        the pseudonyms before it, so the time grows in proportion to the length.
        """
        kinds = (DIGITS + "abcdef", DIGITS + "ABCDEF") if hexadecimal else (DIGITS, LOWER, UPPER)
        if hexadecimal and text.upper() == text:
            kinds = kinds[::-1]
        places = [(i, kind) for i, c in enumerate(text) for kind in kinds[: 1 if hexadecimal else 3] if c in kind]
        out, chain = list(text), ""
        for at in range(0, len(places), BLOCK):
            block = places[at : at + BLOCK]
            old = "".join([out[i] for i, _ in block])
            self.permute(out, block, tweak + chain, back)
            new = "".join([out[i] for i, _ in block])
            chain = ":" + hashlib.blake2b(f"{chain}:{old if back else new}".encode(), digest_size=16).hexdigest()
        return "".join(out)

    def permute(self, out: list[str], places: list[tuple[int, str]], tweak: str, back: bool) -> None:
        """Replace the characters at ``places`` together, as one number."""
        value, size = 0, 1
        for i, kind in places:
            value, size = value * len(kind) + kind.index(out[i]), size * len(kind)
        value = self.permutation.swap(value, size, f"{tweak}:{size}", back)
        for i, kind in reversed(places):
            value, at = divmod(value, len(kind))
            out[i] = kind[at]

    def replace(self, kind: str, value: str, back: bool = False) -> str | None:
        """The pseudonym of a value, or ``None`` where it only looks like one of its kind."""
        return getattr(self, kind)(value, back)

    def email(self, value: str, back: bool) -> str:
        name, _, ending = value.rpartition(".")
        return f"{self.letters(name, 'email', back)}.{ending}"

    def secret(self, value: str, back: bool) -> str:
        return self.letters(value, "secret", back, hexadecimal=True)

    def iban(self, value: str, back: bool) -> str | None:
        plain = value.replace(" ", "")
        country, check, rest = plain[:2], plain[2:4], plain[4:]
        if not 15 <= len(plain) <= 34 or iban_digits(country, rest) != check:
            return None
        rest = self.letters(rest, country, back)
        return refilled(value, country + iban_digits(country, rest) + rest)

    def address(self, value: str, back: bool) -> str | None:
        parts = value.split(".")
        if any(int(p) > 255 or len(p) > 1 and p[0] == "0" for p in parts):
            return None
        number = int(ipaddress.IPv4Address(value))
        return str(ipaddress.IPv4Address(self.permutation.swap(number, 1 << 32, "address", back)))

    def day(self, value: str, back: bool) -> str | None:
        """Day-first unless that is no date. Month-first dates, whose day is above 12, stay among themselves."""
        if value[4] != "-" and int(value[3:5]) > 12:
            return self.month_first_day(value, back)
        form = "%Y-%m-%d" if value[4] == "-" else "%d" + value[2] + "%m" + value[5] + "%Y"
        order = [value[:4], value[5:7], value[8:]] if value[4] == "-" else [value[6:], value[3:5], value[:2]]
        try:
            number = (date(*map(int, order)) - FIRST_DAY).days
        except ValueError:
            return None
        if not 0 <= number < DAYS:
            return None
        return (FIRST_DAY + timedelta(self.permutation.swap(number, DAYS, "day", back))).strftime(form)

    def month_first_day(self, value: str, back: bool) -> str | None:
        try:
            number = (date(int(value[6:]), int(value[:2]), int(value[3:5])) - FIRST_DAY).days
        except ValueError:
            return None
        if not 0 <= number < DAYS:
            return None
        while True:
            number = self.permutation.swap(number, DAYS, "month first", back)
            new = FIRST_DAY + timedelta(number)
            if new.day > 12:
                return new.strftime("%m" + value[2] + "%d" + value[5] + "%Y")

    def ssn(self, value: str, back: bool) -> str | None:
        """Areas 000, 666 and 900-999, group 00 and serial 0000 are never issued."""
        area, group, serial = map(int, value.split("-"))
        if area in (0, 666) or area >= 900 or not group or not serial:
            return None
        number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        number, serial = divmod(self.permutation.swap(number, 898 * 99 * 9999, "ssn", back), 9999)
        area, group = divmod(number, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"

    def card(self, value: str, back: bool) -> str | None:
        """The check digit must be right, and is right in the pseudonym."""
        plain = re.sub("[ -]", "", value)
        if luhn_digit(plain[:-1]) != plain[-1]:
            return None
        body = self.letters(plain[:-1], "card", back)
        return refilled(value, body + luhn_digit(body))

    def phone(self, value: str, back: bool) -> str | None:
        """The country code stays."""
        if not 7 <= sum(c.isdigit() for c in value) <= 15:
            return None
        code = re.match(r"(?:\+\d{1,3}(?=[ .(-]))?", value)[0]
        return code + self.letters(value[len(code) :], "phone", back)

    def text(self, text: str, back: bool = False) -> tuple[str, list[dict]]:
        """The text with its values replaced, and where each one stood in the text given.

        What is refused as one kind may be another, or hold a value further on. A pseudonym
        that would turn something refused into a value is permuted again, so that the new
        text is read like the old one and can be undone.
        """
        if not HINT.search(text):
            return text, []
        out, spans, end, at, refused = [], [], 0, 0, []
        while found := ANY.search(text, at):
            start = found.start()
            at = start + 1
            refused = [r for r in refused if r[2] > start]
            for kind, stop in readings(text, found):
                new = self.replace(kind, text[start:stop], back)
                while new is not None and (
                    self.begins_earlier(text, end, start, stop, new)
                    if kind in ("address", "secret")
                    else any(self.replace(k, (text[a:start] + new + text[stop:b])[: b - a]) is not None for k, a, b in refused)
                ):
                    new = self.replace(kind, new, back)
                if new is None:
                    refused.append((kind, start, stop))
                    continue
                out += [text[end:start], new]
                spans.append({"kind": kind, "start": start, "length": stop - start})
                end, at, refused = stop, stop, []
                break
        return "".join([*out, text[end:]]), spans

    def begins_earlier(self, text: str, end: int, start: int, stop: int, new: str) -> bool:
        """Whether a value would begin between ``end`` and ``start`` with ``new`` at ``start`` to ``stop``.

        Pseudonyms of addresses and secrets have digits in other places, so what is refused
        beside one says nothing about another.
        """
        first = end + len(text[end:start].rstrip(SPACED))
        at = min(first, 1)
        before = text[first - at : start]
        near = before + new + text[stop : stop + 16].partition("@")[0]
        while (found := ANY.search(near, at)) and found.start() < len(before):
            if any(self.replace(kind, near[found.start() : ending]) is not None for kind, ending in readings(near, found)):
                return True
            at = found.start() + 1
        return False


def readings(text: str, found: re.Match) -> Iterator[tuple[str, int]]:
    """Kind and end of each value that may start where ``found`` does, the likeliest first."""
    start = found.start()
    for kind in KINDS[KINDS.index(found.lastgroup) :]:
        match = found if kind == found.lastgroup else ALONE[kind].match(text, start)
        if match:
            for length in lengths(kind, match.group()):
                yield kind, start + length


def lengths(kind: str, value: str) -> list[int]:
    """How much of ``value`` may be one value: numbers of cards and accounts can have others, or words, behind them."""
    if kind == "iban" and value[:2] in IBAN_LENGTHS:
        ends = [m.end() for m in re.finditer("[^ ]", value)][IBAN_LENGTHS[value[:2]] - 1 :]
        return [n for n in ends[:1] if not value[n : n + 1].isalnum()]
    if kind != "card":
        return [len(value)]
    ends = [m.start() for m in re.finditer("[ -]|$", value)]
    long = [n for n in ends if sum(map(str.isdigit, value[:n])) >= 13]
    return sorted(long, key=lambda n: (not CARD_GROUPS.fullmatch(value[:n]), -n))


def refilled(shape: str, characters: str) -> str:
    """``characters`` with the blanks and hyphens of ``shape``."""
    left = iter(characters)
    return "".join(c if c in " -" else next(left) for c in shape)


def session_secret(spark: SparkSession) -> bytes:
    """The secret in the session setting ``spark.ridelens.pseudonymSecret``.

    Without it the session gets a random one, so its pseudonyms agree with each other
    but cannot be undone or matched later.
    """
    name = "spark.ridelens.pseudonymSecret"
    if not spark.conf.get(name, None):
        spark.conf.set(name, secrets.token_hex(32))
    return spark.conf.get(name).encode()


@lru_cache(maxsize=4)
def pseudonyms(secret: bytes) -> Pseudonyms:
    return Pseudonyms(secret)


def pseudonymise(docs: DataFrame, secret: bytes, text: str = "text", spans: str | None = "spans", back: bool = False) -> DataFrame:
    """Replace personal data in ``text`` by pseudonyms of the same format; all other columns stay.

    Replaced are e-mail addresses, IPv4 addresses, phone numbers, card numbers,
    account numbers, social security numbers, dates and long hexadecimal
    secrets, if they are valid for their kind. ``spans`` names an added column that
    lists kind, start and length of each in the text given (``None``: no such column).
    ``back=True`` undoes the replacement with the same secret. A null text stays null
    and has no spans. A column already named like ``spans`` is replaced.
    """
    kept = docs.drop(spans) if spans else docs
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())])
    schema = T.StructType([*kept.schema, *([T.StructField(spans, T.ArrayType(span))] if spans else [])])
    at = kept.columns.index(text)
    arrow_span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pseudonyms(secret)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                done = [(None, []) if t is None else own.text(t, back) for t in part.column(at).to_pylist()]
                columns = part.columns
                columns[at] = pa.array([t for t, _ in done], pa.string())
                if spans:
                    columns.append(pa.array([s for _, s in done], arrow_span))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(run, schema)
