"""Pseudonyms for personal data that keep the form of what they replace.

Numbers, dates, addresses and secrets are found, checked (calendar, check digits, ranges) and
replaced by another value of the same form.  The replacement is a keyed permutation: a Feistel
network over the characters, each within its own alphabet.  Separators stay where they are and do not
count, so a value has the same pseudonym in every document and every spelling; two values never share
one, and the key holder can undo it, but nobody else.
"""

from __future__ import annotations

import hashlib
import os
import re
import secrets
from datetime import date, timedelta
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.frames import map_texts, rewrite_texts, with_column
from logflow.session import table_path

ROUNDS = 10
#: Characters that are exchanged only for others of their own group; all others stay.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿßœ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝŸŒ")
_GROUP = {c: a for a in ALPHABETS for c in a}
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099


def _feistel(key: bytes, tweak: str, left: int, right: int, sizes: tuple[int, int],
             undo: bool = False) -> tuple[int, int]:
    """Permute a pair of numbers below ``sizes``; each round adds a keyed hash of one half."""
    half = [left, right]
    for r in reversed(range(ROUNDS)) if undo else range(ROUNDS):
        to = r % 2
        if sizes[to] > 1:
            length = sizes[to].bit_length() // 8 + 16
            said = f"{tweak}|{r}|{half[1 - to]}".encode()
            step = int.from_bytes(hashlib.shake_256(key + b"|" + said).digest(length))
            half[to] = (half[to] + (-step if undo else step)) % sizes[to]
    return half[0], half[1]


def permute_text(key: bytes, kind: str, text: str, undo: bool = False,
                 hexadecimal: bool = False) -> str:
    """``text`` with each letter and digit exchanged within its alphabet."""
    group = dict.fromkeys("0123456789abcdef", "0123456789abcdef") if hexadecimal else _GROUP
    places = [i for i, c in enumerate(text) if c in group]
    halves = places[: len(places) // 2], places[len(places) // 2:]
    numbers, sizes = [], []
    for half in halves:
        value, size = 0, 1
        for i in half:
            value = value * len(group[text[i]]) + group[text[i]].index(text[i])
            size *= len(group[text[i]])
        numbers.append(value)
        sizes.append(size)
    form = "".join(group[text[i]][0] for i in places)
    numbers = _feistel(key, f"{kind}|{form}", *numbers, tuple(sizes), undo=undo)
    out = list(text)
    for half, value in zip(halves, numbers, strict=True):
        for i in reversed(half):
            value, rest = divmod(value, len(group[text[i]]))
            out[i] = group[text[i]][rest]
    return "".join(out)


def permute_number(key: bytes, kind: str, value: int, size: int, undo: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``, repeated until the result is below it."""
    side = int(size ** 0.5) + 1
    while True:
        left, right = _feistel(key, kind, value // side, value % side, (side, side), undo=undo)
        value = left * side + right
        if value < size:
            return value


def luhn_digit(digits: str) -> int:
    """The check digit that payment card numbers add to ``digits``."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _iban_digits(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


#: Names of months in English, German, French and Spanish.
MONTHS = (
    "January February March April May June July August September October November December",
    "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec",
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre")
_MONTHS = {name.lower(): (number + 1, names.split())
           for names in reversed(MONTHS) for number, name in enumerate(names.split())}


def _valid_day(year: int, month: int, day: int) -> int | None:
    """The number of a real date within the range of pseudonyms."""
    try:
        number = date(year, month, day).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    return number if 0 <= number < _DAYS else None


class Pseudonymiser:
    """Finds personal data in texts and replaces it under ``key``."""

    EMAIL = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+")
    #: Named secrets, well-known access keys, and private keys.
    SECRET = re.compile(
        r"""((?:key|token|secret|passw(?:or)?d)["']?\s*[=:]\s*["']?)([^\s"'<>,;]{8,})"""
        r"""|()\b(AKIA[0-9A-Z]{16}|gh[pousr]_\w{30,}|sk-[\w-]{20,}|xox[abp]-[\w-]{10,})"""
        r"""|(-----BEGIN [A-Z ]*PRIVATE KEY-----)(.*?)(?=-----END|\Z)""", re.I | re.S)
    #: One of these stands in every text with a secret.
    _SECRET_MARKS = ("=", ":", "AKIA", "akia", "_", "sk-", "SK-", "xox", "XOX", "-----")
    IBAN = re.compile(r"([A-Z](?<![A-Za-z0-9].)[A-Z])(\d\d)((?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b")
    #: A run of digits and the separators within numbers; what it is, NUMBER tells.
    RUN = re.compile(r"[+(\d][\d .()/:-]{5,}\d")
    #: No letter or digit may touch a number, else it is part of a word such as a hash; a time may
    #: follow a date.
    NUMBER = re.compile(
        r"(?P<ip>(?<![^\W_])(?<!\.)\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)(?![^\W_]))"
        r"|(?P<iso>(?<![^\W_])\d{4}([-/.])\d\d?\3\d\d?(?:(?=T\d)|(?![^\W_])))"
        r"|(?P<day>(?<![^\W_])\d\d?([-/.])\d\d?\5\d{4}(?![^\W_]))"
        r"|(?P<phone>(?<![^\W_])(?:\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?![^\W_])"
        r"|(?:\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)[ .-]?)?\d{2,4}"
        # A space may also end the number, if a network address follows.
        r"(?:(?: (?!\d{1,3}(?:\.\d{1,3}){3}(?!\d))|[.-])?\d{2,4}){1,4}(?![^\W_])"
        r"|\(\d{3}\) ?\d{3}[ .-]\d{4}(?![^\W_])|\d{3}([ .-])\d{3}\7\d{4}(?![^\W_])))"
        r"|(?P<social>(?<![^\W_])\d{3}-\d\d-\d{4}(?![^\W_]))"
        r"|(?P<card>(?<![^\W_])(?:\d{4}([ -])\d{4}\10\d{4}\10\d{1,7}|\d{12,19})(?![^\W_]))")

    #: A date with the name of its month, the day before or after it.
    WORDED = re.compile(r"\b(\d{1,2})((?:st|nd|rd|th|\.)? (?:de )?)([^\W\d_]{3,10})(\.? (?:de )?)(\d{4})\b"
                        r"|\b([A-Z][a-z]{2,8})(\.? )(\d{1,2})((?:st|nd|rd|th)?,? )(\d{4})\b")

    def __init__(self, key: bytes):
        self.key = key
        self.found = 0
        self.pseudonym = lru_cache(maxsize=100_000)(self._pseudonym)

    def _pseudonym(self, kind: str, value: str) -> str:
        key = self.key
        if kind == "ip":
            parts = [int(x) for x in value.split(".")]
            if max(parts) > 255:
                return value
            n = permute_number(key, kind, int.from_bytes(bytes(parts)), 2**32)
            return ".".join(map(str, n.to_bytes(4)))
        if kind in ("iso", "day"):
            numbers = re.split(r"(\D)", value)
            forms = ["YmD"] if kind == "iso" else ["DmY", "mDY"]
            for form in forms:
                part = dict(zip(form, map(int, numbers[::2]), strict=True))
                if (new := self._date(part["Y"], part["m"], part["D"])) is not None:
                    new_part = {"Y": new.year, "m": new.month, "D": new.day}
                    numbers[::2] = [f"{new_part[f]:0{len(old)}}" for f, old in zip(form, numbers[::2], strict=True)]
                    return "".join(numbers)
            return value
        if kind == "phone" and value[0] == "+":
            code = re.match(r"\+[17]|\+\d\d?", value)[0]  # a third digit is not told from the number
            return code + permute_text(key, kind + code, value[len(code):])
        if kind == "card":
            digits = re.sub(r"\D", "", value)
            if luhn_digit(digits[:-1]) == int(digits[-1]):
                body = permute_text(key, kind, value[:-1])
                return body + str(luhn_digit(re.sub(r"\D", "", body)))
        if kind == "secret" and re.fullmatch(r"[0-9a-f]+", value):
            return permute_text(key, kind, value, hexadecimal=True)
        return permute_text(key, kind, value)

    def _date(self, year: int, month: int, day: int) -> date | None:
        """The pseudonym of a date, if there is such a day."""
        if (number := _valid_day(year, month, day)) is None:
            return None
        return date.fromordinal(_FIRST_DAY) + timedelta(permute_number(self.key, "date", number, _DAYS))

    def _worded_date(self, match: re.Match) -> str:
        day, a, name, b, year = match.groups()[:5]
        if day is None:
            name, a, day, b, year = match.groups()[5:]
        number, names = _MONTHS.get(name.lower(), (0, []))
        if (new := self._date(int(year), number, int(day))) is None:
            return match[0]
        self.found += 1
        a, b = (re.sub("st|nd|rd|th", "", x) for x in (a, b))
        month = names[new.month - 1]
        return f"{new.day}{a}{month}{b}{new.year}" if match[1] else f"{month}{a}{new.day}{b}{new.year}"

    def _new(self, kind: str, value: str) -> str:
        new = self.pseudonym(kind, value)
        self.found += new != value
        return new

    def _number(self, match: re.Match) -> str:
        # Letters beside the run are shown to NUMBER, which leaves them as they are.
        before = match.string[match.start() - 1: match.start()]
        after = match.string[match.end(): match.end() + 2]
        before, after = before if before.isalnum() else "", after if after[:1].isalnum() else ""
        new = self.NUMBER.sub(lambda m: self._new(m.lastgroup, m[0]), before + match[0] + after)
        return new[len(before): len(new) - len(after)]

    def _iban(self, match: re.Match) -> str | None:
        country, check, account = match.groups()
        plain = account.replace(" ", "")
        if int(check) != _iban_digits(country, plain):
            return None
        new = self._new("iban" + country, account)
        return f"{country}{_iban_digits(country, new.replace(' ', '')):02}{new}"

    def _secret(self, match: re.Match) -> str:
        head, value = next((a, b) for a, b in zip(*[iter(match.groups())] * 2, strict=True) if b)
        return (head or "") + self._new("secret", value)

    def replace(self, text: str) -> tuple[str, int]:
        """``text`` with pseudonyms, and how many values they replaced."""
        self.found = 0
        if any(mark in text for mark in self._SECRET_MARKS):
            text = self.SECRET.sub(self._secret, text)
        if "@" in text:
            text = self.EMAIL.sub(lambda m: self._new("email", m[0]), text)
        text = self.WORDED.sub(self._worded_date, text)
        parts, at = [], 0
        for match in self.IBAN.finditer(text):
            if new := self._iban(match):  # its digits are not looked at again
                parts += [self.RUN.sub(self._number, text[at: match.start()]), new]
                at = match.end()
        return "".join([*parts, self.RUN.sub(self._number, text[at:])]), self.found


@lru_cache(maxsize=4)
def _pseudonymiser(key: bytes) -> Pseudonymiser:
    return Pseudonymiser(key)


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all rows and other columns stay.

    Null and empty texts stay as they are.  Network addresses may change their length.
    """
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        tool = _pseudonymiser(key)
        texts = part.column("text").to_pylist()
        return with_column(part, "text", [t and tool.replace(t)[0] for t in texts])

    return rewrite_texts(docs, "text", run)


def pseudonym_report(docs: DataFrame, key: bytes) -> DataFrame:
    """doc_id, pseudonymised ``text`` and ``n_replaced``, the number of values replaced in it."""
    def run(part: pa.RecordBatch) -> dict:
        tool = _pseudonymiser(key)
        found = [tool.replace(t) if t else (t, 0) for t in part.column("text").to_pylist()]
        return {"doc_id": part.column("doc_id"), "text": [t for t, _ in found],
                "n_replaced": [n for _, n in found]}

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return map_texts(rows, "text", "doc_id bigint, text string, n_replaced bigint", run)


def secret_key() -> bytes:
    """The key in the variable PSEUDONYM_KEY, or else a random one that is forgotten after the run."""
    return os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)


def run_pseudonyms(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Replace the personal data in every text of the ``documents`` table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pseudonym_report(docs, key or secret_key())
