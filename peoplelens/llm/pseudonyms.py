"""Format-preserving pseudonyms for personal numbers, dates and addresses in text.

A validated value is replaced by another valid one of the same format, chosen
by a keyed permutation (an alternating Feistel network).  Equal values get
equal pseudonyms in every document, however they are punctuated, and without
the key nobody can tell which value a pseudonym stands for.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT = "struct<text: string, kinds: array<string>>"
_RESULT = pa.struct([("text", pa.string()), ("kinds", pa.list_(pa.string()))])
ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

#: What may be personal, most specific first.  Each find is then validated.
PATTERNS = {
    "secret": r"""(?i:\b(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?)(?P<secret_value>[0-9A-Za-z]{16,}(?![0-9A-Za-z]))""",
    "email": r"(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    "iso_date": r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\d-])",
    "date": r"(?<![\w./-])\d{1,2}(?P<sign>[./-])\d{1,2}(?P=sign)\d{4}(?![\w/-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}|\d(?:[ .-]\d\d){4})(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}(?P<wide>[ -])\d{6}(?P=wide)\d{5})(?![\w-])",
}
#: Characters in an account number, by country.
IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: Telephone country codes of two digits; 1 and 7 stand alone, all others have three.
TWO_DIGIT_COUNTRIES = set(
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
)
FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))


def permute(value: int, left: int, right: int, key: bytes, use: str) -> int:
    """The keyed permutation of 0 .. left * right - 1, for one ``use``."""
    a, b = divmod(value, right)
    for k in range(ROUNDS):
        noise = int.from_bytes(hashlib.blake2b(f"{use}|{left}|{right}|{k}|{b if k % 2 == 0 else a}".encode(), key=key, digest_size=24).digest())
        if k % 2 == 0:
            a = (a + noise) % left
        else:
            b = (b + noise) % right
    return a * right + b


def permute_digits(digits: str, key: bytes, use: str, valid: Callable[[str], bool] = lambda _: True) -> str:
    """Another digit string of the same length; walks on until one is ``valid``, which keeps the map one-to-one."""
    if len(digits) < 2:
        return digits
    half = len(digits) // 2
    while True:
        digits = str(permute(int(digits), 10**half, 10 ** (len(digits) - half), key, use)).zfill(len(digits))
        if valid(digits):
            return digits


def refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    rest = iter(digits)
    return re.sub(r"\d", lambda _: next(rest), shape)


def luhn(digits: str) -> int:
    """The check digit that belongs after ``digits``."""
    total = sum(sum(divmod(int(d) * (2 if k % 2 == 0 else 1), 10)) for k, d in enumerate(reversed(digits)))
    return -total % 10


def _card(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    if luhn(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    payload = permute_digits(digits[:-1], key, "card", lambda d: len(set(d + str(luhn(d)))) > 1)
    return refill(found, payload + str(luhn(payload)))


def _ssn(found: str, key: bytes) -> str | None:
    valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
    digits = found.replace("-", "")
    return refill(found, permute_digits(digits, key, "ssn", valid)) if valid(digits) else None


def _country(digits: str) -> str:
    """The country code that an international number begins with; no code is the beginning of another."""
    size = 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_COUNTRIES else 3
    return digits[:size]


def _phone(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    country = _country(digits) if found[0] == "+" else ""
    rest = digits[len(country) :]
    if not 7 <= len(rest) <= 15 - len(country):
        return None
    return refill(found, country + permute_digits(rest, key, "phone"))


def _ip(found: str, key: bytes) -> str | None:
    parts = [int(x) for x in found.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts)), 1 << 16, 1 << 16, key, "ip")
    return ".".join(map(str, value.to_bytes(4)))


def _iban_rest(plain: str) -> int:
    """What an account number leaves when divided by 97; 1 if it is valid."""
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _is_iban(found: str) -> bool:
    plain = found.replace(" ", "")
    return 15 <= len(plain) <= 34 and _iban_rest(plain) == 1


def _account(found: str) -> str:
    """The account number at the beginning of ``found``, without upper-case words or numbers that follow it.

    It has its country's size.  If no group ends there, it is the longest valid
    run of groups, or else the first group alone, so that the others are still
    searched for personal values.
    """
    runs = [found[: group.end()] for group in re.finditer("[^ ]+", found)]
    sized = (run for run in runs if len(run.replace(" ", "")) == IBAN_SIZES.get(found[:2]))
    return next(sized, None) or next(filter(_is_iban, reversed(runs)), runs[0])


def _iban(found: str, key: bytes) -> str | None:
    if not _is_iban(found):
        return None
    plain = found.replace(" ", "")
    account = refill(plain[4:], permute_digits(re.sub(r"\D", "", plain[4:]), key, "iban"))
    plain = iter(f"{plain[:2]}{98 - _iban_rest(plain[:2] + '00' + account):02}{account}")
    return "".join(c if c == " " else next(plain) for c in found)


def _day(year: str, month: str, day: str) -> int | None:
    try:
        value = dt.date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return None
    return value if FIRST_DAY <= value <= LAST_DAY else None


def _other_day(day: int, key: bytes) -> dt.date:
    half = 271  # 271 * 271 is the least square above the number of days
    value = day - FIRST_DAY
    while True:
        value = permute(value, half, half, key, "date")
        if value <= LAST_DAY - FIRST_DAY:
            return dt.date.fromordinal(FIRST_DAY + value)


def _iso_date(found: str, key: bytes) -> str | None:
    day = _day(*found.split("-"))
    return None if day is None else _other_day(day, key).isoformat()


def _date(found: str, key: bytes) -> str | None:
    """Day first, unless only month first is a date."""
    sign = re.search(r"\D", found)[0]
    a, b, year = found.split(sign)
    day, month_first = _day(year, b, a), False
    if day is None:
        day, month_first = _day(year, a, b), True
    if day is None:
        return None
    while True:
        new = _other_day(day, key)
        if not month_first or new.day > 12:  # else it would read as day first
            a, b = (new.month, new.day) if month_first else (new.day, new.month)
            return f"{a:02}{sign}{b:02}{sign}{new.year}"
        day = new.toordinal()


def _characters(found: str, key: bytes, use: str) -> str:
    """Letters and digits of ``found`` permuted, each within its kind."""
    kinds = [(r"[0-9]", "0123456789"), (r"[a-z]", "abcdefghijklmnopqrstuvwxyz"), (r"[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")]
    if re.fullmatch(r"[0-9a-f]*", found):
        kinds = [(r"[0-9a-f]", "0123456789abcdef")]
    for pattern, letters in kinds:
        own = re.findall(pattern, found)
        if own:
            value = 0
            for c in own:
                value = value * len(letters) + letters.index(c)
            half = len(own) // 2
            # what stands around these characters takes part, so that "a1" and "b1" differ in their digits too
            value = permute(value, len(letters) ** half, len(letters) ** (len(own) - half), key, f"{use}|{re.sub(pattern, '#', found)}")
            new = []
            for _ in own:
                value, c = divmod(value, len(letters))
                new.append(letters[c])
            rest = iter(reversed(new))
            found = re.sub(pattern, lambda _: next(rest), found)
    return found


def _email(found: str, key: bytes) -> str:
    name, _, host = found.partition("@")
    return f"{_characters(name, key, 'email|' + host.lower())}@{host}"


REPLACE = {"card": _card, "ssn": _ssn, "phone": _phone, "ip": _ip, "iban": _iban, "iso_date": _iso_date, "date": _date, "email": _email}


def replace(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with pseudonyms for its personal values, and the kind of each value replaced."""
    kinds: list[str] = []
    parts: list[str] = []
    at = 0
    while found := FIND.search(text, at):
        kind = next(k for k in PATTERNS if found[k] is not None)
        old = _account(found[0]) if kind == "iban" else found[0]
        if kind == "secret":
            value = found["secret_value"]
            new = old[: -len(value)] + _characters(value, key, "secret")
        else:
            new = REPLACE[kind](old, key)
        parts += [text[at : found.start()], old if new is None else new]
        at = found.start() + len(old)
        if new is not None:
            kinds.append(kind.removeprefix("iso_"))
    return "".join(parts) + text[at:], kinds


def _replace_all(column: pa.Array, key: bytes) -> pa.Array:
    once = cache(lambda text: replace(text, key))
    maybe = pc.match_substring_regex(column, "[0-9@=:]").fill_null(False).to_pylist()
    texts, kinds = column.to_pylist(), [[]] * len(column)
    for k in (k for k, yes in enumerate(maybe) if yes):
        texts[k], kinds[k] = once(texts[k])
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(kinds, pa.list_(pa.string()))], fields=list(_RESULT))


def pseudonymise(text: Column, key: bytes) -> Column:
    """Each text with pseudonyms for valid card, bank, phone and social-security numbers, dates, IP and mail addresses and secrets.

    A struct: ``text``, and ``kinds`` with the kind of every replacement in
    order.  Numbers that fail their check digit or calendar stay as they are; a
    null text stays null.
    """

    def run(column: pa.Array) -> pa.Array:
        return _replace_all(column, key)

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, RESULT)(text)
