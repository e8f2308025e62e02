"""Format-preserving pseudonyms for personal data and credentials in texts.

Every value found is read as a number within the range of its format, moved
by a keyed Feistel permutation of that range and written back in the same
layout.  A valid card number becomes another valid card number, a date another
date.  Equal values get equal pseudonyms in all documents, different values
different ones, and the holder of the key can reverse them.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from bisect import bisect_right
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from ordertide.llm.texts import of_texts, text_function

ROUNDS = 8
#: Characters of a secret that are permuted as one number.
SECRET_PART = 512
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``; ``back`` reverses it.

    Balanced Feistel rounds permute the next even number of bits, and results
    outside the range are permuted again until they fall inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            seen = left if back else right
            said = hashlib.shake_256(b"%s|%s|%d|%d|" % (key, kind.encode(), size, turn) + seen.to_bytes(width))
            mixed = int.from_bytes(said.digest(width)) & mask
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        value = left << half | right
        if value < size:
            return value


def _luhn(digits: str) -> int:
    """Sum of the card-number check; a valid number gives a multiple of ten."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled)


def _put(layout: str, symbols: str) -> str:
    """Write ``symbols`` over the letters and digits of ``layout``."""
    rest = iter(symbols)
    return "".join(next(rest) if c.isalnum() else c for c in layout)


def _case(c: str) -> tuple[bool, bool, bool]:
    return c.isdecimal(), c.islower(), c.isupper()


class Alphabets(dict):
    """Letters or digits of one case among the ASCII characters, or among 256 code points beyond them."""

    def __missing__(self, key: tuple[int, tuple]) -> str:
        first, case = key
        points = range(128) if not first else range(max(first, 128), (first | 255) + 1)
        self[key] = found = "".join(c for c in map(chr, points) if c.isalnum() and _case(c) == case)
        return found

    def of(self, c: str) -> str:
        """The characters that may stand for ``c``."""
        return self[0 if c.isascii() else max(ord(c) & ~255, 128), _case(c)]


ALPHABETS = Alphabets()


def _characters(text: str, key: bytes, kind: str) -> str:
    """Permute letters and digits within their classes; a hexadecimal text stays one."""
    plain = [c for c in text if c.isalnum()]
    hexadecimal = len(plain) >= 16 and not set(plain) - set("0123456789abcdef")
    classes = ["0123456789abcdef" if hexadecimal else ALPHABETS.of(c) for c in plain]
    value, size = 0, 1
    for c, symbols in zip(plain, classes):
        value, size = value * len(symbols) + symbols.index(c), size * len(symbols)
    value, made = permute(value, size, key, kind), []
    for symbols in reversed(classes):
        value, at = divmod(value, len(symbols))
        made.append(symbols[at])
    return _put(text, "".join(reversed(made)))


def _card(m: re.Match, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", m[0])
    if _luhn(digits) % 10 or len(set(digits)) == 1:
        return None
    n = len(digits) - 2  # the first digit names the network, the last one checks
    body = digits[0] + str(permute(int(digits[1:-1]), 10 ** n, key, "card")).zfill(n)
    return _put(m[0], body + str(-_luhn(body + "0") % 10))


def _iban(m: re.Match, key: bytes) -> str | None:
    plain = m[0].replace(" ", "")
    check = lambda x: int("".join(str(int(c, 36)) for c in x)) % 97
    if check(plain[4:] + plain[:4]) != 1:
        return None
    body = _characters(plain[4:], key, "iban")
    return _put(m[0], f"{plain[:2]}{98 - check(body + plain[:2] + '00'):02d}{body}")


def _social_security(m: re.Match, key: bytes) -> str | None:
    area, group, serial = int(m["area"]), int(m["group"]), int(m["serial"])
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    area -= 1 + (area > 666)
    value = permute((area * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, "social security")
    area, group, serial = value // (99 * 9999), value // 9999 % 99, value % 9999
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _phone(m: re.Match, key: bytes) -> str | None:
    """North American numbers keep valid area and exchange codes; others keep their country code."""
    code, rest = m["code"] or "", m[0][len(m["code"] or ""):]
    digits = re.sub(r"\D", "", rest)
    if code in ("", "+1", "1"):
        if not re.fullmatch(r"\D*[2-9]\d\d\D{1,2}[2-9]\d\d[ .-]\d{4}", rest):
            return None
        area, exchange, line = int(digits[:3]) - 200, int(digits[3:6]) - 200, int(digits[6:])
        value = permute((area * 800 + exchange) * 10_000 + line, 6_400_000_000, key, "phone")
        made = f"{value // 8_000_000 + 200}{value // 10_000 % 800 + 200}{value % 10_000:04d}"
    elif 6 <= len(digits) <= 13:
        made = str(permute(int(digits), 10 ** len(digits), key, f"phone {code}")).zfill(len(digits))
    else:
        return None
    return code + _put(rest, made)


def _address(m: re.Match, key: bytes) -> str | None:
    parts = [int(x) for x in m[0].split(".")]
    return ".".join(map(str, permute(int.from_bytes(parts), 2 ** 32, key, "ip").to_bytes(4))) if max(parts) < 256 else None


def _date(m: re.Match, key: bytes) -> str | None:
    """A date in any of the layouts year-month-day, day/month/year or month/day/year."""
    a, b, c = (int(x) for x in re.split(r"\D", m[0]))
    order = "ymd" if a > 31 else "dmy" if b <= 12 else "mdy"
    found = dict(zip(order, (a, b, c)))
    try:
        day = datetime.date(found["y"], found["m"], found["d"]).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    day = datetime.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
    parts = {"y": f"{day.year:04d}", "m": f"{day.month:02d}", "d": f"{day.day:02d}"}
    return _put(re.sub(r"\d+", lambda x: "0" * (4 if len(x[0]) == 4 else 2), m[0]), "".join(parts[x] for x in order))


def _secret(m: re.Match, key: bytes) -> str:
    value = m["value"]
    # Long values go in parts of equal length, because the numbers that stand for them would grow too large.
    n = -(-len(value) // SECRET_PART)
    edges = [len(value) * i // n for i in range(n + 1)]
    made = "".join(_characters(value[a:b], key, "secret") for a, b in zip(edges, edges[1:]))
    return m[0][:m.start("value") - m.start()] + made + m[0][m.end("value") - m.start():]


def _access_key(m: re.Match, key: bytes) -> str:
    return m[0][:4] + _characters(m[0][4:], key, "access key")


def _email(m: re.Match, key: bytes) -> str:
    name, _, domain = m[0].partition("@")
    return f"{_characters(name, key, 'email')}@{domain}"


#: Letters of scripts without blanks (Thai to Khmer, Chinese, Japanese), whose text runs on into an address.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
#: A name in other letters starts after such text; a name that ends in such letters is taken with all before it.
NAME = (rf"(?:(?:(?<![\w.%+-])|(?<=[{UNSPACED}]))(?:[^\W{UNSPACED}]|[.%+-]){{1,64}}|"
        rf"(?<![\w.%+-])[\w.%+-]{{0,63}}[{UNSPACED}])")

#: Kind, a pattern that every such value matches in part, the value's pattern and its pseudonym.  What an
#: earlier kind takes is closed to later ones; a pseudonym of None says that the value failed its validation.
KINDS = [(kind, re.compile(hint), re.compile(pattern), make) for kind, hint, pattern, make in (
    ("secret", r"[=:]\s{0,3}[\"']?[\w+/.~-]{8}", r"(?i:pass(?:word|wd)?|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]"
     r"\s{0,3}[\"']?(?P<value>[\w+/.~-]{8,})", _secret),
    ("access key", "A[KS]IA", r"\bA[KS]IA[0-9A-Z]{16}\b", _access_key),
    ("email", "@", NAME + r"@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9_])", _email),
    ("iban", r"[A-Z]{2}\d\d", r"\b[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b", _iban),
    ("ip address", r"\d\.\d", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    ("date", r"\d[-/.]\d", r"(?<![\d/.-])(?:\d{4}([-/.])\d\d?\1\d\d?|\d\d?([-/.])\d\d?\2\d{4})(?![-/.]?\d)", _date),
    ("social security", r"\d-\d\d-\d", r"(?<![\d-])(?P<area>\d{3})-(?P<group>\d\d)-(?P<serial>\d{4})(?![\d-])",
     _social_security),
    ("card", r"\d(?:[ -]?\d){12}", r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)", _card),
    ("phone", r"\d\d[ .-]\d\d", r"(?<![\w.+])(?P<code>\+\d{1,3}(?=[ .(-])|1(?=[ .-]))?[ .-]?(?:\(\d{1,4}\)[ .-]?)?"
     r"\d{2,8}(?:[ .-]\d{2,8}){1,4}(?![\w-])", _phone))]


def pseudonyms(text: str, key: bytes) -> tuple[str, list[str]]:
    """``text`` with every value replaced, and the kinds of the values in order."""
    taken: list[tuple[int, int, str, str]] = []
    for kind, hint, pattern, make in KINDS:
        if hint.search(text):
            starts, found = [start for start, *_ in taken], []
            for m in pattern.finditer(text):
                # Values of earlier kinds are in order, so only the two neighbours can overlap.
                i = bisect_right(starts, m.start())
                free = (not i or taken[i - 1][1] <= m.start()) and (i == len(taken) or m.end() <= starts[i])
                if free and (made := make(m, key)) is not None:
                    found.append((*m.span(), made, kind))
            taken = sorted(taken + found)
    parts, at = [], 0
    for start, end, made, _ in taken:
        parts += [text[at:start], made]
        at = end
    return "".join([*parts, text[at:]]), [kind for *_, kind in taken]


def pseudonymiser(key: bytes) -> Callable[[object], Column]:
    """Column function ``text -> struct<text, kinds>``."""
    def make():
        def of_text(text: bytes | None) -> tuple:
            return pseudonyms(text.decode(), key) if text is not None else (None, [])
        return of_text

    return text_function(make, "struct<text: string, kinds: array<string>>")


def pseudonymise(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data and credentials by keyed pseudonyms of the same format.

    Returns one row per row of ``docs``: ``doc_id``, the new ``text`` and the
    ``kinds`` of the values replaced, in order.  Null texts stay null and
    texts without such values stay as they are; numbers that fail their
    format's check (card, account and calendar rules) are left alone.  Keep
    ``key`` secret, and use one key wherever equal values must stay linked.
    """
    return of_texts(docs, pseudonymiser(key), id_col, text_col)


@cache
def _new_key(application: str) -> bytes:
    return secrets.token_hex(32).encode()


def session_key(spark: SparkSession) -> bytes:
    """The key in the setting ``spark.pseudonym.secret``, or a random one that lasts as long as the application.

    Give the setting when the application starts, to keep pseudonyms linked
    between runs.  Spark then hides it from its event log; it does not hide
    settings that are made later.  The key never enters the output.
    """
    given = spark.conf.get("spark.pseudonym.secret", None)
    return given.encode() if given else _new_key(spark.sparkContext.applicationId)
