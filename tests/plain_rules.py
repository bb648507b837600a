"""Plain-Python statements of the export parsing rules, used to check the Spark versions.

Written from the rules, independently of the Spark expressions: regular
expressions pick the form, the standard library validates the calendar.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

# Unicode White_Space characters (Java's (?U)\s).
_WS = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]


def strip(text: str) -> str:
    return text.strip(_WS)


def _stamp(y, mo, d, h=0, mi=0, s=0, us=0):
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(us))
    except ValueError:
        return None


def parse_date(text: str | None):
    if text is None:
        return None
    s = strip(text)
    m = re.fullmatch(
        r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?", s,
        re.ASCII,
    )
    if m:
        y, mo, d, h, mi, sec, frac = m.groups()
        us = int((frac or "0")[:6].ljust(6, "0"))
        return _stamp(y, mo, d, h or 0, mi or 0, sec or 0, us)
    m = re.fullmatch(
        r"(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?(?:\s*([AaPp][Mm]))?)?", s, re.ASCII
    )
    if m:
        a, b, y, h, mi, sec, ampm = m.groups()
        a, b = int(a), int(b)
        month, day = (b, a) if a > 12 else (a, b)
        if h is None:
            return _stamp(y, month, day)
        h = int(h)
        if ampm:
            if not 1 <= h <= 12:
                return None
            h = h % 12 + (12 if ampm.upper() == "PM" else 0)
        return _stamp(y, month, day, h, mi, sec or 0)
    m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})", s, re.ASCII)
    if m:
        return _stamp(*m.groups())
    m = re.fullmatch(r"([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})", s, re.ASCII)
    if m:
        name, d, y = m.groups()
        if name.lower() not in MONTHS:
            return None
        return _stamp(y, MONTHS.index(name.lower()) + 1, d)
    if re.fullmatch(r"\d{4}", s, re.ASCII):
        return _stamp(s, 1, 1)
    return None


_NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)
_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def parse_number(text: str | None, type_name: str):
    if text is None:
        return None
    s = strip(text)
    if not _NUMBER.fullmatch(s):
        return None
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None
    if type_name in _RANGES:
        lo, hi = _RANGES[type_name]
        if d != d.to_integral_value() or not lo <= d <= hi:
            return None
        return float(int(d))
    if type_name.startswith("decimal"):
        cents = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return float(cents) if abs(cents) < 10**10 else None
    value = float(s)
    return value if value not in (float("inf"), float("-inf")) else None


def normalize_text(text: str | None):
    return None if text is None else strip(text).upper()
