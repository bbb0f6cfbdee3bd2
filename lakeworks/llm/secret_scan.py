"""Secrets in text: keyword automaton, patterns anchored at its hits, checksum validation."""

from __future__ import annotations

import base64
import binascii
import json
import re
import zlib
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ["assign", "access", "hex", "github", "npm", "jwt", "private_key", "payment", "chat", "maps"]

SPANS = "array<struct<kind:string,start:int,end:int>>"

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

ASSIGNED = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
LONG_HEX = re.compile(r"[0-9a-f]{24,}")


def has_crc32_ending(token: str) -> bool:
    """True if the last six characters are the base-62 CRC-32 of what stands between them and the prefix."""
    body, check = token.partition("_")[2][:-6], token[-6:]
    value = 0
    for c in check:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


def has_json_header(token: str) -> bool:
    """True if the part before the first dot is base64url JSON that names an algorithm."""
    head = token.partition(".")[0]
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (binascii.Error, ValueError, TypeError, RecursionError):
        return False


#: Keyword in lower case: the kind, the pattern that must match at the keyword, and what a match must pass.
RULES = {
    **dict.fromkeys(
        ["password", "passwd", "secret", "token", "apikey", "api_key"], ("assign", ASSIGNED, lambda m: len(m[2]) >= 6)
    ),
    "akia": ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    **dict.fromkeys(
        ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
        ("github", re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: has_crc32_ending(m[0])),
    ),
    "npm_": ("npm", re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: has_crc32_ending(m[0])),
    # The later parts are optional, so that a first part without them is covered too, and read only once.
    "eyj": (
        "jwt",
        re.compile(r"eyJ[\w-]++(\.eyJ[\w-]++\.[\w-]++)?", re.ASCII),
        lambda m: m[1] is not None and has_json_header(m[0]),
    ),
    "-----begin": (
        "private_key",
        re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----"),
        lambda m: True,
    ),
    "sk_live_": ("payment", re.compile(r"sk_live_[A-Za-z0-9]{24,}"), lambda m: True),
    "xox": ("chat", re.compile(r"xox[abprs]-[A-Za-z0-9-]{10,}"), lambda m: True),
    "aiza": ("maps", re.compile(r"AIza[\w-]{35}(?![\w-])", re.ASCII), lambda m: True),
}


@cache
def keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, (kind, pattern, passes) in RULES.items():
        found.add_word(word, (len(word), kind, pattern, passes))
    found.make_automaton()
    return found


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) of every secret, in code points, by start and then by kind.

    Matches of one kind don't overlap: the leftmost counts, and one that fails its check still
    covers its span. Long hexadecimal runs have no keyword, so one linear pattern finds them. No keyword
    lies inside another of its kind, so the automaton finds those of a kind in the order of their starts.
    """
    if not text:
        return []
    spans = [("hex", m.start(), m.end()) for m in LONG_HEX.finditer(text)]
    covered: dict[str, int] = {}
    for last, (size, kind, pattern, passes) in keywords().iter(_lower_ascii(text)):
        start = last + 1 - size
        if start >= covered.get(kind, 0) and (m := pattern.match(text, start)):
            covered[kind] = m.end()
            if passes(m):
                spans.append((kind, m.start(), m.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _lower_ascii(text: str) -> str:
    """A-Z in lower case; other characters keep their form, so positions stay the same."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def secret_spans(text: Column) -> Column:
    """All secrets of each text as an array of (kind, start, end); null and empty texts give an empty array."""

    @F.pandas_udf(SPANS)
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t)] for t in texts])

    return of_batch(text)
