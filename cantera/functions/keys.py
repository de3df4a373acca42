"""Column expressions that key companies and places for matching.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal forms and articles the store's save rule blanks out of company names
# (whole words; a dot may follow each letter of sa, sas and srl).
NAME_NOISE_WORDS = (
    r"s\.?a\.?s?",
    r"s\.?r\.?l\.?",
    "sociedad anonima",
    "sociedad de responsabilidad limitada",
    "ltda",
    "inc",
    "corp",
    "el",
    "la",
    "los",
    "las",
    "de",
    "del",
)

# Shared mail, hosting and social domains: two different firms may share them,
# so they never identify a company and never merge two.
GENERIC_DOMAINS = (
    "gmail.com",
    "hotmail.com",
    "yahoo.com",
    "yahoo.com.ar",
    "outlook.com",
    "live.com",
    "wix.com",
    "wixsite.com",
    "wordpress.com",
    "blogspot.com",
    "blogspot.com.ar",
    "facebook.com",
    "instagram.com",
    "linkedin.com",
    "twitter.com",
    "x.com",
    "google.com",
    "sites.google.com",
    "mercadolibre.com.ar",
    "wa.me",
)

# (?U) makes \b Unicode-aware, so letters such as ñ or é count as word letters.
_NOISE_PATTERN = r"(?U)\b(" + "|".join(NAME_NOISE_WORDS) + r")\b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(name: Column | str) -> Column:
    """The store's company name key.

    Lower-case; legal forms and articles become a space; every character other
    than a-z, 0-9, ñ and space becomes a space; leading and trailing spaces go.
    Inner runs of spaces stay and accented letters other than ñ become spaces.
    """
    lowered = F.lower(F.coalesce(_col(name), F.lit("")))
    no_noise = F.regexp_replace(lowered, _NOISE_PATTERN, " ")
    return F.trim(F.regexp_replace(no_noise, "[^a-z0-9ñ ]", " "))


def raw_domain(web: Column | str) -> Column:
    """Web domain of a URL as the store keys it (not a URL host).

    Lower-case; drop a leading http:// or https://, then a leading www.; keep the
    text before the first '/'. Ports and a query with no slash before it stay.
    Nothing is trimmed first. An empty result is null.
    """
    lowered = F.lower(F.coalesce(_col(web), F.lit("")))
    stripped = F.regexp_replace(F.regexp_replace(lowered, r"^https?://", ""), r"^www\.", "")
    return F.nullif(F.substring_index(stripped, "/", 1), F.lit(""))


def domain_key(web: Column | str) -> Column:
    """The company domain key: ``raw_domain`` with shared domains nulled."""
    dom = raw_domain(web)
    return F.when(dom.isin(*GENERIC_DOMAINS), F.lit(None).cast("string")).otherwise(dom)


def site_key(web: Column | str) -> Column:
    """The domain that identifies a firm: ``domain_key`` without outer white space, port and query."""
    host = raw_domain(F.regexp_replace(js_trim(web), r"(?s)\?.*", ""))
    host = F.nullif(F.regexp_replace(host, r":[0-9]*\z", ""), F.lit(""))
    return F.when(~host.isin(*GENERIC_DOMAINS), host)


def plain_name_key(name: Column | str) -> Column:
    """``name_key`` of the name without its accents, so that they make no difference."""
    return name_key(strip_accents(F.lower(_col(name))))


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is an ASCII letter or digit
    followed only by combining marks, paired with that base character.

    Built from the Unicode database, so it covers every such letter of the
    Basic Multilingual Plane (á, Ñ, ü, ç, ...).
    """
    src, dst = [], []
    for code in range(0x80, 0x10000):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        base, marks = decomposed[0], decomposed[1:]
        if len(decomposed) > 1 and base.isascii() and base.isalnum() and all(
            0x300 <= ord(m) <= 0x36F for m in marks
        ):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(text: Column | str) -> Column:
    """Replace accented letters by their base letter and drop combining marks."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(_col(text), src, dst), r"[\u0300-\u036f]", "")


def fold_key(text: Column | str) -> Column:
    """Join key for place and free-text names.

    Lower-case, strip accents (ñ becomes n), every character other than a-z,
    0-9 and space becomes a space, runs of spaces collapse, then trim.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    ascii_only = F.regexp_replace(strip_accents(lowered), "[^a-z0-9 ]", " ")
    return F.trim(F.regexp_replace(ascii_only, " +", " "))


def js_trim(text: Column | str) -> Column:
    """Trim all Unicode white space and the byte-order mark at both ends."""
    return F.regexp_replace(_col(text), r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+$", "")


def cuit_digits(raw: Column | str) -> Column:
    """Tax-id key: the digits of the text, kept only when there are exactly 11."""
    digits = F.regexp_replace(F.coalesce(_col(raw), F.lit("")), "[^0-9]", "")
    return F.when(F.length(digits) == 11, digits)


def is_valid_cuit(cuit: Column | str) -> Column:
    """A stored tax id must be exactly 11 ASCII digits (no spaces or dashes)."""
    return _col(cuit).rlike(r"^[0-9]{11}\z")
