"""Text expressions: markup removal, Unicode trimming, tokens and IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag: '<', optional '/', an ASCII letter, then anything up to the next '>'.
TAG_PATTERN = r"</?[A-Za-z][^>]*>"

# Entities decoded after tags are removed, in this order; '&amp' (with or
# without its semicolon, since snippets are cut inside entities) goes last so
# that decoded text is never decoded again.
ENTITY_REPLACEMENTS = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&#39;", "'"),
]
AMP_PATTERN = r"&amp;?"

# Unicode White_Space plus the separators U+001C..U+001F: the characters
# Python's str.strip() removes.
_WS = r"[\s\x{1c}-\x{1f}]"
TRIM_PATTERN = rf"(?U)\A{_WS}+|{_WS}+\z"
UNICODE_SPACES = rf"(?U){_WS}+"  # what separates words

HANGUL_SYLLABLE = "[가-힣]"
# Hangul chunks of two to five syllables, matched greedily left to right.
DEFAULT_TOKEN_PATTERN = "[가-힣]{2,5}"
# Whole-token stopwords removed from the regex tokens.
DEFAULT_STOPWORDS = ("그리고", "하지만", "그래서", "이게", "저도", "정말", "너무", "진짜")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_markup(c: Column | str) -> Column:
    """Delete tags, then decode the common entities once; NULL stays NULL."""
    out = F.regexp_replace(_col(c), TAG_PATTERN, "")
    for entity, char in ENTITY_REPLACEMENTS:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.regexp_replace(out, AMP_PATTERN, "&")


def trim_unicode(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(_col(c), TRIM_PATTERN, "")


def has_hangul(c: Column | str) -> Column:
    return _col(c).rlike(HANGUL_SYLLABLE)


def link_review_id(link: Column | str) -> Column:
    """First 16 hex digits of the MD5 of the link's UTF-8 bytes; NULL as ''."""
    return F.substring(F.md5(F.coalesce(_col(link), F.lit(""))), 1, 16)


def parse_postdate(c: Column | str) -> Column:
    """``yyyyMMdd`` as a date when it is exactly 8 digits of a real date."""
    col = _col(c)
    parsed = F.try_to_date(col, "yyyyMMdd")
    return F.when(col.rlike(r"^[0-9]{8}$") & (F.year(parsed) >= 1), parsed)


def regex_tokens(text: Column | str, pattern: str = DEFAULT_TOKEN_PATTERN,
                 stopwords=DEFAULT_STOPWORDS) -> Column:
    """All non-overlapping matches of ``pattern``, minus whole-token stopwords.

    Repeats and order are kept; NULL text gives an empty array.
    """
    tokens = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")),
                                  F.lit(pattern), 0)
    if not stopwords:
        return tokens
    stop = F.array(*[F.lit(s) for s in stopwords])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def hangul_runs(text: Column | str) -> Column:
    """Maximal runs of Hangul syllables, in text order."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")),
                                F.lit(HANGUL_SYLLABLE + "+"), 0)


def fold_ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only, as SQL LIKE compares them."""
    return F.translate(_col(c), _UPPER, _LOWER)
