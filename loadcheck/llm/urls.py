"""Filtering URLs by rules for hosts and paths, and by a weighted vocabulary.

Rules come first. Where none fits, the words of the URL decide: an Aho-Corasick automaton
finds all terms in one pass, and a URL is blocked for one strict term or for several
distinct soft ones. A term counts only between characters that are neither letters nor digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that block a URL by themselves.
STRICT_TERMS = ("casino", "escort", "hentai", "malware", "phishing", "pills", "porn", "sex", "spam", "viagra", "warez", "xxx")
# Terms that block a URL only if several of them occur.
SOFT_TERMS = ("ad", "ads", "affiliate", "bet", "bonus", "cheap", "click", "coupon", "crack", "deal", "discount", "download", "farm", "free", "loan", "pill", "popup", "promo", "torrent", "track", "tracker", "win")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: str) -> Column:
    """What follows the first :// up to / ? # or the end, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), _UPPER, _LOWER)


def path(url: str) -> Column:
    """What follows the host up to ? # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term in (*soft, *strict):
        found.add_word(term, (term, term in strict))
    found.make_automaton()
    return found


def vocabulary_blocks(url: str | None, strict: tuple[str, ...], soft: tuple[str, ...], several: int) -> bool:
    """Whether the terms in a URL are enough to block it."""
    url, hits = (url or "").lower(), set()
    for end, (term, certain) in _automaton(strict, soft).iter(url):
        begin = end - len(term) + 1
        if (begin == 0 or not url[begin - 1].isalnum()) and not url[end + 1 : end + 2].isalnum():
            if certain:
                return True
            hits.add(term)
    return len(hits) >= several


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    several: int = 2,
) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to rows with a url.

    A rule is (verdict, "host/path"): it fits its host and all subdomains, for paths that begin
    with the rule's. The longest rule that fits decides and is named; otherwise rule is null
    and the vocabulary decides. A null url, or one without ://, has an empty host and path and
    fits no rule; a null url is allowed. Columns of these four names are replaced.
    """
    judged = pages.withColumns({"host": host("url"), "path": path("url")})
    which = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((F.col("host") == domain) | F.col("host").endswith(f".{domain}")) & F.col("path").startswith(slash + rest)
        which = F.when(fits, F.lit(rule)).otherwise(which)
    by_rule = F.lit(None).cast("string")
    for verdict, rule in rules:
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)

    @F.pandas_udf("boolean")
    def blocked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            yield pd.Series([vocabulary_blocks(u, strict, soft, several) for u in urls], dtype=bool)

    by_words = F.when(blocked("url"), F.lit("block")).otherwise(F.lit("allow"))
    return judged.withColumn("rule", which).withColumn("verdict", F.coalesce(by_rule, by_words))
