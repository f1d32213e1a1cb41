"""URL filtering by host and path rules and by long lists of single pages.

Few rules decide about whole hosts or folders. Beyond them a list of pages may hold many millions of
canonical URLs: it is first condensed into a blocked Bloom filter, which grows with the list up to a
stated size and is broadcast. A URL sets or tests eight bits, one in each word of a single block. Only URLs that pass it
meet the list in an exact hash join, which removes the filter's false hits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
MAX_BLOCKS = 1 << 20  # 512 bits each, 64 MB in all; up to 40 million URLs under 1% of other pages pass it
URLS_PER_BLOCK = 32
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for a page: no scheme, ``www.``, fragment, tracking parameters or last slash.

    Null for a null URL; without ``://`` the URL itself, trimmed.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: ~p.rlike(r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)") & (p != ""))
    place = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""))
    page = F.when(F.size(kept) > 0, F.concat(place, F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise(place)
    return F.when(url.contains("://"), page).otherwise(F.trim(url))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule ``(verdict, host, path)`` that fits, as text, and its verdict; else nulls.

    A rule fits its host and all subdomains of it where the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decided, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, decided).otherwise(verdict)
    return rule, verdict


def _bits(url: Column) -> list[Column]:
    """One bit in each word of a block, from six bits of a hash each."""
    h = F.xxhash64(url, F.lit("bits"))
    place = [F.shiftrightunsigned(h, 6 * w).bitwiseAND(F.lit(63)).cast("int") for w in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"), p) for p in place]


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def bloom_filter(listed: DataFrame, url: str, blocks: int) -> DataFrame:
    """``_block, _w0 ... _w7``: at most ``blocks`` rows, whatever the length of the list."""
    bits = [F.bit_or(b).alias(f"_w{w}") for w, b in enumerate(_bits(F.col(url)))]
    return listed.groupBy(_block(F.col(url), blocks).alias("_block")).agg(*bits)


def listed_pages(
    pages: DataFrame, listed: DataFrame, url: str = "url", listed_url: str = "url", max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """``pages`` with ``listed``: whether the page is on the list, whichever way it is spelled.

    A column of that name is replaced. Null URLs are on no list; null or repeated entries of the
    list change nothing. ``max_blocks`` bounds the filter that every executor holds, 64 bytes each; a
    longer list lets more pages through to the exact join and changes no result.
    """
    known = listed.select(canonical(F.col(listed_url)).alias("_page")).filter("_page is not null").distinct()
    blocks = max(1, min(max_blocks, -(-known.count() // URLS_PER_BLOCK)))
    columns = [c for c in pages.columns if c != "listed"]
    spelled = pages.select(*columns, canonical(F.col(url)).alias("_page")).withColumn("_block", _block(F.col("_page"), blocks))
    tested = spelled.join(F.broadcast(bloom_filter(known, "_page", blocks)), "_block", "left")
    hit = F.lit(True)
    for w, bit in enumerate(_bits(F.col("_page"))):
        hit = hit & (F.col(f"_w{w}").bitwiseAND(bit) != 0)
    tested = tested.select(*columns, "_page", F.coalesce(hit & F.col("_page").isNotNull(), F.lit(False)).alias("_hit"))
    exact = tested.filter("_hit").join(known.withColumn("listed", F.lit(True)), "_page", "left")
    exact = exact.select(*columns, F.coalesce("listed", F.lit(False)).alias("listed"))
    return exact.unionByName(tested.filter("not _hit").select(*columns, F.lit(False).alias("listed")))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]], url: str = "url", listed_url: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``; columns of these names are replaced.

    The longest rule that fits decides. Where none does, listed pages are blocked and all others
    allowed, those without a URL too.
    """
    rule, decided = matching_rule(F.col("host"), F.col("path"), rules)
    found = listed_pages(pages.drop("host", "path", "rule", "verdict"), listed, url, listed_url)
    found = found.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return found.withColumn("rule", rule).withColumn("verdict", F.coalesce(decided, by_list)).drop("listed")
