"""URL filtering by site rules and a large block list."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the Bloom filter; each has four 64-bit words, so the filter takes 4 MB at most.
BLOCKS = 1 << 17
_WORDS = 4


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One form for the addresses of one page, or null without a host.

    The scheme, a leading ``www.``, default ports, fragments, tracking parameters
    and a slash at the end do not count, nor does the order of parameters.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r":(80|443)$", ""), r"^www\.", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)(=|$)")))
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), tail))


def _bits(key: Column) -> tuple[Column, list[Column]]:
    """The block of a key and the bits that it sets there, one in each word."""
    spread = F.xxhash64(F.lit("bits"), key)
    bits = [
        F.expr(f"shiftleft(1L, cast(pmod(shiftright({{0}}, {6 * i}), 64) as int))".replace("{0}", "spread")) for i in range(_WORDS)
    ]
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)), [spread, *bits]


def _with_bits(df: DataFrame) -> DataFrame:
    """``df`` with the block and bits of its column ``key``."""
    block, (spread, *bits) = _bits(F.col("key"))
    return df.withColumn("block", block).withColumn("spread", spread).select(
        *df.columns, "block", *(b.alias(f"bit{i}") for i, b in enumerate(bits))
    )


def bloom_filter(keys: DataFrame) -> DataFrame:
    """A blocked Bloom filter of the column ``key``: one row per block in use, ``BLOCKS`` at most."""
    return _with_bits(keys.select("key")).groupBy("block").agg(*(F.bit_or(f"bit{i}").alias(f"word{i}") for i in range(_WORDS)))


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[UrlRule] = (),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``listed``.

    The longest rule that fits decides. Elsewhere a url is blocked if ``listed`` holds
    its canonical form in its column ``url``, and else allowed.

    The Bloom filter has a fixed size and is sent to all tasks; only urls that pass it
    meet the list in a hash join, which removes its false positives. A longer list
    thus costs more joined rows, never a wrong verdict. Null urls and urls without
    ``://`` have an empty host and path and are allowed. Repeated rows are judged
    alike; an empty list blocks nothing. Other columns are ignored.
    """
    url = F.col(url_col)
    host, path = F.coalesce(url_host(url), F.lit("")), F.coalesce(url_path(url), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), canonical_url(url).alias("key"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    rows = _with_bits(rows.withColumn("rule", rule).withColumn("verdict", verdict))

    keys = listed.select(canonical_url(F.col("url")).alias("key")).where("key is not null").distinct()
    checked = rows.join(F.broadcast(bloom_filter(keys)), "block", "left")
    passes = F.lit(True)
    for i in range(_WORDS):
        passes &= F.col(f"word{i}").bitwiseAND(F.col(f"bit{i}")) != 0
    columns = ["id", "host", "path", "rule", "verdict", "key"]
    checked = checked.withColumn("possible", F.coalesce(passes, F.lit(False)))
    hits = checked.where("possible").select(*columns).join(keys.withColumn("listed", F.lit(True)), "key", "left")
    others = checked.where("not possible").select(*columns, F.lit(False).alias("listed"))
    return hits.select(others.columns).unionByName(others).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )
