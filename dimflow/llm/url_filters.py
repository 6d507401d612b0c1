"""Allow and block decisions for page addresses, carried over to their aliases.

Rules name a host and the beginning of a path. Addresses that redirect to each
other, or name each other as their canonical form, are one page under several
names: a block of one name holds for all that no rule allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.operators.components import connected_components

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """An address without scheme and fragment, by which equal pages meet; NULL without a host."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url_host(url) != "", F.concat(url_host(url), F.when(rest == "", "/").otherwise(rest)))


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(url, target) of canonical links and immediate redirects in the pages' HTML."""
    html, url = F.col(html_column), F.col(url_column)
    tag = F.regexp_extract(html, r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    canonical = F.regexp_extract(tag, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(html, r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    redirect = F.regexp_extract(refresh, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    root = F.regexp_extract(url, r"(?s)^(.*?:)//[^/?#]*", 0)
    target = F.explode(F.array(canonical, redirect))
    return (pages.select(url.alias("url"), root.alias("root"), target.alias("target")).where("target <> ''")
            .select("url", F.when(F.col("target").startswith("//"), F.concat(F.regexp_extract("root", r"^(.*?:)//", 1), "target"))
                    .when(F.col("target").startswith("/"), F.concat("root", "target")).otherwise(F.col("target")).alias("target")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else NULL.

    A rule (host, path, verdict) fits its host and all subdomains, for paths
    that begin with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], links: DataFrame | None = None,
               url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``links`` (url, target) are redirects and canonical links; by default those
    in the pages' HTML. A page that a rule fits gets the rule's verdict. Any
    other page is blocked if one of its aliases is, unless a rule allows one of
    them, and allowed otherwise.

    A NULL url, or one without ``://``, has an empty host and path and no
    aliases, and is allowed. Links with a NULL end are ignored. Columns of
    ``pages`` with the names above are replaced. An empty table gives an empty
    result.
    """
    url = F.col(url_column)
    links = page_links(pages, url_column, html_column) if links is None else links
    known = (links.select(F.explode(F.array("url", "target")).alias("url")))
    ends = links.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b"))
    hashed = connected_components(ends.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
                                  .where(ends["a"].isNotNull() & ends["b"].isNotNull()))
    names = (known.select(F.xxhash64(_address(F.col("url"))).alias("node"),
                          matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)["verdict"].alias("v"))
             .join(hashed, "node"))
    classes = names.groupBy("component").agg(
        (F.coalesce(F.max(F.col("v") == BLOCK), F.lit(False))
         & ~F.coalesce(F.max(F.col("v") == ALLOW), F.lit(False))).alias("blocked"))
    blocked = hashed.join(classes.where("blocked"), "component").select(F.col("node").alias("__node"), F.col("blocked").alias("__blocked"))
    own = pages.drop("host", "path", "rule", "verdict") if url_column not in ("host", "path") else pages
    return (own.withColumn("host", url_host(url)).withColumn("path", url_path(url))
            .withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules))
            .join(blocked, F.xxhash64(_address(url)) == F.col("__node"), "left")
            .withColumn("rule", F.col("__rule")["rule"])
            .withColumn("verdict", F.coalesce(F.col("__rule")["verdict"], F.when(F.col("__blocked"), BLOCK), F.lit(ALLOW)))
            .drop("__rule", "__node", "__blocked"))
