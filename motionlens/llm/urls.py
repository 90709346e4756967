"""URL rules whose block decisions also reach a page's aliases."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.llm.components import connected_components
from motionlens.llm.frames import kept_once

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A decision for a host with its subdomains and a start of the path."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query, fragment or
    end, with A-Z in lower case; empty without ``://`` or for NULL."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query, fragment or end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def canonical_url(url: Column) -> Column:
    """What addresses one page: the host, path and query, without the scheme
    and the fragment.  All other differences may lead to another page."""
    return F.concat(host_of(url), path_of(url), F.regexp_extract(url, r"^[^#?]*(\?[^#]*)?", 1))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` parts carried out."""
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    up = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
    step = lambda kept, part: F.when(part == "..", up(kept)).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))
    return F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")


def _linked(url: Column, target: Column) -> Column:
    """A link target as a full URL, read from the page at ``url``; NULL where
    there is none, for a place in the page itself, and for other schemes
    without ``//``, such as ``mailto:``."""
    scheme = F.regexp_extract(url, "^(.*?:)//", 1)
    root = F.concat(scheme, F.lit("//"), host_of(url))
    here = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    path, rest = F.regexp_extract(target, "^[^?#]*", 0), F.regexp_extract(target, "[?#].*$", 0)
    rooted = F.when(path.startswith("/"), path).otherwise(F.concat(F.regexp_extract(here, "^.*/", 0), path))
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike("^([A-Za-z][A-Za-z0-9+.-]*:|#|$)"), None)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("?"), F.concat(root, here, target))
        .otherwise(F.concat(root, _without_dots(rooted), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)``: each URL with itself and with the targets its page
    names in a canonical link or a refresh redirect."""
    html, url = F.coalesce(F.col("html"), F.lit("")), F.col("url")
    tag = F.regexp_extract(html, r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0)
    canonical = F.regexp_extract(tag, r"(?i)\bhref=[\"']?([^\"'\s>]+)", 1)
    tag = F.regexp_extract(html, r"(?i)<meta\b(?=[^>]*\bhttp-equiv=[\"']?refresh\b)[^>]*>", 0)
    refresh = F.regexp_extract(tag, r"(?i)\burl=[\"']?([^\"'\s>]+)", 1)
    named = pages.where(url.contains("://")).select("url", F.explode(F.array(url, _linked(url, canonical), _linked(url, refresh))).alias("target"))
    return kept_once(named.where("target IS NOT NULL").distinct(), "url_links")


def judged_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = ALLOW) -> DataFrame:
    """Every page with its host, path, longest fitting rule and verdict.

    A rule that fits a URL decides it.  Other URLs follow their aliases, the
    connected URLs over redirects and canonical links, whether or not these
    are pages themselves: an alias that a rule allows goes first, then one
    that a rule blocks, then ``default``.  NULL
    URLs and URLs without ``://`` have an empty host, no rule and no alias,
    and get ``default``.  Repeated rows are judged alike.
    """
    url = F.col("url")
    rows = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    links, target = page_links(pages), F.col("target")
    groups = kept_once(connected_components(links.select("url", canonical_url(target).alias("alias"))), "url_groups")
    ruled = links.select("url", longest_rule(host_of(target), path_of(target), rules)["verdict"].alias("verdict")).where("verdict IS NOT NULL").distinct()
    spread = (
        ruled.join(groups, ruled["url"] == groups["node"])
        .groupBy("component")
        .agg(F.min("verdict").alias("spread"))  # "allow" sorts before "block"
    )
    reached = groups.join(spread, "component").select(F.col("node").alias("url"), "spread")
    judged = rows.join(reached, "url", "left")
    verdict = F.coalesce(F.col("found.verdict"), F.col("spread"), F.lit(default))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
