"""URL filtering by host and path rules, carried over to a page's aliases.

A rule blocks or allows a host with all its subdomains, for paths that start
with the rule's. Pages without a rule take the decision of their aliases: the
pages joined to them by redirects, canonical links or addresses that differ
only in form.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.components import connected_components

CANONICAL_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substr(url, start + 3)).otherwise("")


def address(url: Column) -> Column:
    """One form for addresses of the same page: no scheme, ``www.`` or ``m.``,
    fragment, ``.html`` or closing slash. The query stays: it may name the page."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1)
    return F.when(url_host(url) != "", F.concat(host, F.regexp_replace(url_path(url), r"(\.html?)?/*$", ""), query))


def linked_urls(pages: DataFrame) -> DataFrame:
    """(url, target): where each page's canonical link and its redirect lead."""
    root = F.regexp_extract("url", r"^([^:/?#]*://[^/?#]*)", 1)
    page = F.concat(root, url_path(F.col("url")))
    named = F.array(F.regexp_extract("html", CANONICAL_LINK, 1), F.regexp_extract("html", REFRESH, 1))
    href = F.col("href")
    target = (F.when(href.contains("://"), href).when(href.startswith("//"), F.concat(F.lit("http:"), href))
              .when(href.startswith("/"), F.concat(root, href)).when(href.rlike("^[?#]"), F.concat(page, href))
              .otherwise(F.concat(root, F.lit("/"), F.regexp_extract(page, r"://[^/]*/(.*/)?", 1), href)))
    return pages.select("url", F.explode(named).alias("href")).where("href <> ''").select("url", target.alias("target")).dropna()


def alias_edges(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Edges (a, b) from the url of each page and of each link's target to its plain
    address, and from each page to the addresses that it links to."""
    urls = pages.select("url").union(links.select("target"))
    return urls.select(F.col("url").alias("a"), address(F.col("url")).alias("b")).union(
        links.select(F.col("url").alias("a"), address(F.col("target")).alias("b"))).dropna()


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, action) for the urls that a rule fits; the longest rule wins,
    and of equally long ones the one that allows.

    ``rules`` has host, path and action (``allow`` or ``block``). Each url looks
    up its host and every parent domain, so the work does not grow with the
    number of rules.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    places = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("page_path"))
    places = places.where("host <> ''").withColumn("labels", labels).select("url", "page_path", F.explode(suffixes).alias("host"))
    fits = places.join(rules, "host").where(F.col("page_path").startswith(F.col("path")))
    rule = F.concat("host", "path")
    best = F.max_by(F.struct(rule.alias("rule"), "action"), F.struct(F.length(rule), F.col("action") == "allow", rule))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.*")


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` (null without one) and
    ``verdict`` of every page.

    A page with a rule follows it. Another page follows its aliases: allowed if
    any of them is allowed by a rule, else blocked if any is blocked, else
    allowed. An alias need not be among the pages. A null or malformed url has no host, no rule and no alias, and is
    allowed. Repeated pages are judged alike.
    """
    links = linked_urls(pages)
    urls = pages.select("url").union(links.select("target")).dropna().distinct()
    ruled = matched_rules(urls, rules)
    nodes = connected_components(alias_edges(pages, links))
    spread = (nodes.join(ruled, nodes["node"] == ruled["url"]).groupBy("component")
              .agg(F.when(F.bool_or(F.col("action") == "allow"), "allow").otherwise("block").alias("inherited")))
    inherited = nodes.join(spread, "component").select(F.col("node").alias("url"), "inherited")
    decided = ruled.join(inherited, "url", "full").select("url", "rule", F.coalesce("action", "inherited").alias("action"))
    return pages.select("page_id", "url").join(decided, "url", "left").select(
        "page_id", "url",
        F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"),
        "rule", F.coalesce("action", F.lit("allow")).alias("verdict"))
