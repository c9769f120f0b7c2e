"""URL allow and block rules that also reach the aliases of a page.

A site can move a blocked page to another address and redirect to it, or name
it as the canonical address of a copy. Addresses joined by such links are one
resource: a block of one of them holds for all, unless a rule allows them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.graph import connected_components
from riskframe.sources import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool


PAGE_RULES = (
    Rule("com", "/", True),
    Rule("example.com", "/en/", False),
    Rule("www.example.com", "/en/", True),
    Rule("net", "/es/", False),
    Rule("net", "/fr/", False),
)

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"


def address_part(url: Column, part: int) -> Column:
    """Host (1, in lower case), path (2) or query (3) of a URL; empty without ``://``."""
    text = F.coalesce(F.regexp_extract(url, _ADDRESS, part), F.lit(""))
    return F.translate(text, UPPER, LOWER) if part == 1 else text


def _address(url: Column) -> Column:
    """The URL without scheme and fragment, NULL without a host: what a link names."""
    whole = F.concat(*[address_part(url, part) for part in (1, 2, 3)])
    return F.when(address_part(url, 1) != "", whole)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``struct(rule, allow)`` of the longest rule that fits, allow first among equals; else NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), not r.allow))
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow")))
            for r in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,allow:boolean>"))


def page_links(pages: DataFrame) -> DataFrame:
    """``from_url, to_url`` of each page's canonical link and of its refresh redirect.

    Addresses that start with ``/`` are completed with the page's own host.
    """
    tags = F.array(
        F.regexp_extract("html", r"""(?is)<link\s[^>]*rel\s*=\s*["']?canonical\b[^>]*>""", 0),
        F.regexp_extract("html", r"""(?is)<meta\s[^>]*http-equiv\s*=\s*["']?refresh\b[^>]*>""", 0))
    target = F.regexp_extract("tag", r"""(?is)(?:href\s*=\s*|url\s*=\s*)["']?([^"'\s>]+)""", 1)
    found = pages.select("url", F.explode(F.filter(tags, lambda tag: tag != "")).alias("tag"))
    own_host = F.concat(F.lit("http://"), address_part(F.col("url"), 1))
    return found.select(
        F.col("url").alias("from_url"),
        F.when(target.startswith("/") & ~target.startswith("//"), F.concat(own_host, target))
        .when(target.startswith("//"), F.concat(F.lit("http:"), target)).otherwise(target).alias("to_url"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): ``page_id, host, path, rule, verdict``.

    A page's own rule decides. Without one, the page is blocked when a rule
    blocks an address linked with it, directly or over others, and none allows
    one; all other pages are allowed. ``links`` (from_url, to_url) may name
    addresses that are no pages. Rules are a short list written into the plan.

    NULL or malformed URLs have empty host and path, no rule and no aliases.
    Repeated pages are judged each; other columns of the inputs are ignored.
    """
    named = links.select(_address(F.col("from_url")).alias("a"), _address(F.col("to_url")).alias("b"))
    components = connected_components(named)
    url = F.concat(F.lit("://"), F.col("node"))
    verdicts = (components
                .withColumn("match", matching_rule(address_part(url, 1), address_part(url, 2), rules))
                .groupBy("component").agg(F.bool_or("match.allow").alias("allowed"),
                                          F.bool_or(~F.col("match.allow")).alias("blocked")))
    aliases = (components.join(verdicts.where("blocked and not allowed"), "component", "left_semi")
               .select("node", F.lit(True).alias("alias_blocked")))
    judged = (pages.select("page_id", address_part(F.col("url"), 1).alias("host"),
                           address_part(F.col("url"), 2).alias("path"), _address(F.col("url")).alias("node"))
              .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)))
    allow = F.coalesce(F.col("match.allow"), ~F.col("alias_blocked"), F.lit(True))
    return judged.join(aliases, "node", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.when(allow, "allow").otherwise("block").alias("verdict"))


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every crawled page, with aliases from the links in the pages' own markup."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, page_links(pages), PAGE_RULES)
