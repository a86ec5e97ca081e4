"""Decide by host and path rules which pages to keep, also for the other addresses of a page.

A page may be blocked under one address and reachable under others that redirect to it
or name it as their canonical address.  These links make a graph of addresses.  Its
connected components are the pages' aliases: an address without a rule of its own takes
the decision of its component, where one explicit allow outweighs any block.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsmith.functions.trees import let
from partsmith.llm.components import connected_components


class Rule(NamedTuple):
    """A decision for a host and its subdomains, on paths that begin as ``path`` does."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, number sign or the end, A to Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, number sign or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def without_dots(path: Column) -> Column:
    """``path``, which begins with a slash, with its segments ``.`` and ``..`` applied."""
    nothing = F.array().cast("array<string>")
    # The first segment is the empty one before the first slash, and always stays.
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
    step = lambda done, segment: F.when(segment == "..", up(done)).when(segment == ".", done).otherwise(F.concat(done, F.array(segment)))
    end = F.when(path.rlike(r"/\.\.?$"), F.array(F.lit(""))).otherwise(nothing)
    return F.array_join(F.concat(F.aggregate(F.split(path, "/"), nothing, step), end), "/")


def resolve(links: DataFrame, base: str, reference: str, name: str) -> DataFrame:
    """``links`` with ``name``: the url that a reference means on a page at ``base``; an empty one means the page."""
    part = lambda column, pattern: F.regexp_extract(column, rf"(?s)^{pattern}", 1)
    host, path = part(base, r"(.*?://[^/?#]*)"), part(base, r".*?://[^/?#]*(/[^?#]*)")
    own, rest = part(reference, r"([^?#]*)"), part(reference, r"[^?#]*(.*)$")
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^(.*/)", 1))
    ref = F.col(reference)
    joined = F.when(own == "", path).when(own.startswith("/"), own).otherwise(F.concat(folder, own))
    whole = (
        F.when(ref.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), ref)
        .when(ref.startswith("//"), F.concat(F.lit("http:"), ref))
        .when((ref == "") | ref.startswith("#"), F.col(base))
        .otherwise(F.concat(host, let(joined, without_dots), rest))
    )
    # Through explode, later filters on the url don't repeat this expression.
    return links.select("*", F.explode(F.array(whole)).alias(name))


def unescaped(text: Column) -> Column:
    """``text`` with the HTML escapes of ASCII characters decoded, each once: by number, or by name for those of HTML's own syntax."""
    parts = F.regexp_extract_all(text, F.lit(r"(?is)(&(?:#0*[0-9]{1,3}|#x0*[0-9a-f]{1,2}|amp|lt|gt|quot|apos);|&|[^&]+)"), F.lit(1))
    named = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}

    def plain(part: Column) -> Column:
        digits = F.regexp_extract(part, r"(?i)^&#x?([0-9a-f]+);$", 1)
        code = F.when(part.rlike("(?i)^&#x"), F.conv(digits, 16, 10)).otherwise(F.conv(digits, 10, 10)).cast("int")
        own = F.when(code.between(1, 127), F.char(code))
        for escape, char in named.items():
            own = own.when(F.lower(part) == escape, char)
        return own.otherwise(part)

    return F.when(text.contains("&"), F.array_join(F.transform(parts, plain), "")).otherwise(text)


def address(url: Column) -> Column:
    """A name for what a url fetches: host, path and query without scheme and fragment; null if it has no host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    path = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    return F.when(host_of(url) != "", F.concat(host_of(url), path, query))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = lambda r: ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
    return F.coalesce(*(F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Urls (``source``, ``target``) that pages redirect to or name as canonical.

    Relative ones are resolved at the page's url, or at its ``base`` element if it has one.
    """
    tags = F.regexp_extract_all(F.col(html_col), F.lit(r"(?is)(<(?:link|meta)\b[^>]*>)"), F.lit(1))
    canonical = r"(?is)\brel\s*=\s*[\"']?canonical\b"
    refresh = r"(?is)\bhttp-equiv\s*=\s*[\"']?refresh\b"
    telling = F.filter(tags, lambda tag: tag.rlike(canonical) | tag.rlike(refresh))
    start = F.regexp_extract(html_col, r"(?is)<base\b[^>]*?\bhref\s*=\s*[\"']?([^\"'>\s]+)", 1)
    found = pages.where(F.col(html_col).rlike(f"{canonical}|{refresh}")).select(F.col(url_col).alias("source"), start.alias("start"), F.explode(telling).alias("tag"))
    place = F.regexp_extract("tag", r"(?is)\b(?:href\s*=\s*|url\s*=\s*)[\"']?([^\"'>\s]+)", 1)
    placed = found.select("source", "start", place.alias("place")).where("place != ''")
    placed = placed.withColumns({name: unescaped(F.col(name)) for name in ("start", "place")})
    based = resolve(placed, "source", "start", "base")
    return resolve(based, "base", "place", "target").select("source", "target").where("target like '%://%'")


def judge_urls(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with host, path, rule (null if none fits) and verdict, ``allow`` or ``block``.

    ``links`` has more redirects, as urls in ``source`` and ``target``; those in the pages'
    HTML always count.  An address without a rule takes its component's decision, and
    ``allow`` if that has none.  A null url, or one without ``://``, has an empty host and
    path and is allowed.  Repeated rows stay; columns with one of the names are
    replaced; empty tables are fine.
    """
    edges = page_links(pages, url_col, html_col)
    if links is not None:
        edges = edges.unionByName(links.select("source", "target"))
    edges = edges.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b"), "source", "target")
    groups = connected_components(edges.select("a", "b"))

    linked = edges.select(F.explode(F.array("source", "target")).alias("url")).distinct()
    decided = linked.select(address(F.col("url")).alias("node"), fitting_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("own"))
    # Of the two words, the smaller one is "allow", which outweighs "block".
    decisions = groups.join(decided.distinct(), "node").groupBy("component").agg(F.min("own").alias("__shared"))
    aliases = groups.join(decisions, "component").select(F.col("node").alias("__address"), "__shared")

    url = F.col(url_col)
    judged = pages.withColumns({"host": host_of(url), "path": path_of(url), "__address": address(url)})
    judged = judged.withColumn("__rule", fitting_rule(F.col("host"), F.col("path"), rules)).join(aliases, "__address", "left")
    verdict = F.coalesce(F.col("__rule.verdict"), "__shared", F.lit("allow"))
    return judged.withColumns({"rule": F.col("__rule.rule"), "verdict": verdict}).drop("__address", "__rule", "__shared")
