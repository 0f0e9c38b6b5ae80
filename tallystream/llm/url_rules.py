"""Block and allow rules for URLs that also hold for a page's aliases.

A rule names a host and the start of a path; it fits the host with all its subdomains, and the longest
fitting rule decides. A page without a rule of its own follows its aliases: the addresses that redirects
and canonical links connect with it, directly or through others. One allowed alias allows it; otherwise
one blocked alias blocks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.shared import connected_components, settle
from tallystream.sources.tables import read_table

#: Host, start of the path, verdict.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Rules that may be sent to every executor; more are joined by host.
BROADCAST_RULES = 200_000
#: Query parameters that name where a visitor came from, not a page.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def redirect_target(url: Column) -> Column:
    """The address that servers usually send a URL on to: https, no ``www.``, no fragment, no tracking
    parameters, no slash at the end. Null for what is no URL."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    query = F.regexp_replace(query, rf"(^|&)({TRACKING})=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    return F.when(F.contains(url, F.lit("://")), F.concat(
        F.lit("https://"), F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/$", ""),
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def resolved_link(page: Column, link: Column) -> Column:
    """The absolute address of a link on a page, without ``.`` and ``..`` parts if the link is relative. Null if
    the link is empty, names a place in the page itself or is of another kind, such as ``mailto:``."""
    site = F.regexp_extract(page, r"^(?s:.*?)://[^/?#]*", 0)
    path = F.regexp_extract(link, r"^[^?#]*", 0)
    folder = F.regexp_extract(url_path(page), r"^(?s:.*)/", 0)
    full = F.when(path == "", url_path(page)).when(path.startswith("/"), path).otherwise(
        F.concat(F.when(folder == "", "/").otherwise(folder), path))

    def walk(parts: Column, part: Column) -> Column:
        up = F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", parts).otherwise(F.concat(parts, F.array(part)))

    parts = F.split(F.regexp_replace(full, r"(/\.\.?)$", "$1/"), "/")
    plain = F.array_join(F.aggregate(parts, F.array().cast("array<string>"), walk), "/")
    return (F.when(link.rlike(r"^[^/?#]*://"), link).when(link.startswith("//"), F.concat(F.lit("https:"), link))
            .when((site != "") & (link != "") & ~link.rlike(r"^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), F.concat(
                site, F.when(full.rlike(r"/\.\.?(/|$)"), plain).otherwise(full), F.regexp_extract(link, r"[?#].*$", 0))))


def linked_address(url: Column, html: Column) -> Column:
    """The absolute address of a page's canonical link or, without one, of its refresh tag. Null if the
    page has neither. Relative ones start from the page's ``base`` address, if it names one, else from its URL.
    A tag ends where the next one opens, so pages of unclosed tags take no longer than others."""
    link = F.regexp_extract(html, r"""(?i)<link\b(?=[^<>]*>)[^<>]*?\brel\s*=\s*["']?canonical\b[^<>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b(?=[^<>]*>)[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b[^<>]*>""", 0)
    target = F.when(link != "", F.regexp_extract(link, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)).when(
        refresh != "", F.regexp_extract(refresh, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    base = F.regexp_extract(html, r"""(?i)<base\b[^<>]*?\bhref\s*=\s*["']?([^"'\s>]+)""", 1)

    def resolved(page: Column, to: Column) -> Column:
        # As an element of an array, each address is computed once, however often it is used.
        return F.transform(F.array(F.struct(page.alias("page"), to.alias("to"))), lambda x: resolved_link(x["page"], x["to"]))[0]

    return F.when(target != "", resolved(F.coalesce(resolved(url, base), url), target))


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``rule`` and ``verdict`` of the longest rule that fits to distinct ``url`` rows with ``host`` and
    ``path``; null where none fits."""
    rules = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"), F.col("verdict").alias("ruled"))
    known = rules.agg(F.count("*").alias("n"), F.max(F.size(F.split("suffix", r"\."))).alias("labels")).first()
    labels = F.split("host", r"\.")
    depth = F.least(F.size(labels), F.lit(known.labels or 1))
    suffixes = urls.select("url", "path", F.explode(F.transform(
        F.sequence(F.lit(1), depth), lambda n: F.array_join(F.slice(labels, -n, n), "."))).alias("suffix"))
    fitting = suffixes.join(F.broadcast(rules) if known.n <= BROADCAST_RULES else rules, "suffix").where(F.col("path").startswith(F.col("start")))
    text = F.concat("suffix", "start")
    best = fitting.groupBy("url").agg(F.max_by(F.struct(text.alias("rule"), "ruled"), F.struct(F.length(text), text)).alias("best"))
    return urls.join(best, "url", "left").select(*urls.columns, "best.rule", F.col("best.ruled").alias("verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url", html_col: str | None = "html") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` (the fitting one, else null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block); ``redirects``, if known, has the URLs ``source`` and
    ``target``. A page with neither a rule nor an alias that has one is allowed. A null URL, or one without
    ``://``, has an empty host and path and no aliases. Repeated rows and null ids each get a row. Other
    columns of the input, whatever their names, are ignored; an empty table gives an empty result.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    seen = pages.select(F.col(id_col).alias("page_id"), url.alias("url"))
    links = seen.select(F.col("url").alias("a"), redirect_target(F.col("url")).alias("b"))
    if html_col:
        target = linked_address(url, F.col(html_col))
        links = links.union(pages.select(url, target)).union(pages.select(target, redirect_target(target)))
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = settle(links.where("a IS NOT NULL AND b IS NOT NULL").distinct())
    urls = seen.select("url").union(links.select("a")).union(links.select("b")).distinct()
    urls = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = settle(longest_rules(urls, rules).join(connected_components(links).withColumnRenamed("node", "url"), "url", "left")
                   .withColumn("root", F.coalesce("root", "url")))
    groups = ruled.groupBy("root").agg(F.max(F.col("verdict") == "allow").alias("allowed"), F.max(F.col("verdict") == "block").alias("blocked"))
    followed = F.when(F.col("allowed"), "allow").when(F.col("blocked"), "block").otherwise("allow")
    judged = ruled.join(groups, "root").select("url", "host", "path", "rule", F.coalesce("verdict", followed).alias("verdict"))
    return seen.join(judged, "url").select("page_id", "host", "path", "rule", "verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of the whole ``pages`` table."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
