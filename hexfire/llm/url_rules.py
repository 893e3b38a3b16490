"""Allow and block rules for URLs that also reach a page's aliases.

A page often has several addresses: one redirects to another, or names another as canonical.  Such
links join addresses to groups, found as connected components.  A page without a rule of its own is
blocked if an address of its group is, unless an address of the group is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexfire.llm.components import components
from hexfire.llm.tables import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """The address that a URL redirects to by itself: without scheme, fragment, tracking and last slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda x: ~x.rlike("^(utm_[a-z]+|gclid|fbclid)=")), "&")
    plain = F.concat(host_of(url), F.rtrim(path_of(url), F.lit("/")))
    return F.when(url.contains("://"), F.when(kept == "", plain).otherwise(F.concat(plain, F.lit("?"), kept)))


def declared_links(pages: DataFrame) -> DataFrame:
    """Links from each page's ``url`` to the canonical or redirect address that its ``html`` declares.

    Returns ``source`` and ``target``.  Relative addresses are resolved against the page's own.
    """
    patterns = (r"""(?i)<link\b[^>]*\brel=["']?canonical["']?[^>]*>""", r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh["']?[^>]*>""")
    tags = F.array(*[F.regexp_extract("html", p, 0) for p in patterns])
    found = pages.select(F.col("url").alias("source"), F.explode(tags).alias("tag")).where("tag <> ''")
    link = F.regexp_extract("tag", r"""(?i)\b(?:href|url)\s*=\s*["']?\s*([^"'\s>]+)""", 1)
    return found.select("source", link.alias("link")).where("link <> ''").select("source", resolved(F.col("link"), F.col("source")).alias("target")).where("target IS NOT NULL")


def resolved(link: Column, page: Column) -> Column:
    """The absolute address that ``link`` means on ``page``; null if it has a scheme without ``://`` or the page has no address."""
    site = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(path_of(page), r"(?s)^(.*/)", 1)
    path, rest = F.regexp_extract(link, r"(?s)^([^?#]*)", 1), F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    whole = F.when(path == "", path_of(page)).when(path.startswith("/"), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    return (
        F.when(link.rlike("(?i)^[a-z][a-z0-9+.-]*://"), link)
        .when(link.rlike("(?i)^[a-z][a-z0-9+.-]*:") | (site == ""), None)
        .when(link.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), link))
        .otherwise(F.concat(site, _without_dots(whole), rest))
    )


def _without_dots(path: Column) -> Column:
    """A path whose ``.`` and ``..`` steps are taken."""
    steps = F.split(F.regexp_replace(path, r"(^|/)(\.\.?)$", "$1$2/"), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, x: F.when(x == ".", done).when(x == "..", up(done)).otherwise(F.concat(done, F.array(x))))
    return F.array_join(taken, "/")


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], links: DataFrame) -> DataFrame:
    """The rule and verdict for each page.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  ``rules`` are tuples of
    ``allow`` or ``block``, a host and a path.  A rule fits its host and all subdomains, if the url's
    path starts with the rule's.  The longest wins, at one length an allowing one.  ``links`` has
    redirects and canonical links between URLs as ``source`` and ``target``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null: none fits) and ``verdict``.  A page without a
    rule gets the decision of its aliases, and ``allow`` if there is none.  So does a url that is null or
    has no ``://``, whose host and path are empty.  Every row gets its own result.
    """
    ranked = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0], r[1]))
    host, path = F.col("host"), F.col("path")
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of, start in reversed(ranked):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address_of(F.col("url")).alias("address"))
    judged = split.withColumn("found", found)

    groups = saved(components(links.select(address_of(F.col("source")).alias("a"), address_of(F.col("target")).alias("b"))), "aliases")
    grouped = judged.join(groups.withColumnRenamed("node", "address"), "address", "left").withColumn("group", F.coalesce("component", "address"))
    # the first word in the alphabet wins: allow before block
    decided = grouped.where("found IS NOT NULL").groupBy("group").agg(F.min("found.verdict").alias("of_aliases"))
    verdict = F.coalesce("found.verdict", "of_aliases", F.lit("allow"))
    return grouped.join(decided, "group", "left").select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
