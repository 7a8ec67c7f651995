"""URL filtering by path templates and listed rules.

Listed rules (host and path prefix) decide the URLs they fit.  Their verdicts also
label a tree of path templates per host: segments that vary become wildcards,
sibling branches whose labelled shares of good URLs do not differ are merged, and a
template is rejected when its smoothed share of good URLs is low.  A host's share is
smoothed towards that of the same template on other hosts, so hosts without any label
are judged by what such paths hold elsewhere.  That verdict holds for the URLs no rule fits.

The tree is built from counts per host and template, which are combined before
any shuffle, so a host with a large share of all URLs costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ANY = "*"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower
    case; '' without :// or for NULL."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; '' without :// or for NULL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` ((rule, verdict), a rule being host and path prefix)
    that fits, as struct (rule, verdict), or NULL.  A rule's host stands for its
    subdomains as well.  Of equally long rules, the one listed first wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(reversed(rules), key=lambda r: len(r[0])):  # later ones win
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def shape(segment: Column) -> Column:
    """A path segment with its variable parts (ids, numbers, dates) as wildcards."""
    ids = F.regexp_replace(segment, r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}", ANY)
    return F.regexp_replace(ids, r"[0-9]+", ANY)


def _segments(path: Column, depth: int) -> Column:
    """The first ``depth`` segments of a path as shapes, then all others as one."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    rest = shape(F.array_join(F.slice(parts, depth + 1, F.greatest(F.size(parts), F.lit(1))), "/"))
    return F.concat(F.transform(F.slice(parts, 1, depth), shape),
                    F.when(F.size(parts) > depth, F.array(rest)).otherwise(F.array().cast("array<string>")))


def learn_templates(urls: DataFrame, depth: int = 4, max_branches: int = 50, rare: int = 5,
                    prior: float = 0.75, weight: float = 5.0, same: float = 1.96) -> DataFrame:
    """Templates (host, parts, template, purity, urls) from rows (host, path, good).

    ``good`` is true, false or NULL (not labelled).  Below one parent, segments
    become a wildcard when there are more than ``max_branches`` of them with fewer
    than ``rare`` URLs each on average, except those whose good share differs from
    their siblings' by more than ``same`` standard errors.  Otherwise labelled ones
    merge when their good share differs from the parent's by no more than that.
    ``purity`` is the template's good share with ``weight`` URLs added that are as good as
    paths of the same shape on other hosts; that share has as many of share ``prior`` added,
    so without any labels it is the prior.
    """
    nodes = urls.groupBy("host", _segments(F.col("path"), depth).alias("parts")).agg(
        F.count("*").alias("urls"), F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")) \
        .withColumn("template", F.col("parts"))
    nodes = materialize(nodes, "url-templates")
    n, good = F.col("good") + F.col("bad"), F.col("good")
    for level in range(1, depth + 2):
        parent = F.slice("template", 1, level - 1)
        branch = nodes.where(F.size("template") >= level) \
            .groupBy("host", parent.alias("parent"), F.element_at("template", level).alias("segment")) \
            .agg(F.sum("urls").alias("urls"), F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        above = branch.groupBy("host", "parent").agg(
            F.count("*").alias("branches"), F.sum("urls").alias("all_urls"),
            F.sum("good").alias("all_good"), F.sum(n).alias("all_n"))
        share = F.col("all_good") / F.greatest(F.col("all_n"), F.lit(1))
        error = F.sqrt(share * (1 - share) / F.greatest(n, F.lit(1)))
        varies = (F.col("branches") > max_branches) & (F.col("all_urls") < rare * F.col("branches"))
        alike = (n > 0) & (F.col("branches") > 1) & (F.abs(good / F.greatest(n, F.lit(1)) - share) <= same * error)
        # Siblings without labels are taken to be as good as the prior.
        others, labelled = F.col("all_urls") - F.col("urls"), F.col("all_n") - n
        expected = (F.col("all_good") - good + prior * (others - labelled + weight)) / (others + weight)
        differs = (n > 0) & (F.abs(good / F.greatest(n, F.lit(1)) - expected)
                             > same * F.sqrt(expected * (1 - expected) / F.greatest(n, F.lit(1))))
        merged = branch.join(above, ["host", "parent"]).where(F.when(varies, ~differs).otherwise(alike)) \
            .select("host", "parent", "segment", F.lit(True).alias("merge"))
        nodes = materialize(nodes.withColumns({"parent": parent, "segment": F.get("template", F.lit(level - 1))}) \
            .join(merged, ["host", "parent", "segment"], "left") \
            .select("host", "parts", "urls", "good", "bad",
                    F.when(F.col("merge"), F.concat("parent", F.array(F.lit(ANY)),
                                             F.slice("template", level + 1, depth + 2)))
                    .otherwise(F.col("template")).alias("template")), "url-templates")
    # Hosts merge their segments differently, so hosts are compared by the paths' shapes.
    shapes = nodes.groupBy("parts").agg(F.sum("good").alias("all_good"), F.sum(n).alias("all_n"))
    elsewhere = (F.col("all_good") - good + prior * weight) / (F.col("all_n") - n + weight)
    pure = nodes.groupBy("host", "template").agg(F.sum("good").alias("known_good"), F.sum(n).alias("known"),
                                                 F.sum("urls").alias("all_urls"))
    return nodes.join(shapes, "parts").join(pure, ["host", "template"]).select(
        "host", "parts", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        ((F.col("known_good") + elsewhere * weight) / (F.col("known") + weight)).alias("purity"),
        F.col("all_urls").alias("urls"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url", id_col: str = "page_id",
          min_purity: float = 0.5, depth: int = 4) -> DataFrame:
    """One row per page: its id, host, path, rule, template, purity and verdict.

    ``verdict`` is the fitting rule's, else 'block' when the page's template is
    less pure than ``min_purity``, else 'allow'.  NULL and URLs without :// have an empty
    host and path and are judged like others; repeated rows stay.
    """
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path")) \
        .withColumn("listed", fitting_rule(F.col("host"), F.col("path"), rules))
    templates = learn_templates(parsed.select("host", "path", (F.col("listed.verdict") == "allow").alias("good")),
                                depth)
    return parsed.withColumn("parts", _segments(F.col("path"), depth)).join(templates, ["host", "parts"], "left") \
        .select(F.col("id").alias(id_col), "host", "path", "listed.rule",
                F.coalesce("listed.verdict", F.when(F.col("purity") < min_purity, "block").otherwise("allow"))
                .alias("verdict"), "template", "purity")
