"""URL filter: fixed rules, and for all other addresses a tree of path templates learned per host.

The pages that rules judge are labels. Each host's paths form a tree of segments. Variable segments become
wildcards: those that hold a digit, and those of a branch with about as many children as pages. Sibling
branches whose shares of blocked pages do not differ statistically are merged into one wildcard too. A
template whose smoothed share of blocked pages is a majority is rejected, and its pages with it; a template
without labels takes the verdict of the one above it, and in the end allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.workspace import written

RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
"""(verdict, host and its subdomains, start of the path)"""
LEVELS = 3
"""Path segments that a template tells apart; longer paths belong to their first three."""
PRIOR = 2.0
"""Weight of a template's parent in its smoothed share, in pages."""
FAN_OUT = 10
"""Children from which on a branch counts as variable if most pages have a segment of their own."""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first `://`, with A-Z in lower case, and the path up to `?` or `#`; empty without `://`."""
    part = lambda group: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def with_rule(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Adds rule and ruled, its verdict: of the longest rule that fits host and path, else null."""
    rule = ruled = F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        rule, ruled = F.when(fits, host + path).otherwise(rule), F.when(fits, verdict).otherwise(ruled)
    return pages.withColumns({"rule": rule, "ruled": ruled})


def learn_templates(pages: DataFrame) -> DataFrame:
    """(host, s1, s2, s3, blocked_share) for every combination of segments in `pages` (host, s1, s2, s3, ruled)."""
    segments = [f"s{k}" for k in range(1, LEVELS + 1)]
    sums = lambda: [F.sum(c).alias(c) for c in ("pages", "known", "bad")]
    tree = pages.groupBy("host", *segments).agg(
        F.count("*").alias("pages"), F.count("ruled").alias("known"), F.count(F.when(F.col("ruled") == "block", 1)).alias("bad"))
    tree = written(tree, "url-filter")
    whole = tree.agg(*sums()).first()
    start = (whole["bad"] or 0) / max(1, whole["known"] or 0)
    smoothed = lambda above: (F.col("bad") + PRIOR * above) / (F.col("known") + PRIOR)
    shares = tree.groupBy("host").agg(*sums()).select("host", smoothed(F.lit(start)).alias("share"))
    tree, above = tree.join(shares, "host"), ["host"]
    for k, segment in enumerate(segments, 1):
        # How each branch compares with all branches of its parent.
        branches = tree.groupBy(*above, segment).agg(*sums())
        parents = branches.groupBy(*above).agg(
            F.count("*").alias("children"), *[F.sum(c).alias(f"all_{c}") for c in ("pages", "known", "bad")])
        overall = (F.col("all_bad") + 0.5) / (F.col("all_known") + 1)
        distance = F.abs(F.col("bad") / F.col("known") - overall) / F.sqrt(overall * (1 - overall) / F.col("known"))
        variable = (F.col("children") >= FAN_OUT) & (2 * F.col("children") >= F.col("all_pages"))
        alike = (F.col("known") > 0) & (distance < 2)
        named = branches.join(parents, above).select(*above, segment, F.when(variable | alike, "*").otherwise(F.col(segment)).alias(f"t{k}"))
        tree = tree.join(named, [*above, segment])
        above = [*above, f"t{k}"]
        templates = tree.groupBy(*above).agg(*sums(), F.first("share").alias("above")).select(
            *above, smoothed(F.col("above")).alias("share"))
        tree = written(tree.drop("share").join(templates, above), "url-filter")
    return tree.select("host", *segments, F.col("share").alias("blocked_share"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict, `allow` or `block`.

    The longest fitting rule decides. Other pages are blocked if more than half of their template's pages
    are, smoothed by the templates above it. Null addresses and those without `://` have an empty host and
    path and are judged like any others. Repeated rows get a row each and count each; other columns are
    not read. An empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    parsed = with_rule(pages.select("page_id", host.alias("host"), path.alias("path")), rules)
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    # Numbers vary from page to page; what stands around them does not.
    part = lambda k: F.regexp_replace(F.coalesce(F.get(parts, k), F.lit("")), "[0-9]+", "*")
    parsed = parsed.withColumns({f"s{k + 1}": part(k) for k in range(LEVELS)})
    segments = [f"s{k + 1}" for k in range(LEVELS)]
    model = written(learn_templates(parsed.select("host", *segments, "ruled")), "url-filter")
    learned = F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")
    return parsed.join(model, ["host", *segments], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))
