"""URL verdicts from rules and from a tree of path templates.

Rules decide first. For all other URLs the paths of a host form a tree: where
most URLs continue differently, the segments become a wildcard, and sibling
branches whose labels don't differ by more than chance are counted together. A
template is blocked if most of its URLs count as bad, smoothed by a prior. URLs
are labelled by the rules, by a table of judged URLs if there is one, and else by words
that only bad sites use; all others speak for their template.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.shared import checkpointed

#: Words between punctuation in a host or path that mark advertising, gambling, pill and adult sites.
BAD_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "lottery", "pills", "poker",
             "porn", "sex", "slots", "viagra", "xxx")
#: A branch with at least so many different continuations, for most of its URLs, has a variable segment.
LEAST_VARIABLE, VARIABLE_SHARE = 5, 0.5
#: Smoothing: as many URLs as this are assumed to be bad with the prior's chance.
PRIOR_WEIGHT, PRIOR = 2.0, 0.1
#: A URL without a rule or bad word counts as half a good one, since bad sites don't use such words in every path.
UNMARKED_WEIGHT = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host, and path without query and fragment; both empty for a null or relative URL."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(rules: list[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; ``rules`` is a short list that becomes part of the plan."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, own in sorted(rules, key=lambda r: len(r[0])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, own).otherwise(verdict)
    return rule, verdict


def _judged(labels: DataFrame) -> DataFrame:
    """One row per host and path of ``labels``: ``judged``, 1 if most of its labels say bad, else 0."""
    host, path = host_and_path(F.col("url"))
    return labels.filter("bad is not null").select(host.alias("host"), path.alias("path"), F.col("bad").cast("int").alias("bad")).groupBy(
        "host", "path").agg((F.avg("bad") > 0.5).cast("int").alias("judged"))


def url_verdicts(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
                 labels: DataFrame | None = None) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict, template, badness.

    ``rules`` are pairs of a host with the beginning of a path, and ``block`` or
    ``allow``. ``badness`` is the smoothed share of bad URLs among all of the template.
    URLs without a host form one tree of their own. Other columns are ignored.

    ``labels`` (url, bad) are judged URLs. Where no rule fits, they count in place of
    the word list, so their verdict spreads to the template. Query and fragment don't
    matter; of repeated labels the majority counts, a tie as good; null labels are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = _first_rule(rules, F.col("host"), F.col("path"))
    marked = F.concat("host", "path").rlike(rf"(?i)(^|[^a-z])({'|'.join(BAD_WORDS)})([^a-z]|$)")
    urls = urls.select("*", rule.alias("rule"), verdict.alias("ruled"), F.lit("").alias("template"),
                       F.filter(F.split("path", "/"), lambda part: part != "").alias("segments"))
    columns = urls.columns
    urls = urls.withColumn("judged", F.lit(None).cast("int")) if labels is None else urls.join(_judged(labels), ["host", "path"], "left")
    known = F.coalesce((F.col("ruled") == "block").cast("int"), "judged")
    urls = checkpointed(urls.select(*columns, F.coalesce(known, marked.cast("int")).alias("bad"),
                                    F.when(known.isNotNull() | marked, 1.0).otherwise(UNMARKED_WEIGHT).alias("weight")))
    done, left = urls.filter("size(segments) = 0"), urls.filter("size(segments) > 0")
    while not left.isEmpty():
        left = left.withColumn("part", F.get("segments", F.lit(0)))
        way = F.xxhash64("segments")
        children = left.groupBy("host", "template", "part").agg(
            F.count("*").alias("urls"), F.sum("weight").alias("weight"), F.sum("bad").alias("bad"), F.min(way).alias("low"), F.max(way).alias("high"))
        branches = children.groupBy("host", "template").agg(
            F.count("*").alias("different"), F.sum("urls").alias("urls"), (F.sum("bad") / F.sum("weight")).alias("share"),
            (F.min("low") == F.max("high")).alias("single"))
        variable = (F.col("different") >= LEAST_VARIABLE) & (F.col("different") >= VARIABLE_SHARE * F.col("b.urls"))
        # A branch is like its siblings if its bad URLs are within two standard deviations of their common share.
        spread = F.sqrt(F.col("weight") * F.col("share") * (1 - F.col("share")))
        alike = (F.col("different") > 1) & (F.abs(F.col("bad") - F.col("weight") * F.col("share")) <= 2 * spread)
        names = children.alias("c").join(branches.alias("b"), ["host", "template"]).select(
            "host", "template", "part", "single", F.when(variable, "*").when(alike, "+").otherwise(F.col("part")).alias("name"))
        # Where all URLs go on in the same way, nothing branches any more and the rest is taken at once.
        step = F.when(F.col("single"), F.array_join("segments", "/")).otherwise(F.col("name"))
        rest = F.when(F.col("single"), F.array().cast("array<string>")).otherwise(F.slice("segments", 2, 2**30))
        left = checkpointed(left.join(names, ["host", "template", "part"]).select(
            *[c for c in urls.columns if c not in ("template", "segments")],
            F.concat("template", F.lit("/"), step).alias("template"), rest.alias("segments")))
        done, left = done.unionByName(left.filter("size(segments) = 0")), left.filter("size(segments) > 0")
    urls = done
    purity = urls.groupBy("host", "template").agg(
        ((F.sum("bad") + PRIOR_WEIGHT * PRIOR) / (F.sum("weight") + PRIOR_WEIGHT)).alias("badness"))
    return urls.join(purity, ["host", "template"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("badness") > 0.5, "block").otherwise("allow")).alias("verdict"), "template", "badness")
