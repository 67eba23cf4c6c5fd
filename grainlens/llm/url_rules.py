"""URL filter: given rules first, then association rules mined from labelled URLs.

Frequent combinations of URL tokens that mostly occur with the label ``block`` become
rules. An index from the rarest token of each rule finds the rules a URL can match.
All steps are DataFrame operations and MLlib's FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window, functions as F

from grainlens.llm.arrow import written

BLOCK = "label=block"
# A mined rule holds in at least this share of labelled URLs and in this many, and this share of those that match it is labelled block.
SUPPORT, FEWEST, CONFIDENCE = 0.002, 10, 0.6


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Judge every row of ``pages(page_id, url)``.

    ``rules`` are (verdict, ``host/path``) pairs: one fits its host and all subdomains if the URL's path starts with
    the rule's path; the longest that fits decides, and among equally long ones the first. Where none fits, a URL
    that matches a mined rule is blocked and any other allowed. ``labelled(url, blocked boolean)`` is what rules
    are mined from; rows with a null are left out. Returns ``page_id, host, path, rule, verdict``, one
    row per input row. A null URL, or one without ``://``, has an empty host and path.
    """
    given = pages.select("page_id", F.col("url").cast("string").alias("url")).withColumns(url_parts("url"))
    given = given.withColumn("fit", _longest(rules))
    mined = mine_rules(labelled, support, confidence)
    hit = _matches(given.where("fit is null and host <> ''").select("url", "host", "path").distinct(), mined)
    verdict = F.coalesce("fit.verdict", F.when(F.col("hit"), "block").otherwise("allow"))
    return given.join(hit.withColumn("hit", F.lit(True)), "url", "left").select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))


def url_parts(url: str) -> dict[str, Column]:
    """Host (lower-cased A-Z) and path of a URL column."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return {"host": F.coalesce(F.translate(host, upper, lower), F.lit("")), "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))}


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE, fewest: int = FEWEST) -> DataFrame:
    """Token combinations that imply a block: ``tokens, confidence, support``.

    A combination needs a share of ``support`` of the labelled URLs with a block, and ``fewest`` of them; where there are
    fewer URLs in all, only what all of them share is left. A rule that holds all tokens of a shorter one is dropped, as it matches nothing more.
    """
    rows = labelled.where("url is not null and blocked is not null").withColumns(url_parts("url"))
    baskets = rows.select(F.when(F.col("blocked"), F.array_append(_tokens(), F.lit(BLOCK))).otherwise(_tokens()).alias("items"))
    support = min(1.0, max(support, fewest / max(1, baskets.count())))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    found = written(found.where(F.array_contains("consequent", BLOCK)).select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"), "url-rules")
    part = found.select(F.explode("tokens").alias("token"), "tokens")
    shorter = found.select(F.col("tokens").alias("short"), F.explode("tokens").alias("token"))
    covered = part.join(shorter, "token").where((F.size("short") < F.size("tokens")) & (F.size(F.array_except("short", "tokens")) == 0))
    return found.join(covered.select("tokens").distinct(), "tokens", "left_anti")


def _tokens() -> Column:
    """Distinct tokens: words of the host, each host ending, and words of the path; numbers say nothing about other URLs."""
    words = F.filter(F.split(F.lower("path"), r"[^a-z0-9\-]+"), lambda x: (x != "") & ~x.rlike("^[0-9]+$"))
    labels = F.filter(F.split("host", r"\."), lambda x: x != "")
    return F.array_distinct(F.concat(F.transform(labels, lambda x: F.concat(F.lit("host="), x)), F.transform(words, lambda x: F.concat(F.lit("path="), x))))


def _longest(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in reversed(sorted(rules, key=lambda r: -len(r[1]))):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _matches(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """URLs that hold all tokens of a rule. Each rule is looked up under its token that the fewest rules share."""
    entries = mined.select("tokens", F.explode("tokens").alias("token"))
    shared = entries.join(entries.groupBy("token").count(), "token")
    first = Window.partitionBy("tokens").orderBy("count", "token")
    index = shared.withColumn("n", F.row_number().over(first)).where("n = 1").select("token", "tokens")
    held = urls.select("url", _tokens().alias("held")).select("url", "held", F.explode("held").alias("token"))
    return held.join(index, "token").where(F.size(F.array_except("tokens", "held")) == 0).select("url").distinct()
