"""URL filtering by curated rules and by rules mined from the pages they judge.

A curated rule names a host and a path prefix.  It holds for the host and its
subdomains; of several that fit, the longest one decides.  The pages so judged
are the labelled examples: FP-growth finds combinations of URL tokens (parts
of the host, path segments, query keys) that go with one verdict often enough
(`support`) and reliably enough (`confidence`).  An example leaves out the
tokens that its curated rule tests: they only tell which rule judged it, and
would carry that rule over to hosts it was not made for.  The mined rules judge
the pages that no curated rule covers.  Each one is filed under its least frequent
token, so a page meets only the rules of its own tokens.  Of the rules that
hold, the most reliable one decides, then the most frequent, then the one that
blocks; where none holds the page is allowed.

A null URL, or one without "://", has an empty host and path.  Rows that
repeat a page are judged each.  Without pages there are no rules and no rows.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.work import saved


@dataclass(frozen=True)
class UrlRule:
    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def tests(self) -> list[str]:
        """The tokens that every URL has which the rule fits."""
        parts = [("host:", part) for part in self.host.split(".")] + [("path:", part) for part in self.path.split("/")]
        return [mark + re.sub("[0-9]+", "0", part) for mark, part in parts if part]


CURATED = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as struct(text, verdict, tests), or null."""
    chosen = F.lit(None).cast("struct<text string, verdict string, tests array<string>>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        rule = F.struct(F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict"), F.lit(r.tests).cast("array<string>").alias("tests"))
        chosen = F.when(fits, rule).otherwise(chosen)
    return chosen


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens, marked by where they stand; runs of digits count as the same."""
    plain = lambda parts: F.filter(parts, lambda x: x != "")
    marked = lambda mark, parts: F.transform(plain(parts), lambda x: F.concat(F.lit(mark), F.regexp_replace(x, "[0-9]+", "0")))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda x: F.split_part(x, F.lit("="), F.lit(1)))
    return F.array_distinct(F.concat(marked("host:", F.split(host, r"\.")), marked("path:", F.split(path, "/")), marked("query:", keys)))


def mine_rules(judged: DataFrame, support: float, confidence: float) -> DataFrame:
    """Rules (tokens, verdict, confidence, support) from rows of tokens and verdict."""
    labelled = judged.select(F.array_append("tokens", F.concat(F.lit("verdict:"), F.col("verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(labelled)
    verdict = F.col("consequent")[0]
    found = model.associationRules.where(F.startswith(verdict, F.lit("verdict:"))).where(
        ~F.exists("antecedent", lambda x: F.startswith(x, F.lit("verdict:")))
    )
    return found.select(F.array_sort("antecedent").alias("tokens"), F.substring(verdict, 9, 100).alias("verdict"), "confidence", "support")


def needed_rules(rules: DataFrame) -> DataFrame:
    """Rules but for those that say no more than the same rule with one token less does.

    The shorter rule holds wherever the longer one does, and is at least as
    reliable and as frequent, so no verdict changes.
    """
    shorter = F.transform("tokens", lambda x: F.array_remove("tokens", x))
    tried = rules.select("tokens", "verdict", "confidence", F.explode(shorter).alias("fewer"))
    known = rules.select(F.col("tokens").alias("fewer"), "verdict", F.col("confidence").alias("reached"))
    covered = tried.join(known, ["fewer", "verdict"]).where("reached >= confidence").select("tokens", "verdict")
    return rules.join(covered, ["tokens", "verdict"], "left_anti")


def file_rules(rules: DataFrame, judged: DataFrame) -> DataFrame:
    """The inverted index: each rule under its token that the fewest pages have."""
    counts = judged.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("pages"))
    terms = rules.select("*", F.explode("tokens").alias("token"))
    return terms.join(counts, "token").groupBy("tokens", "verdict", "confidence", "support").agg(F.min(F.struct("pages", "token"))["token"].alias("token"))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = CURATED, support: float = 0.005, confidence: float = 0.8) -> DataFrame:
    """page_id, url, host, path, the curated rule or null, and the verdict."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = saved(
        parsed.select(
            F.monotonically_increasing_id().alias("row"),
            "*",
            curated_rule(F.col("host"), F.col("path"), rules).alias("rule"),
            url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"),
        )
    )
    judged = rows.where("rule is not null").select(F.array_except("tokens", "rule.tests").alias("tokens"), F.col("rule.verdict").alias("verdict"))
    index = saved(file_rules(needed_rules(saved(mine_rules(judged, support, confidence))), judged))
    postings = index.select("token", F.col("tokens").alias("needed"), F.struct("confidence", "support", F.col("verdict")).alias("says"))
    best = (
        rows.where("rule is null")
        .select("row", "tokens", F.explode("tokens").alias("token"))
        .join(postings, "token")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("row")
        .agg(F.max("says")["verdict"].alias("mined"))
    )
    verdict = F.coalesce("rule.verdict", "mined", F.lit("allow"))
    return rows.join(best, "row", "left").select("page_id", "url", "host", "path", F.col("rule.text").alias("rule"), verdict.alias("verdict"))


def url_report(spark, location: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{location}/pages.parquet").select("page_id", "url")).drop("url")
