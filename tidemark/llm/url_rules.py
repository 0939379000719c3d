"""URL filtering by listed rules and by association rules mined from labelled URLs.

A URL is a set of tokens: the labels of its host and the segments of its path, numbers
folded. FP-growth finds token combinations that labelled URLs share with the label to
block. Rules are pruned by support and confidence, and by shorter rules that are as sure.
An inverted index from tokens to rules matches each distinct token set once.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import broadcast_if_small

BLOCKED = "label=block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """After the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(host_name: Column, url_path: Column) -> Column:
    """Distinct host labels (``h=``) and path segments (``p=``) with their digits folded, sorted."""
    def marked(parts: Column, mark: str) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(mark), F.regexp_replace(x, "[0-9]+", "#")))

    return F.array_sort(F.array_distinct(F.concat(marked(F.split(host_name, r"\."), "h="), marked(F.split(url_path, "/"), "p="))))


def listed_rule(host_name: Column, url_path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as ``rule, verdict``, else null.

    A rule is (verdict, host, path). It fits its host and all subdomains when the path
    starts with the rule's. The list is held in the plan, so it should be a short one.
    """
    known = F.array(*(F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"),
                               F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules))
    fits = F.filter(known, lambda r: ((host_name == r["host"]) | F.endswith(host_name, F.concat(F.lit("."), r["host"])))
                    & F.startswith(url_path, r["path"]))
    return F.array_max(fits)


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6, min_urls: int = 10) -> DataFrame:
    """Rules ``rule, tokens, confidence`` from rows of ``tokens`` and boolean ``blocked``.

    A combination counts when at least ``min_support`` of all labelled URLs, and at least
    ``min_urls``, have it and are blocked, and ``min_confidence`` of those that have it are.
    """
    baskets = labelled.select(F.when(F.col("blocked"), F.concat("tokens", F.array(F.lit(BLOCKED)))).otherwise(F.col("tokens")).alias("items"))
    baskets = baskets.filter(F.size("items") > 0).persist()
    n = baskets.count()
    if not n:
        baskets.unpersist()
        return labelled.sparkSession.createDataFrame([], "rule string, tokens array<string>, confidence double")
    model = FPGrowth(itemsCol="items", minSupport=min(max(min_support, min_urls / n), 1.0), minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.filter(F.col("consequent")[0] == BLOCKED)
             .select(F.array_sort("antecedent").alias("tokens"), "confidence").withColumn("rule", F.array_join("tokens", " ")).persist())
    part = rules.select("rule", "confidence", F.explode("tokens").alias("one"), F.size("tokens").alias("size"))
    single = rules.filter(F.size("tokens") == 1).select(F.col("tokens")[0].alias("one"), F.col("confidence").alias("alone"))
    needless = part.join(single, "one").filter((F.col("size") > 1) & (F.col("alone") >= F.col("confidence"))).select("rule")
    return rules.join(needless, "rule", "left_anti").select("rule", "tokens", "confidence")


def matched(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct token sets (column ``tokens``) that hold all tokens of a rule, with the surest as ``mined_rule``."""
    index = rules.select("rule", "confidence", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    sets = token_sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    held = sets.join(broadcast_if_small(index), "token").groupBy("tokens", "rule", "confidence", "size").agg(F.count(F.lit(1)).alias("n"))
    return held.filter(F.col("n") == F.col("size")).groupBy("tokens").agg(F.max(F.struct("confidence", "rule"))["rule"].alias("mined_rule"))


def judge_urls(pages: DataFrame, labelled_urls: DataFrame, rules: list[tuple[str, str, str]], url: str = "url", **mining) -> DataFrame:
    """Add ``host, path, rule, mined_rule`` and ``verdict`` (allow or block) to every page.

    ``labelled_urls`` has ``url`` and boolean ``blocked``. Listed rules decide where one
    fits; elsewhere a page is blocked when a mined rule matches. Null URLs and those
    without ``://`` have an empty host and path, no rule, and are allowed.
    """
    split = labelled_urls.filter(F.col("blocked").isNotNull()).select(tokens(host(F.col("url")), path(F.col("url"))).alias("tokens"), "blocked")
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "mined_rule", "verdict", "tokens", "__listed")]
    own = pages.select(*(f"`{c}`" for c in kept), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    own = own.withColumn("tokens", tokens(F.col("host"), F.col("path"))).withColumn("__listed", listed_rule(F.col("host"), F.col("path"), rules))
    found = matched(own, mine_rules(split, **mining))
    verdict = F.coalesce(F.col("__listed.verdict"), F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow"))
    return (own.join(found, "tokens", "left")
            .select(*(f"`{c}`" for c in kept), "host", "path", F.col("__listed.rule").alias("rule"), "mined_rule", verdict.alias("verdict")))
