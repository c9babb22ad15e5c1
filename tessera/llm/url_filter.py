"""Block or allow URLs: by rule where one fits, else by boosted trees on how the URL is written.

The trees learn from URLs that the rules decide. They see lexical features only:
length, depth, digits, entropy, parameters, and how often URLs with the same host
suffix or first folder were blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdicts and their rules: a host, which stands for its subdomains too, and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "hyphens", "host_parts", "suffix_blocked", "folder_blocked"]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both are empty without a ``://``."""
    at = F.coalesce(F.instr("url", "://"), F.lit(0))
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, UPPER, LOWER), "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def longest_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for what, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def with_features(urls: DataFrame) -> DataFrame:
    size = F.greatest(F.length("url"), F.lit(1))
    count = lambda text, mark: F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))
    share = lambda c: (size - F.length(F.replace(F.col("url"), c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split("url", "")), F.lit(0.0), lambda total, c: F.when(c == "", total).otherwise(total - share(c) * F.log2(F.greatest(share(c), F.lit(1e-9)))))
    return urls.withColumns({
        "length": F.length("url").cast("double"), "depth": count(F.col("path"), "/").cast("double"),
        "digits": F.length(F.regexp_replace("url", "[^0-9]", "")) / size, "entropy": entropy,
        "parameters": (count(F.col("url"), "=") + count(F.col("url"), "&")).cast("double"), "hyphens": count(F.col("host"), "-").cast("double"),
        "host_parts": count(F.col("host"), ".").cast("double"),
        "suffix": F.substring_index("host", ".", -2), "folder": F.split_part("path", F.lit("/"), F.lit(2)),
    })


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, most_labelled: int = 20_000, trees: int = 10, depth: int = 4) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page's ``url``.

    The trees are fitted on at most ``most_labelled`` URLs that a rule decides,
    chosen by hash; the blocked shares are counted over all of those. Without
    both verdicts among them there is nothing to learn, and the rest is allowed.
    Null and malformed URLs are judged like any other.
    """
    urls = with_host_and_path(pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")))
    rule, verdict = longest_rule(rules)
    urls = with_features(urls.withColumns({"rule": rule, "ruled": verdict}))
    blocked = (F.col("ruled") == "block").cast("double")
    labelled = urls.where("ruled is not null")
    seen = {r[0] for r in labelled.select("ruled").distinct().collect()}
    if len(seen) < 2:
        return urls.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit("allow")).alias("verdict"))
    for part in ("suffix", "folder"):  # smoothed towards an even chance
        shares = labelled.groupBy(part).agg(((F.sum(blocked) + 1) / (F.count("*") + 2)).alias(f"{part}_blocked"))
        urls = urls.join(shares, part, "left").fillna(0.5, [f"{part}_blocked"])
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(urls)
    sample = ready.where("ruled is not null").select("features", blocked.alias("blocked"), "page_id", "url").orderBy(F.xxhash64("url", "page_id")).limit(most_labelled)
    model = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=1).fit(sample.select("features", "blocked"))
    return model.transform(ready).select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("prediction") > 0.5, "block").otherwise("allow")).alias("verdict"))
