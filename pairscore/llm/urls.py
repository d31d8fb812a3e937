"""Filter web addresses by hand-kept rules, and by rules mined from their verdicts.

A hand-kept rule names a host, with all its subdomains, and the beginning of a
path; of several that fit, the longest decides.  Addresses that no rule covers
are judged by association rules: frequent-pattern mining finds combinations of
address parts that hand-kept rules nearly always block.  Everything runs on
DataFrame functions.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hand-kept rules as ``(host, path, verdict)``.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

BLOCKED = "verdict:block"
#: A mined rule holds for at least this share of all judged addresses ...
MIN_SUPPORT = 0.005
#: ... and at least this share of the addresses that it fits are blocked ones.
MIN_CONFIDENCE = 0.8
#: Parts that may enter a mined rule together.
MAX_PARTS = 3

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """A struct ``rule, verdict`` of the longest rule that fits, or null."""
    decided = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = (((host == rule_host) | host.endswith(f".{rule_host}"))
                & path.startswith(rule_path))
        named = F.struct(F.lit(rule_host + rule_path).alias("rule"),
                         F.lit(verdict).alias("verdict"))
        decided = F.when(fits, named).otherwise(decided)
    return decided


def url_parts(host: Column, path: Column, url: Column) -> Column:
    """The distinct parts of an address that mined rules combine.

    Host labels, path folders with runs of digits made alike, the first digit of
    the path's first numbered folder, and the names of query parameters.
    """
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    folders = F.transform(
        F.split(path, "/"),
        lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    names = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), 1),
                        lambda x: F.concat(F.lit("query:"), x))
    first = F.concat(F.lit("digit:"), F.regexp_extract(path, "/([0-9])", 1))
    parts = F.array_distinct(F.concat(labels, folders, names, F.array(first)))
    return F.filter(parts, lambda x: ~x.isin("host:", "path:", "digit:"))


def equal_parts(judged: DataFrame, min_support: float = MIN_SUPPORT) -> dict[str, str]:
    """Frequent parts that occur in the same addresses as another, with the first such part.

    Mining finds every combination of parts, so a few dozen parameters that
    always come together would make more combinations than can be listed.
    """
    least = min_support * judged.count()
    where = F.sum(F.xxhash64("parts").cast("decimal(20,0)"))
    groups = (judged.select("parts", F.explode("parts").alias("part"))
              .groupBy("part").agg(F.count("*").alias("n"), where.alias("addresses"))
              .where(F.col("n") >= least)
              .groupBy("n", "addresses").agg(F.array_sort(F.collect_list("part")).alias("parts"))
              .where(F.size("parts") > 1).collect())
    return {part: row.parts[0] for row in groups for part in row.parts[1:]}


def merge_parts(parts: Column, equal: dict[str, str]) -> Column:
    """Parts with each of the ``equal`` ones replaced by the part that stands for it."""
    if not equal:
        return parts
    names = F.create_map(*[F.lit(x) for pair in equal.items() for x in pair])
    return F.array_distinct(F.transform(parts, lambda p: F.coalesce(F.try_element_at(names, p), p)))


def mine_rules(judged: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE,
               max_parts: int = MAX_PARTS) -> list[tuple[str, ...]]:
    """Combinations of ``parts`` whose addresses are nearly always blocked.

    ``judged`` has ``parts`` and ``verdict``.  A combination that contains another
    is dropped, as it blocks nothing more.  The result is small: no address has
    more than a few parts, and each combination holds for a fixed share of all
    addresses.
    """
    marked = judged.select(F.when(F.col("verdict") == "block",
                                  F.concat("parts", F.array(F.lit(BLOCKED))))
                           .otherwise(F.col("parts")).alias("items"))
    if marked.isEmpty():
        return []
    model = FPGrowth(itemsCol="items", minSupport=min_support,
                     minConfidence=min_confidence).fit(marked)
    found = (model.associationRules
             .where((F.size("consequent") == 1) & (F.col("consequent")[0] == BLOCKED)
                    & (F.size("antecedent") <= max_parts))
             .select(F.array_sort("antecedent").alias("parts")).collect())
    kept: list[tuple[str, ...]] = []
    for rule in sorted((tuple(row.parts) for row in found), key=lambda r: (len(r), r)):
        if not any(set(smaller) <= set(rule) for smaller in kept):
            kept.append(rule)
    return kept


def fits_any(parts: Column, rules: list[tuple[str, ...]]) -> Column:
    """Whether all parts of some rule occur, by an inverted index from part to rules."""
    if not rules:
        return F.lit(False)
    index: dict[str, list[int]] = {}
    for number, rule in enumerate(rules):
        for part in rule:
            index.setdefault(part, []).append(number)
    postings = F.create_map(*[x for part, numbers in index.items() for x in
                              (F.lit(part), F.array(*[F.lit(n) for n in numbers]))])
    sizes = F.array(*[F.lit(len(rule)) for rule in rules])
    hits = F.flatten(F.transform(parts, lambda p: F.coalesce(
        F.try_element_at(postings, p), F.array().cast("array<int>"))))
    return F.exists(F.array_distinct(hits), lambda n: (
        F.size(F.filter(hits, lambda m: m == n)) == F.element_at(sizes, n + 1)))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to pages.

    Missing addresses and those without ``://`` have an empty host and path and,
    like all others that neither kind of rule blocks, are allowed.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    decided = longest_rule(host, path, rules)
    split = pages.withColumns({"host": host, "path": path})
    judged = split.select(url_parts(F.col("host"), F.col("path"), F.col(url)).alias("parts"),
                          decided["verdict"].alias("verdict")).where("verdict IS NOT NULL")
    equal = equal_parts(judged)
    mined = mine_rules(judged.withColumn("parts", merge_parts(F.col("parts"), equal)))
    by_parts = fits_any(merge_parts(url_parts(F.col("host"), F.col("path"), F.col(url)), equal),
                        mined)
    return split.withColumns({
        "rule": decided["rule"],
        "verdict": F.coalesce(decided["verdict"],
                              F.when(by_parts, F.lit("block")).otherwise(F.lit("allow")))})


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the hand-kept rule that says so."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
