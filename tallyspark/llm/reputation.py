"""URL filter by host reputation, learned from labelled pages by empirical Bayes.

A host's share of bad pages is estimated from its labelled outcomes, shrunk towards
its registered domain, which is shrunk towards its public suffix, which is shrunk
towards the whole web. Each step is a beta-binomial prior: its mean is the parent's
estimate, and its strength in pages is fitted to how much children of one parent
really differ. A page is blocked if even the lower posterior bound of its host's bad
share exceeds a limit, so hosts with little evidence follow their parents. Explicit
rules for a host and path decide before the estimate.

Everything is DataFrame aggregation and equi-joins: outcomes are summed per host
before anything is joined, and only three fitted strengths reach Spark's driver.

Defined cases: a null url or one without ``://`` has an empty host and path and is
allowed unless such urls are labelled bad; an empty table gives an empty result; repeated rows
are judged each on its own; repeated outcomes of a page count each; null outcomes count
as unlabelled; without any outcome every page that no rule blocks is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (host, path, verdict): fits the host and its subdomains where the path starts alike; the longest rule wins.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
# Second-level labels under which country domains are registered, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
LEVELS = ("suffix", "domain", "host")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case, port and all) and path of a url; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def with_site(pages: DataFrame) -> DataFrame:
    """Add the public suffix and registered domain of ``host``."""
    labels = F.split(F.regexp_replace("host", r"(^.*@)|(:\d*$)|(\.$)", ""), r"\.")
    size = F.when((F.length(F.element_at(labels, -1)) == 2) & (F.size(labels) > 2)
                  & F.try_element_at(labels, F.lit(-2)).isin(*SECOND_LEVEL), 2).otherwise(1)
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    return pages.withColumn("suffix", last(size)).withColumn("domain", last(size + 1))


def rule_for(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; both null if none does."""
    fits = [(F.endswith(F.concat(F.lit("."), host), F.lit("." + h)) & F.startswith(path, F.lit(p)), h + p, verdict)
            for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    none = F.lit(None).cast("string")
    return (F.coalesce(*[F.when(f, F.lit(name)) for f, name, _ in fits], none),
            F.coalesce(*[F.when(f, F.lit(verdict)) for f, _, verdict in fits], none))


def prior_strength(groups: DataFrame) -> float:
    """Pages that a parent's rate is worth, by the moments of ``bad`` of ``n`` against ``rate``.

    Children that differ no more than chance allows give a strong prior, and widely
    different ones a weak prior; the strength stays between 1 and 10,000.
    """
    variance = F.col("rate") * (1 - F.col("rate"))
    row = groups.where("n > 1").agg(
        F.sum((F.col("bad") - F.col("n") * F.col("rate")) ** 2 - F.col("n") * variance).alias("beyond"),
        F.sum(F.col("n") * (F.col("n") - 1) * variance).alias("most")).first()
    correlation = (row.beyond or 0) / row.most if row.most else 0
    return min(10_000.0, max(1.0, 1 / correlation - 1)) if correlation > 0 else 10_000.0


def host_reputation(outcomes: DataFrame) -> list[DataFrame]:
    """Posterior ``alpha`` and ``beta`` of the bad share: a table each for suffixes, domains and hosts.

    ``outcomes`` has suffix, domain, host and ``bad`` (0, 1 or null).
    """
    hosts = outcomes.where("bad is not null").groupBy(*LEVELS).agg(
        F.sum("bad").cast("double").alias("bad"), F.count("*").cast("double").alias("n"))
    whole = hosts.agg(F.sum("bad"), F.sum("n")).first()
    parent: DataFrame | None = None
    key: list[str] = []
    tables: list[DataFrame] = []
    rate = ((whole[0] or 0) + 0.5) / ((whole[1] or 0) + 1)
    for level in LEVELS:
        counts = hosts.groupBy(*key, level).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
        counts = counts.join(parent.select(*key, F.expr("alpha / (alpha + beta)").alias("rate")), key) if key \
            else counts.withColumn("rate", F.lit(rate))
        strength = prior_strength(counts)
        key = [*key, level]
        parent = counts.select(*key, (F.col("bad") + strength * F.col("rate")).alias("alpha"),
                               (F.col("n") - F.col("bad") + strength * (1 - F.col("rate"))).alias("beta"))
        tables.append(parent)
    return tables


def lower_bound(alpha: Column, beta: Column, z: float) -> Column:
    """Lower bound of a beta posterior by its mean and standard deviation."""
    mean, total = alpha / (alpha + beta), alpha + beta
    return F.greatest(F.lit(0.0), mean - z * F.sqrt(mean * (1 - mean) / (total + 1)))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, limit: float = 0.25, z: float = 1.645) -> DataFrame:
    """Verdict on every url: the fitting rule's, else block if the bad share surely exceeds ``limit``.

    ``pages`` has page_id and url, ``outcomes`` has url and ``bad``. A host never labelled is judged by its domain,
    else by its suffix; a suffix never labelled is allowed.
    """
    host, path = url_parts(F.col("url"))
    outcomes = with_site(outcomes.select(url_parts(F.col("url"))[0].alias("host"), "bad"))
    tables = host_reputation(outcomes)
    judged = with_site(pages.select("page_id", host.alias("host"), path.alias("path")))
    bounds = []
    for i, table in enumerate(tables):
        bound = f"_bound_{i}"
        table = table.select(*LEVELS[: i + 1], lower_bound(F.col("alpha"), F.col("beta"), z).alias(bound))
        judged = judged.join(table, list(LEVELS[: i + 1]), "left")
        bounds.insert(0, F.col(bound))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    bound = F.coalesce(*bounds, F.lit(0.0))
    return judged.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(bound > limit, "block").otherwise("allow")).alias("verdict"), bound.alias("bad_share"))


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcome of each page whose path ends in the number of a labelled document: bad if low in quality or toxic.

    The number may be followed by ``.html`` or a slash.
    """
    number = F.regexp_extract(url_parts(F.col("url"))[1], r"/(\d{1,18})(?:\.html|/)?$", 1)
    return pages.select("url", F.when(number != "", number).cast("bigint").alias("doc_id")).join(
        labels.select("doc_id", F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0).alias("bad")),
        "doc_id").select("url", "bad")


def url_verdicts(spark, root: str) -> DataFrame:
    """Verdict on every url of the ``pages`` table under ``root``."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, page_outcomes(pages, spark.read.parquet(f"{root}/labels.parquet")))
