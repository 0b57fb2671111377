"""URL filtering: written rules first, host reputation for everything else.

A host's reputation is the rate of bad outcomes among its labelled pages, shrunk by
empirical Bayes. Each level is a beta-binomial whose prior is centred on the level
above: suffix (``com``), registered domain (``example.com``), host. How strongly a level
holds its members together is estimated from the data by the method of moments.
A host is blocked when the lower bound of its posterior bad rate exceeds
a limit, so a host with few labelled pages is judged mostly by its domain. Everything
runs as DataFrame operations, aggregated before it is joined.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.session import storage_root

# Labels under which countries register names, as in co.nz; with a country's two letters they are one suffix.
# Any other suffix is the last label.
SHARED_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "govt", "gouv", "id", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of a URL; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; NULL if none does.

    A rule is a host, then a path from its first slash on. It fits that host and its
    subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _suffix(host: Column) -> Column:
    name = F.regexp_replace(host, ":[0-9]*$", "")
    shared = F.regexp_extract(name, rf"\.((?:{'|'.join(SHARED_LABELS)})\.[a-z]{{2}})$", 1)
    return F.when(shared != "", shared).otherwise(F.substring_index(name, ".", -1))


def _registered_domain(host: Column) -> Column:
    name = F.regexp_replace(host, ":[0-9]*$", "")
    return F.call_function("substring_index", name, F.lit("."), -1 - F.size(F.split(_suffix(host), r"\.")))


def _posterior(members: DataFrame, parent: str) -> DataFrame:
    """Add alpha and beta to ``members`` (n, bad, prior): the beta posterior of each one's bad rate.

    The prior's weight comes from how much the members of all parents differ from
    their priors beyond what their sizes explain.
    """
    spread = members.where("n > 0").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) / F.col("n") / (F.col("prior") * (1 - F.col("prior")))).alias("s"),
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("n2"), F.count_distinct(parent).alias("parents"),
        F.count(F.lit(1)).alias("k"))
    free = F.col("k") - F.col("parents")
    within = (F.col("s") - free) / F.greatest(F.col("n") - F.col("n2") / F.col("n") - free, F.lit(1.0))
    # One row; a level without labels gives the prior weight 1.
    weight = spread.select((1 / F.least(F.greatest(within, F.lit(1e-4)), F.lit(0.5)) - 1).alias("w")).first().w or 1.0
    return (members.withColumn("alpha", F.col("bad") + weight * F.col("prior"))
            .withColumn("beta", F.col("n") - F.col("bad") + weight * (1 - F.col("prior"))))


def host_reputations(hosts: DataFrame, bound_deviations: float = 1.645) -> DataFrame:
    """host, n, bad_rate and bad_rate_bound from ``hosts`` (host, n labelled pages, bad ones among them).

    ``bad_rate`` is the posterior mean and ``bad_rate_bound`` lies the given number
    of posterior standard deviations below it. Hosts without labelled pages get their domain's prior.
    """
    mean = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    hosts = hosts.select("host", "n", "bad", _registered_domain(F.col("host")).alias("domain"),
                         _suffix(F.col("host")).alias("suffix"))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n"), F.sum("bad")).first()  # one row
    overall = ((total[1] or 0) + 0.5) / ((total[0] or 0) + 1)
    for_all = _posterior(suffixes.withColumns({"prior": F.lit(overall), "top": F.lit(1)}), "top")
    domains = _posterior(domains.join(for_all.select("suffix", mean.alias("prior")), "suffix"), "suffix")
    found = _posterior(hosts.join(domains.select("domain", "suffix", mean.alias("prior")), ["domain", "suffix"]), "domain")
    size = F.col("alpha") + F.col("beta")
    deviation = F.sqrt(F.col("alpha") * F.col("beta") / (size * size * (size + 1)))
    return found.select("host", "n", mean.alias("bad_rate"), (mean - bound_deviations * deviation).alias("bad_rate_bound"))


def judged_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES, worst_rate: float = 0.5,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """id, host, path, rule, verdict, bad_rate and bad_rate_bound for every page.

    ``outcomes`` holds labelled URLs: url and bad (boolean). A rule's verdict
    stands; other pages are blocked if their host's bound exceeds ``worst_rate``. URLs
    that are NULL or lack ``://`` share the empty host. Repeated rows are judged and
    counted each; outcomes without a label count for nothing.
    """
    host, path = host_and_path(url_col)
    parsed = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    labelled = outcomes.where("bad is not null").select(host_and_path("url")[0].alias("host"), F.col("bad").cast("long"))
    counts = (labelled.groupBy("host").agg(F.count("bad").alias("n"), F.sum("bad").alias("bad"))
              .unionByName(parsed.select("host", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("bad")).distinct())
              .groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    storage_root(pages.sparkSession)
    counts = counts.checkpoint()  # one row for each host, read at every level of the priors
    found = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_rate_bound") > worst_rate, "block").otherwise("allow")
    return (parsed.join(host_reputations(counts), "host").withColumn("_found", found)
            .select(id_col, "host", "path", F.col("_found.rule").alias("rule"),
                    F.coalesce(F.col("_found.verdict"), by_host).alias("verdict"), "bad_rate", "bad_rate_bound"))
