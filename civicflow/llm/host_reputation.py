"""URL filter by rules and by an empirical-Bayes reputation of hosts.

Labelled pages give each host a share of bad ones.  A host with few labels
says little by itself, so its share is shrunk toward that of its registered
domain, the domain's toward its suffix, and the suffix's toward all pages.
How strongly is estimated at each level from how much the groups differ
(beta-binomial, by moments).  A host is blocked if even the lower bound of its
posterior share is above the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_BAD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A to
    Z in lower case; empty for a null or other text."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def with_domain(hosts: DataFrame, suffixes: tuple[str, ...]) -> DataFrame:
    """Adds the registered ``domain`` and public ``suffix`` of each ``host``:
    the last label, or the last two if they are in ``suffixes``."""
    parts = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(parts, -F.least(F.size(parts), n), F.least(F.size(parts), n)), ".")
    n = F.when(last(F.lit(2)).isin(list(suffixes)), 2).otherwise(1) if suffixes else F.lit(1)
    return hosts.withColumns({"suffix": last(n), "domain": last(n + 1)})


def prior_weight(groups: DataFrame) -> float:
    """How many labels the prior is worth, from the spread of the groups'
    shares (``n`` labels, ``bad`` of them) around the common one."""
    sums = groups.filter("n > 0").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("n"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n2"),
        F.sum("bad").alias("bad"),
        F.sum(F.col("bad").cast("double") * F.col("bad") / F.col("n")).alias("b2"),
    ).first()
    if sums["k"] < 2 or not 0 < sums["bad"] < sums["n"]:
        return 1.0
    mean = sums["bad"] / sums["n"]
    spread = sums["b2"] - mean * sums["bad"]
    noise = mean * (1 - mean)
    room = noise * (sums["n"] - sums["n2"] / sums["n"] - (sums["k"] - 1))
    within = min(0.999, max(1e-4, (spread - noise * (sums["k"] - 1)) / room)) if room > 0 else 0.5
    return 1 / within - 1


def host_reputation(hosts: DataFrame, outcomes: DataFrame, suffixes: tuple[str, ...] = (), deviations: float = BOUND_DEVIATIONS) -> DataFrame:
    """Per distinct ``host``: ``labels``, the posterior ``bad_share``, and its
    lower bound ``bad_bound``.

    ``outcomes`` has ``host`` and the boolean ``bad`` per labelled page; null
    outcomes don't count.  A host without labels has its domain's share.
    """
    labels = outcomes.filter("host is not null and bad is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("long")).alias("bad")
    )
    known = hosts.select("host").distinct().join(labels, "host", "full").fillna(0, ["n", "bad"])
    by_host = with_domain(known, suffixes).checkpoint()
    by_domain = by_host.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    by_suffix = by_host.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    n, bad = by_suffix.agg(F.sum("n"), F.sum("bad")).first()
    shrunk = lambda prior, weight: (prior * weight + F.col("bad")) / (F.col("n") + weight)
    suffix = by_suffix.select("suffix", shrunk(F.lit(bad / n if n else 0.0), prior_weight(by_suffix)).alias("suffix_share"))
    domain = by_domain.join(suffix, "suffix").select("domain", shrunk(F.col("suffix_share"), prior_weight(by_domain)).alias("domain_share"))
    weight = prior_weight(by_host)
    share = F.col("bad_share")
    bound = share - deviations * F.sqrt(share * (1 - share) / (F.col("n") + weight + 1))
    return (
        by_host.join(domain, "domain")
        .withColumn("bad_share", shrunk(F.col("domain_share"), weight))
        .select("host", F.col("n").alias("labels"), "bad_share", F.greatest(bound, F.lit(0.0)).alias("bad_bound"))
    )


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: dict[str, str],
    url: str = "url",
    suffixes: tuple[str, ...] = (),
    max_bad_share: float = MAX_BAD_SHARE,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits, ``bad_bound``
    and the ``verdict``, allow or block.

    ``rules`` maps a host and path like ``example.com/de/`` to a verdict.  A
    rule fits its host and all subdomains where the page's path starts with
    the rule's; the longest wins.  Without one the host's reputation decides.
    Null urls have an empty host, which is judged like any other.  Columns
    named like added ones are replaced.
    """
    added = ("host", "path", "rule", "verdict", "labels", "bad_share", "bad_bound")
    judged = pages.withColumns({"_host": url_host(F.col(url)), "_path": url_path(F.col(url))}).drop(*added)
    judged = judged.withColumnsRenamed({"_host": "host", "_path": "path"})
    reputation = host_reputation(judged, outcomes, suffixes)
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    by_host = F.when(F.col("bad_bound") > max_bad_share, "block").otherwise("allow")
    return judged.join(reputation, "host", "left").withColumns({"rule": rule, "verdict": F.coalesce(verdict, by_host)})
