"""Judging web addresses by rules and, where no rule fits, by a character language model.

Rules name a host (with all its subdomains) and a path prefix.  Addresses that
rules decide teach two smoothed character models, one of allowed and one of
blocked addresses; the others are judged by the difference of their
log-likelihoods per character.  All of it is DataFrame functions: the models
are a table with one row per n-gram, which grows with the addresses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored

# Longest context in characters, and weight of the next shorter context.
ORDER = 4
BACKOFF = 2.0
# Share of allowed training addresses that the threshold may block.
FALSE_BLOCKS = 0.01


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and a path prefix, written as ``host/path``."""

    verdict: str
    site: str

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.site.partition("/")[2]


def host_of(url: Column) -> Column:
    """What lies between ``://`` and the path, query or fragment, with A-Z in lower case; empty if absent."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty if absent."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as (site, verdict), or null."""
    choice = F.lit(None).cast("struct<site:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


# Stands before each address, so that its first characters have full contexts and these are counted too.
PADDING = "\u0002" * (ORDER + 1)


def _grams(address: Column) -> Column:
    """All n-grams of the longest size, one for each character after the first ``ORDER``."""
    return F.regexp_extract_all(address, F.lit(f"(?s)(?=(.{{{ORDER + 1}}}))."), F.lit(1))


def _counts(grams: DataFrame) -> DataFrame:
    """How often each n-gram from the empty one to the longest occurs in ``allow`` and ``block``ed addresses."""
    endings = F.transform(F.sequence(F.lit(0), F.lit(ORDER + 1)), lambda n: F.substring("gram", F.lit(ORDER + 2) - n, n))
    return (grams.where("allow + block > 0").select(F.explode(endings).alias("part"), "allow", "block")
            .groupBy("part").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))


def _weights(grams: DataFrame) -> DataFrame:
    """``gram`` and ``weight``: log-likelihood of its last character after the others if allowed, less that if blocked.

    Each model mixes the estimates of all contexts, from none to the longest:
    a context's counts weigh against ``BACKOFF`` occurrences of the estimate before.
    """
    lengths = F.sequence(F.lit(0), F.lit(ORDER))

    def whole(n: Column) -> Column:
        return F.substring("gram", F.lit(ORDER + 1) - n, n + 1)

    def context(n: Column) -> Column:
        return F.substring("gram", F.lit(ORDER + 1) - n, n)

    def likelihood(verdict: str) -> Column:
        def count(part: Column) -> Column:
            return F.coalesce(F.col("counts")[part][verdict], F.lit(0))
        return F.aggregate(lengths, F.lit(1.0 / 256), lambda estimate, n:
                           (count(whole(n)) + F.lit(BACKOFF) * estimate) / (count(context(n)) + F.lit(BACKOFF)))

    parts = F.array_distinct(F.concat(F.transform(lengths, whole), F.transform(lengths, context)))
    return (grams.select("gram", F.explode(parts).alias("part")).join(_counts(grams), "part", "left")
            .groupBy("gram").agg(F.map_from_entries(F.collect_list(F.struct("part", F.struct("allow", "block")))).alias("counts"))
            .select("gram", F.log(likelihood("allow") / likelihood("block")).alias("weight")))


def _scores(ruled: DataFrame) -> DataFrame:
    """``address`` and ``score``, its mean weight per character, for every different address."""
    def known(verdict: str) -> Column:
        return F.count(F.when(F.col("known") == verdict, 1)).alias(verdict)

    grams = stored(ruled.select("known", F.explode(_grams(F.col("address"))).alias("gram"))
                   .groupBy("gram").agg(known("allow"), known("block")), "url-grams")
    weights = stored(_weights(grams), "url-weights")
    # Rounded, so that the order in which weights are added does not matter.
    return (ruled.select("address").distinct().select("address", F.explode(_grams(F.col("address"))).alias("gram"))
            .where(F.col("gram") != PADDING).join(weights, "gram")
            .groupBy("address").agg(F.round(F.avg("weight"), 12).alias("score")))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """A verdict for every address: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    ``rule`` is the longest rule that fits, or null.  ``score`` is positive where
    the models find an address closer to the allowed ones.  An address without
    ``://``, or a null one, has an empty host and path and is allowed, as are
    all unruled addresses while no address of either verdict is known.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = (parts.withColumn("match", _matching_rule(rules))
             .select("page_id", "host", "path", F.col("match.site").alias("rule"), F.col("match.verdict").alias("known"),
                     F.concat(F.lit(PADDING), "host", "path", F.lit("\u0003")).alias("address")))
    scored = stored(ruled.join(_scores(ruled), "address").drop("address"), "url-scores")
    allowed = scored.where(F.col("known") == "allow").agg(F.percentile_approx("score", FALSE_BLOCKS)).first()[0]
    threshold = min(0.0, allowed if allowed is not None else 0.0)
    judged = F.when((F.col("host") != "") & (F.col("score") < threshold), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("known", judged).alias("verdict"), "score")
