"""Allow or block URLs by rules, and the rest by how their letters read.

URLs that a rule decides teach two character models, one of allowed and one of
blocked URLs. A letter is judged after the longest stretch before it that the
training URLs hold often enough (variable-order Markov model). A URL without a
rule gets the verdict of the model that makes its letters likelier, on average
per letter and against a limit set on the URLs with a rule. All of it is
DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.scratch import checkpointed

#: Letters of the longest stretch, the judged one included.
LONGEST = 6
#: A stretch counts if the training URLs hold it this often, however many they are.
LEAST = 2
#: Windows are sent to every task up to this number; beyond it they are joined by a shuffle.
SENT_TO_ALL = 200_000
SMOOTHING, UNSEEN = 2.0, 1 / 64


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path begins as given."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, query or fragment, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits: a struct of its name and verdict, or null."""
    fits = [F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
                   F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))
            for rule in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<name:string,verdict:string>")


def _windows(addresses: DataFrame) -> DataFrame:
    """For each letter of an address the longest stretch that ends there, with repeats."""
    ends = F.sequence(F.lit(1), F.length("address"))
    each = F.transform(ends, lambda end: F.substring("address", F.greatest(end - LONGEST + 1, F.lit(1)), F.least(end, F.lit(LONGEST))))
    return addresses.filter("address <> ''").select("*", F.explode(each).alias("window"))


def _stretches(windows: DataFrame) -> DataFrame:
    """Each window's stretches that end where it ends."""
    each = F.transform(F.sequence(F.lit(1), F.length("window")), lambda start: F.substring("window", start, F.lit(LONGEST)))
    return windows.select("*", F.explode(each).alias("stretch"))


def letter_models(known: DataFrame) -> DataFrame:
    """Stretches of letters with ``change``: by how much each alters what the next shorter one says.

    ``known``: rows (address, allowed). The changes of all known stretches that
    end at a letter add up to the log ratio of the letter's probabilities among
    allowed and blocked URLs, after the longest one.
    """
    def sums(allow: Column, block: Column) -> list[Column]:
        return [F.sum(allow).alias("allow"), F.sum(block).alias("block")]

    # Windows are counted first: there are far fewer of them than of their stretches in all addresses.
    windows = _windows(known).groupBy("window").agg(*sums(F.col("allowed").cast("long"), (~F.col("allowed")).cast("long")))
    counts = _stretches(windows).groupBy("stretch").agg(*sums(F.col("allow"), F.col("block")))
    counts = checkpointed(counts.filter(F.col("allow") + F.col("block") >= LEAST))
    letters = known.agg(*sums(F.when(F.col("allowed"), F.length("address")), F.when(~F.col("allowed"), F.length("address")))).first()
    allow, block = (float(x or 0) for x in letters)
    before = counts.select(F.col("stretch").alias("context"), F.col("allow").alias("context_allow"), F.col("block").alias("context_block"))
    rows = counts.withColumn("context", F.expr("left(stretch, length(stretch) - 1)")).join(before, "context", "left")

    def likely(kind: str, total: float) -> Column:
        return (F.col(kind) + SMOOTHING * UNSEEN) / (F.coalesce(F.col(f"context_{kind}"), F.lit(total)) + SMOOTHING)

    rows = rows.select("stretch", F.log(likely("allow", allow) / likely("block", block)).alias("ratio"))
    shorter = rows.select(F.col("stretch").alias("shorter"), F.col("ratio").alias("shorter_ratio"))
    rows = rows.withColumn("shorter", F.expr("substring(stretch, 2)")).join(shorter, "shorter", "left")
    return rows.select("stretch", (F.col("ratio") - F.coalesce("shorter_ratio", F.lit(0.0))).alias("change"))


def _scores(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """The addresses with ``change``: the mean log ratio of their letters. Those without a known letter are left out."""
    windows = _windows(addresses)
    ratios = checkpointed(_stretches(windows.select("window").distinct()).join(model, "stretch").groupBy("window").agg(F.sum("change").alias("change")))
    if ratios.count() <= SENT_TO_ALL:
        ratios = F.broadcast(ratios)
    return windows.join(ratios, "window").groupBy("address", "allowed").agg((F.sum("change") / F.length("address")).alias("change"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows with ``host``, ``path``, ``rule``, ``verdict`` and ``likeness``, in place of columns of these names.

    ``likeness`` is above 0 where the letters read more like an allowed URL's.
    Null and malformed URLs have an empty host and path and no rule. They, and
    all URLs without a rule if the rules don't give both verdicts, are allowed.
    """
    names = ("host", "path", "rule", "verdict", "likeness")
    found = pages.drop(*names).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    found = found.withColumns({"own": rule_for(F.col("host"), F.col("path"), rules), "address": F.concat("host", "path")})
    # An address counts once, however many pages have it. Its letters become many rows, so few addresses fill a task.
    addresses = found.groupBy("address").agg(F.bool_or(F.col("own.verdict") == "allow").alias("allowed"))
    addresses = checkpointed(addresses.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "address"))
    scores = checkpointed(_scores(addresses, letter_models(addresses.filter("allowed is not null"))))
    sides = {row["allowed"]: row for row in scores.filter("allowed is not null").groupBy("allowed").agg(
        F.avg("change").alias("mean"), F.stddev_pop("change").alias("spread")).collect()}
    if len(sides) == 2:
        a, b = sides[True], sides[False]
        limit = (a["mean"] * (b["spread"] + 1e-6) + b["mean"] * (a["spread"] + 1e-6)) / (a["spread"] + b["spread"] + 2e-6)
        likeness = F.coalesce(F.col("change") - F.lit(limit), F.lit(0.0))
    else:
        likeness = F.lit(0.0)
    return found.join(scores.select("address", "change"), "address", "left").select(
        *[F.col(c) for c in pages.columns if c not in names], "host", "path", F.col("own.name").alias("rule"),
        F.coalesce("own.verdict", F.when(likeness >= 0, "allow").otherwise("block")).alias("verdict"), likeness.alias("likeness"))
