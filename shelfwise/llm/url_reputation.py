"""Filtering of URLs by rules and by the reputation of their hosts, with built-in Spark functions only.

A host is judged by the labelled outcomes of its pages. As most hosts have few, what is known of the
registered domain, of the suffix above it and of all pages serves as a prior: the less a level's
members differ in the data, the more weight it gets (empirical Bayes with beta-binomial counts).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.skew import join_spread
from shelfwise.session import saved

#: Second-level names under which countries register domains, as in 'co.uk'.
SECOND_LEVEL = "ac|co|com|edu|gov|net|org"
_suffix = rf"(?:(?:{SECOND_LEVEL})\.[a-z]{{2}}|[^.]*)$"
#: A host is blocked if its rate of bad pages lies above this rate with 95 % certainty.
MAX_BAD_RATE = 0.5
Z_95 = 1.645
#: Weight of a level in pages: within these bounds, and the default where there is nothing to compare.
WEIGHTS, DEFAULT_WEIGHT = (1.0, 1000.0), 10.0


class Rule(NamedTuple):
    """``verdict`` ('allow' or 'block') for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first '://' up to a slash, question mark or hash, and from there up to a question mark or hash; else both empty."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return _lower(host), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; null if none does. Of equal length, the longer host wins.

    Rules are meant to be a short list of exceptions kept by hand: each is a comparison per URL.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _weight() -> Column:
    """How many pages a parent's rate counts for, from how far the rates of its children (n, bad) scatter around it.

    With a share r of the variance between children, a child's bad pages vary by n p (1 - p) (1 + (n - 1) r)
    around n p. Solved for r over all children, the weight is 1 / r - 1.
    """
    n, bad, p = F.col("n"), F.col("bad"), F.col("parent_bad") / F.col("parent_n")
    own = n * p * (1 - p) * (1 - n / F.col("parent_n"))
    share = F.try_divide(F.sum((bad - n * p) ** 2 - own), F.sum(own * (n - 1)))
    low, high = WEIGHTS
    return F.coalesce(F.when(share <= 1 / (high + 1), high).otherwise(F.greatest(1 / share - 1, F.lit(low))), F.lit(DEFAULT_WEIGHT))


def lower_bound(bad: Column, good: Column, z: float = Z_95) -> Column:
    """The rate that a beta distribution exceeds with about the certainty of ``z``.

    The square root of a rate, taken as a sine, has nearly the same spread at every rate. So the bound
    also holds next to 0 and 1, where hosts of spammers and of honest domains lie.
    """
    pages = bad + good
    angle = F.asin(F.sqrt(bad / pages)) - z / (2 * F.sqrt(pages + 1))
    return F.sin(F.greatest(angle, F.lit(0.0))) ** 2


def _under(children: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """``children`` with the rate expected from all that is known but their own pages, and the weight it has for them.

    A parent adds the pages of its other children to its own prior.
    """
    named = parents.withColumnsRenamed({c: f"parent_{c}" for c in ("n", "bad", "prior", "weight")})
    joined = join_spread(children, named, [on], [children.columns[0]], "inner")
    others_n, others_bad = F.col("parent_n") - F.col("n"), F.col("parent_bad") - F.col("bad")
    prior = (F.col("parent_weight") * F.col("parent_prior") + others_bad) / (F.col("parent_weight") + others_n)
    return joined.select(*children.columns, prior.alias("prior"), joined.agg(_weight()).scalar().alias("weight"))


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """(host, n, bad, rate, bound) for each host of ``outcomes`` (host, n labelled pages, bad ones among them).

    ``rate`` is the expected share of bad pages and ``bound`` the share exceeded with 95 % certainty.
    A null host counts as an empty one, which is a host like any other.
    """
    name = F.regexp_replace("host", r":\d*$", "")
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    hosts = outcomes.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(*sums).withColumns({
        "domain": F.regexp_extract(name, rf"(?:[^.]+\.)?{_suffix}", 0), "suffix": F.regexp_extract(name, rf"(?<![^.]){_suffix}", 0)})
    hosts = saved(outcomes.sparkSession, hosts, "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums).withColumn("all", F.lit(True))
    everything = suffixes.groupBy("all").agg(*sums).withColumns({"prior": F.lit(0.5), "weight": F.lit(2.0)})

    suffixes = _under(suffixes, everything, "all").drop("all")
    domains = _under(domains, suffixes, "suffix").drop("suffix")
    hosts = _under(hosts.drop("suffix"), domains, "domain")
    bad = F.col("weight") * F.col("prior") + F.col("bad")
    good = F.col("weight") * (1 - F.col("prior")) + F.col("n") - F.col("bad")
    return hosts.select("host", "n", "bad", (bad / (bad + good)).alias("rate"), lower_bound(bad, good).alias("bound"))


def outcomes_from_texts(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(host, n, bad) from labelled documents: a page whose article is the text of one has its outcome.

    Texts are compared by their letters and digits alone. A page is bad if its text is of low quality or
    toxic, also if only one of several copies is labelled so. Texts without a letter say nothing.
    """
    article = F.substring_index(F.substring_index("html", "<article>", -1), "</article>", 1)
    page_text = F.regexp_replace(article, r"<h1>[^<]*</h1>|<[^>]*>|&#?\w+;|[^\p{L}\p{N}<&]+|[<&]", "")
    document_text = F.regexp_replace("text", r"[^\p{L}\p{N}]+", "")

    def keyed(df: DataFrame, text: Column, *columns: str | Column) -> DataFrame:
        return df.select(F.when(F.length(text) > 0, F.xxhash64(text)).alias("text_key"), *columns).where("text_key is not null")

    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    judged = labels.where("quality is not null or toxic is not null").groupBy("doc_id").agg(F.max(bad).alias("is_bad"))
    known = keyed(documents, document_text, "doc_id").join(judged, "doc_id").groupBy("text_key").agg(F.max("is_bad").alias("is_bad"))
    texts = keyed(pages, page_text, host_and_path(F.col("url"))[0].alias("host")).groupBy("host", "text_key").agg(F.count(F.lit(1)).alias("n"))
    found = join_spread(texts, known, ["text_key"], ["host"], "inner")
    return found.groupBy("host").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("is_bad"), F.col("n")).otherwise(0)).alias("bad"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), max_bad_rate: float = MAX_BAD_RATE,
               url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits and a ``verdict``, 'allow' or 'block'.

    A rule's verdict goes before that of the host's reputation, which blocks only hosts that are bad
    beyond doubt. Hosts without a labelled page, null URLs and URLs without '://' are allowed
    unless a rule says otherwise. Columns of ``pages`` that bear a new column's name are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    blocked = host_reputations(outcomes).where(F.col("bound") > max_bad_rate).select("host", F.lit("block").alias("_reputation"))
    judged = join_spread(pages.select(*kept, host.alias("host"), path.alias("path")), blocked, ["host"], [url_col, "path"])
    return judged.select(*kept, "host", "path", rule.alias("rule"), F.coalesce(verdict, "_reputation", F.lit("allow")).alias("verdict"))
