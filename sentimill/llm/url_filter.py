"""URL filter: explicit rules first, then the reputation of the host.

A host's reputation comes from labelled outcomes of its pages.  Few hosts have
enough pages to be judged by these alone, so its share of good pages is shrunk
towards that of its registered domain, the domain's towards its suffix's, and
the suffix's towards the average of all pages.  How strongly each level holds on to its
parent is estimated from the data: the more alike the children of a level are,
the stronger (empirical Bayes with beta-binomial priors).  A host is allowed if
its share is good enough even at the lower bound of the posterior.

A suffix is the last label of a host, or its last two if ``SECOND_LEVELS`` lists
them (``co.uk``); the registered domain has one label more.  Longer public
suffixes and those of private registries (``github.io``) aren't listed.

All steps are DataFrame operations; only one row of totals for each level reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.tables import join_groups, written
from sentimill.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)"
UNWANTED_HOST = r"(^|[.-])(ads?|adult|bets?|betting|casino|porn|spam|xxx)([.-]|$)"
LEVELS = ("suffix", "domain", "host")
# Labels under which a country's registry registers domains, for countries where that is common.
SECOND_LEVELS = {
    "ar": "com edu gob gov int mil net org tur",
    "au": "asn com edu gov id net org",
    "bd": "ac com edu gov net org",
    "br": "adv art blog com eco edu emp eng gov ind inf jus leg med mil net org tv",
    "cn": "ac com edu gov mil net org",
    "co": "com edu gov mil net nom org",
    "cy": "ac com gov net org",
    "eg": "com edu gov net org sci",
    "gr": "com edu gov net org",
    "hk": "com edu gov idv net org",
    "id": "ac biz co desa go mil my net or sch web",
    "il": "ac co gov idf k12 muni net org",
    "in": "ac co edu firm gen gov ind mil net nic org res",
    "ir": "ac co gov id net org sch",
    "jp": "ac ad co ed go gr lg ne or",
    "ke": "ac co go info me mobi ne or sc",
    "kr": "ac co es go hs kg mil ms ne or pe re sc",
    "lk": "ac com edu gov net org sch",
    "mx": "com edu gob net org",
    "my": "com edu gov mil name net org",
    "ng": "com edu gov mil mobi name net org sch",
    "np": "com edu gov mil net org",
    "nz": "ac co cri geek gen govt health iwi kiwi maori mil net org school",
    "pe": "com edu gob mil net nom org",
    "ph": "com edu gov mil net ngo org",
    "pk": "com edu gov net org",
    "pl": "com edu gov info mil net org waw",
    "pt": "com edu gov org",
    "ro": "com info org",
    "ru": "com msk net org pp spb",
    "sa": "com edu gov med net org sch",
    "sg": "com edu gov net org per",
    "th": "ac co go in mi net or",
    "tr": "av bel biz com dr edu gen gov info k12 mil name net org pol tel web",
    "tw": "club com ebiz edu game gov idv mil net org",
    "ua": "com edu gov in kiev kyiv lviv net org",
    "uk": "ac co gov ltd me net nhs org plc police sch",
    "uy": "com edu gub mil net org",
    "ve": "co com edu gob info net org web",
    "vn": "ac biz com edu gov health info name net org pro",
    "za": "ac co edu gov law mil net nom org school web",
}
TWO_LABEL_SUFFIXES = tuple(f"{label}.{country}" for country, labels in SECOND_LEVELS.items() for label in labels.split())


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """The public suffix and the registered domain of a host, without user, port or final dot.

    An IP address has no parts that several sites share, so it is both.
    """
    name = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    last = F.substring_index(name, ".", -2)
    address, two = name.rlike(r"^(\[.*|\d+(\.\d+){3})$"), last.isin(*TWO_LABEL_SUFFIXES)
    suffix = F.when(address, name).when(two, last).otherwise(F.substring_index(name, ".", -1))
    return suffix, F.when(address, name).when(two, F.substring_index(name, ".", -3)).otherwise(last)


def path_of(url: Column) -> Column:
    """The path with its first slash; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``name, verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def page_outcome(host: Column, html: Column) -> Column:
    """Label of a page: 1 good, 0 bad, null without html.

    A good page's visible text reads like prose: at least nine tenths letters,
    spaces aside, in at least ten words.  A page of a host named for
    advertising, betting, adult content or spam is bad.
    """
    visible = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&[a-z]+;", " ")
    letters = F.length(F.regexp_replace(visible, r"[^\p{L}]+", ""))
    solid = F.length(F.regexp_replace(visible, r"\s+", ""))
    words = F.size(F.split(F.trim(visible), r"\s+"))
    return ((letters >= 0.9 * solid) & (words >= 10) & ~host.rlike(UNWANTED_HOST)).cast("int")


def _strength(level: DataFrame) -> float:
    """How many pages' worth of evidence the parent's share counts for, by the method of moments.

    Children that differ no more than chance makes them give the upper limit.
    One page says nothing about how much children differ, so it doesn't count.
    """
    share, mean = F.col("good") / F.col("labelled"), F.col("parent_share")
    seen = level.where(F.col("labelled") > 1)
    row = seen.agg(
        F.sum(F.col("labelled") * (share - mean) ** 2).alias("spread"),
        F.sum(mean * (1 - mean)).alias("chance"),
        F.sum((F.col("labelled") - 1) * mean * (1 - mean)).alias("most"),
    ).first()
    between = (row["spread"] or 0.0) - (row["chance"] or 0.0)
    return min(1000.0, max(1.0, (row["most"] or 0.0) / between - 1)) if between > 0 else 1000.0


def host_reputation(outcomes: DataFrame, spread: float = 1.645) -> DataFrame:
    """``host, labelled, share, bound`` from ``host, outcome`` rows (1 good, 0 bad, null unlabelled).

    ``share`` is the posterior mean of a host's share of good pages and
    ``bound`` lies ``spread`` standard deviations below it.  A host without labelled
    pages has its domain's share and a wide posterior.  Without any labelled page the average is one half.
    """
    hosts = written(outcomes.groupBy("host").agg(F.count("outcome").alias("labelled"), F.coalesce(F.sum("outcome"), F.lit(0)).alias("good")), "hosts")
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = hosts.withColumns({"suffix": suffix, "domain": domain})
    total = hosts.agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled")).first()
    parents = None
    for level in LEVELS:
        above = LEVELS[max(0, LEVELS.index(level) - 1)]
        table = hosts.groupBy(*dict.fromkeys((above, level))).agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
        if parents is None:
            table = table.withColumn("parent_share", F.lit(((total["good"] or 0) + 1) / ((total["labelled"] or 0) + 2)))
        else:
            table = join_groups(table, parents, above, level)
        strength = _strength(table)
        count = F.col("labelled") + strength
        table = table.withColumn("share", (F.col("good") + F.col("parent_share") * strength) / count)
        table = table.withColumn("bound", F.col("share") - spread * F.sqrt(F.col("share") * (1 - F.col("share")) / (count + 1)))
        parents = table.select(level, F.col("share").alias("parent_share"))
    return table.select("host", "labelled", "share", "bound")


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    key: str = "page_id",
    url: str = "url",
    least: float = 0.5,
) -> DataFrame:
    """``key, host, path, rule, verdict, reputation`` for every url.

    ``verdict`` is that of the longest fitting rule, else ``allow`` if the
    host's posterior bound is at least ``least`` and ``block`` if not.

    A null url and one without ``://`` have an empty host and path; they are judged like
    pages of one host with an empty name, and like hosts without ``outcomes``,
    which are blocked.  Every input row gives one output row, repeated rows and
    rows with a null key included.  Other columns of ``pages`` are left out.
    """
    rows = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    # Every host of the pages gets a reputation, so the join loses none.
    known = outcomes.select("host", "outcome").union(rows.select("host", F.lit(None).cast("int")).distinct())
    judged = join_groups(rows, host_reputation(known), "host", "path")
    verdict = F.coalesce("found.verdict", F.when(F.col("bound") >= least, "allow").otherwise("block"))
    return judged.select(
        F.col("key").alias(key), "host", "path", F.col("found.name").alias("rule"), verdict.alias("verdict"), F.col("bound").alias("reputation")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url; reputations come from the text of all pages."""
    pages = read_table(spark, tables_dir, "pages")
    host = host_of(F.col("url"))
    return judge_urls(pages, pages.select(host.alias("host"), page_outcome(host, F.col("html")).alias("outcome")))
