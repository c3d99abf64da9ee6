"""Allowing and blocking web addresses by pattern rules.

A rule is a regular expression over host and path. Each rule is indexed by the
rarest of the whole tokens that every address it fits must contain, so an
address only runs the expressions of the rules its own tokens fetch.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm import storage
from logtally.llm.words import BETWEEN_PLAIN, ascii_lower, plain_words

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """A pattern with its verdict.

    ``name`` is shown in results. ``tokens`` are lower-case words that stand
    whole in every address the pattern fits; a rule without any is tried on
    all addresses. Of the rules that fit, the highest ``rank`` wins.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with all its subdomains, below a path, like ``example.com/en/``.

    The longest site rule that fits wins, over any pattern rule too.
    """
    whole = [w for w in re.split(BETWEEN_PLAIN, site.lower()) if w]
    if whole and re.search(r"[0-9A-Za-z\x80-\U0010ffff]$", site):
        whole.pop()  # the path may go on in the middle of a word
    return UrlRule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(site)}", tuple(whole), 1000 + len(site))


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for addresses that have ``word`` between separators anywhere."""
    return UrlRule(word, verdict, rf"(?i)(?:^|[./_-]){re.escape(word)}(?:[./_-]|$)", (word,), len(word))


SITE_RULES = (
    site_rule(ALLOW, "com/"),
    site_rule(BLOCK, "example.com/en/"),
    site_rule(ALLOW, "www.example.com/en/"),
    site_rule(BLOCK, "net/es/"),
    site_rule(BLOCK, "net/fr/"),
)
# Addresses of advertising, adult, gambling and account pages.
WORD_RULES = tuple(
    word_rule(BLOCK, word)
    for word in ("ads", "adserver", "doubleclick", "porn", "xxx", "casino", "poker", "login", "signin", "checkout")
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return ascii_lower(host), path


def rule_index(addresses: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """The rules, each under the rarest of its tokens among the tokens of ``addresses``."""
    table = storage.literal_rows(
        addresses.sparkSession,
        [
            F.struct(
                F.lit(r.name).alias("name"),
                F.lit(r.verdict).alias("verdict"),
                F.lit(r.pattern).alias("pattern"),
                F.lit(r.rank).alias("rank"),
                F.array(*[F.lit(t) for t in r.tokens or ("",)]).alias("tokens"),
            )
            for r in rules
        ],
    ).withColumn("token", F.explode("tokens"))
    used = addresses.select(F.explode("tokens").alias("token"))
    counts = used.join(F.broadcast(table.select("token").distinct()), "token").groupBy("token").count()
    return (
        table.join(counts, "token", "left")
        .groupBy("name", "verdict", "pattern", "rank")
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    )


def judged(
    pages: DataFrame,
    site_rules: Sequence[UrlRule] = SITE_RULES,
    word_rules: Sequence[UrlRule] = WORD_RULES,
    default: str = ALLOW,
) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict, word_rule.

    ``rule`` is the longest site rule that fits. Where none does, it is null
    and the verdict is that of ``word_rule``, if one fits, else ``default``.
    An address that is null or has no ``://`` has empty host and path and gets
    ``default``. Each distinct address is judged once, so repeated pages cost
    little and get equal verdicts.
    """
    host, path = host_and_path(F.col("url"))
    parts = storage.saved(pages.select("page_id", host.alias("host"), path.alias("path")), "url_parts")
    address = F.concat("host", "path")
    addresses = storage.saved(
        parts.groupBy("host", "path")
        .agg(F.first(address).alias("address"))
        .withColumn("tokens", F.array_distinct(F.concat(plain_words(F.col("address")), F.array(F.lit(""))))),
        "url_addresses",
    )
    names = {True: [r.name for r in site_rules], False: [r.name for r in word_rules]}
    index = rule_index(addresses, [*site_rules, *word_rules])
    fetched = addresses.select("host", "path", "address", F.explode("tokens").alias("token")).join(
        F.broadcast(index), "token"
    )
    best = (
        fetched.where(F.rlike("address", F.col("pattern")))
        .groupBy("host", "path")
        .agg(F.max(F.struct("rank", "name", "verdict")).alias("best"))
    )
    name = F.col("best.name")
    return parts.join(best, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.when(name.isin(names[True]), name).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.when(name.isin(names[False]), name).alias("word_rule"),
    )
