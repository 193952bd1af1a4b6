"""Allow or block web pages by their address.

Explicit host-and-path rules decide first, the longest fitting rule winning.  Addresses
without a rule are judged by a weighted vocabulary: an Aho-Corasick automaton finds every
term in host and path, hits inside longer words are ignored, and a page is blocked when the
weights of its distinct terms reach one.  A strict term weighs one, a soft term one half.

A null address, or one without ``://``, has an empty host and path, fits no rule and is
allowed.  Repeated rows are judged alike; all other columns are kept.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import ship_to_workers

#: Action and rule; a rule is a host (with its subdomains) and the start of a path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: One of these blocks an address.
STRICT_TERMS = (
    "camgirls", "casino", "escorts", "hentai", "hardcore", "malware", "phishing", "porn",
    "porno", "pornography", "sexcam", "spam", "viagra", "warez", "xxx",
)

#: Two different ones of these block an address.
SOFT_TERMS = (
    "ads", "adult", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "dating",
    "drugs", "free", "gambling", "jackpot", "keygen", "loan", "nude", "payday", "pharmacy",
    "pills", "poker", "replica", "sex", "slots", "torrent", "track", "tracker", "win", "x",
)

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    return F.coalesce(ascii_lower(F.regexp_extract(url, ADDRESS, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of action and rule; null without one."""
    fits = []
    for action, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(on_host & path.startswith(slash + rest),
                           F.struct(F.lit(action).alias("action"), F.lit(rule).alias("rule"))))
    if not fits:
        return F.lit(None).cast("struct<action:string,rule:string>")
    return F.coalesce(*fits)


def vocabulary_weight(strict: Sequence[str], soft: Sequence[str]):
    """A column function: the summed weight of the distinct terms standing alone in a text."""
    weights = {term: 0.5 for term in soft} | {term: 1.0 for term in strict}

    @F.pandas_udf("double")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ahocorasick.Automaton()
        for term in weights:
            finder.add_word(term, term)
        finder.make_automaton()

        def weight(text: str) -> float:
            found = set()
            for last, term in finder.iter(text):
                before = text[last - len(term):last - len(term) + 1] if last >= len(term) else ""
                if not before.isalnum() and not text[last + 1:last + 2].isalnum():
                    found.add(term)
            return sum(weights[term] for term in found)

        for series in texts:
            yield series.map(weight).astype("float64") if weights else series.map(lambda _: 0.0).astype("float64")

    return weigh


def filter_urls(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = RULES,
                strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``term_weight`` and ``verdict`` (allow or block);
    columns of these names are replaced."""
    address = F.col(f"`{url}`")
    judged = pages.withColumns({"host": host_of(address), "path": path_of(address)})
    weigh = vocabulary_weight(strict, soft)
    judged = judged.withColumns({
        "rule": fitting_rule(F.col("host"), F.col("path"), rules),
        "term_weight": weigh(ascii_lower(F.concat("host", "path"))),
    })
    by_terms = F.when(F.col("term_weight") >= 1, "block").otherwise("allow")
    return (judged.withColumn("verdict", F.coalesce(F.col("rule.action"), by_terms))
            .withColumn("rule", F.col("rule.rule")))


ship_to_workers(sys.modules[__name__])
