"""Allow and block rules for URLs, looked up by their rarest word.

A rule is written like the start of an address without its scheme.  `*` stands
for anything.  Rules that begin with a host hold for it and its subdomains.
Each rule is filed under the one of its words that the fewest addresses hold.
An address fetches the rules filed under its own words, and only those run
their regular expressions, so a long list of rules costs little.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules for hosts and the paths below them: verdict and address.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Patterns of addresses that are not worth reading, for those no site rule fits.
PATTERN_RULES = (
    ("block", "*.casino-*"), ("block", "*/casino/*"), ("block", "*-casino.*"), ("block", "*.poker-*"), ("block", "*/poker/*"),
    ("block", "*.betting-*"), ("block", "*.viagra-*"), ("block", "*.porn-*"), ("block", "*/porn/*"), ("block", "*.xxx/*"),
    ("block", "*/login/*"), ("block", "*/cart/*"), ("block", "*/wp-admin/*"), ("block", "*.ads-*"), ("block", "*.ads.*"), ("block", "*.doubleclick.*"),
)
_SIGNS = "[^a-z0-9]+"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host with A-Z lower-cased and the path; both empty without `://`."""
    found = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 0)
    part = lambda k: F.regexp_extract(found, r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _expression(rule: str) -> str:
    body = ".*".join(re.escape(x) for x in rule.split("*"))
    return f"(?s)^{body}" if rule.startswith("*") else rf"(?s)^(?:[^/]*\.)?{body}"


def _words(rule: str) -> list[str]:
    """The words that every address that the rule fits holds whole."""
    text = rule.lower() if rule.startswith("*") else f".{rule.lower()}"
    return [""] + re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", text)


def url_verdicts(pages: DataFrame, sites: Sequence[tuple[str, str]] = SITE_RULES, patterns: Sequence[tuple[str, str]] = PATTERN_RULES,
                 otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of pages (page_id, url).

    The longest site rule that fits decides and is named in `rule`.  Where none
    fits, `rule` is null and the longest fitting pattern decides, or else
    `otherwise`.  Of equal length, the rule that sorts last wins.  A null url,
    or one without `://`, has an empty host and path.  Repeated rows and null
    ids stay; other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = host_and_path()
    each = pages.select("page_id", host.alias("host"), path.alias("path"))
    addresses = each.select("host", "path").distinct()
    words = addresses.select("host", "path", F.explode(F.array_distinct(F.concat(
        F.split(F.concat(F.lit("."), "host", F.lower("path"), F.lit("/")), _SIGNS), F.array(F.lit(""))))).alias("word"))

    listed = [(rule, verdict, _expression(rule), site, len(rule), word)
              for site, rules in ((True, sites), (False, patterns)) for verdict, rule in rules for word in _words(rule)]
    rules = spark.createDataFrame(listed, "rule string, verdict string, expression string, site boolean, size int, word string")
    # The rules are given by the caller, so their words are few.
    common = words.join(F.broadcast(rules.select("word").distinct()), "word").groupBy("word").count()
    filed = (rules.join(common, "word", "left").groupBy("rule", "verdict", "expression", "site", "size")
             .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")))

    fitting = words.join(F.broadcast(filed), "word").where(F.expr("concat(host, if(site, path, lower(path))) rlike expression"))
    decided = fitting.groupBy("host", "path").agg(F.max(F.struct("site", "size", "rule", "verdict")).alias("best"))
    return each.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.when(F.col("best.site"), F.col("best.rule")).alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
