"""URL filter rules, indexed by their rarest literal token.

A rule reads ``host/path``: it fits the host and its subdomains where the path
starts with the rule's path; ``*`` in the path stands for any characters. Every
rule becomes a regular expression, but few of them ever run: each rule is filed
under the one of its literal tokens that is rarest in the URLs, and a URL's own
tokens fetch the rules to try. Rules without a whole literal token are tried on
every URL.

Everything happens within the row, so no URL is moved and a host that owns a
third of all pages costs no more than others.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.lookup import HashTable, constant
from martforge.llm.text import free_names, lower_ascii

TOKEN_BREAK = "[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    text: str
    verdict: str

    @property
    def regex(self) -> str:
        host, _, path = self.text.partition("/")
        parts = [re.escape(part) for part in f"/{path}".split("*")]
        return rf"^(?:[^/]*\.)?{re.escape(host.lower())}{'.*'.join(parts)}"

    @property
    def tokens(self) -> list[str]:
        """Alphanumeric runs that any fitting URL holds as whole tokens."""
        bounded = re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", self.text.lower())
        return sorted(set(bounded))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    given = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(given, pattern, 1)), F.regexp_extract(given, pattern, 2)


def _token_counts(subject: Column, pages: DataFrame, wanted: list[str]) -> dict[str, int]:
    """How often each of the rules' tokens occurs in all URLs; one row per rule token at most."""
    tokens = pages.select(F.explode(F.split(F.lower(subject), TOKEN_BREAK)).alias("token"))
    counted = tokens.where(F.col("token").isin(wanted)).groupBy("token").count()
    return {row["token"]: row["count"] for row in counted.collect()}


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest fitting rule decides, the alphabetically last of equally long
    ones; without one, ``rule`` is NULL and ``verdict`` the default. Input
    columns with one of these names are replaced. Rows are judged one by one,
    so repeated rows and NULL ids are kept as they are.
    """
    host, path = url_parts(F.col(url))
    subject = F.concat(host, path)
    wanted = sorted({token for rule in rules for token in rule.tokens})
    counts = _token_counts(subject, pages, wanted) if wanted else {}

    index, always = [], []
    for rule in rules:
        entry = {"rule": rule.text, "regex": rule.regex, "verdict": rule.verdict, "length": len(rule.text)}
        if rule.tokens:
            entry["token"] = min(rule.tokens, key=lambda token: (counts.get(token, 0), token))
            index.append(entry)
        else:
            always.append(entry)
    fields = "token:string,rule:string,regex:string,verdict:string,length:int"
    hashes = _token_hashes(pages.sparkSession, [entry["token"] for entry in index])
    table = HashTable([entry | {"h": hashes[entry["token"]]} for entry in index], fields)

    host_name, path_name, fit = free_names(pages, "_host", "_path", "_fit")
    subject = F.concat(host_name, path_name)
    tokens = F.array_distinct(F.split(F.lower(subject), TOKEN_BREAK))
    fetched = F.flatten(F.transform(tokens, lambda token: table.find(F.xxhash64(token))))
    everywhere = constant([entry | {"h": 0} for entry in always], f"array<struct<h:bigint,{fields}>>")
    fitting = F.filter(F.concat(fetched, everywhere), lambda rule: F.rlike(subject, rule["regex"]))
    longest = F.array_max(
        F.transform(fitting, lambda rule: F.struct(rule["length"], rule["rule"], rule["verdict"]))
    )
    judged = pages.withColumns({host_name: host, path_name: path}).withColumn(fit, longest)
    results = {
        "host": F.col(host_name),
        "path": F.col(path_name),
        "rule": F.col(fit)["rule"],
        "verdict": F.coalesce(F.col(fit)["verdict"], F.lit(default)),
    }
    rest = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in results]
    return judged.select(*rest, *[value.alias(name) for name, value in results.items()])


def _token_hashes(spark, tokens: list[str]) -> dict[str, int]:
    """Spark's own hash of each rule token, as the lookup computes it."""
    if not tokens:
        return {}
    frame = spark.createDataFrame([(token,) for token in sorted(set(tokens))], "token string")
    return {row[0]: row[1] for row in frame.select("token", F.xxhash64("token")).collect()}
