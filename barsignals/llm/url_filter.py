"""URL filtering by a trie over reversed host labels and path segments.

A rule names a host and the beginning of a path. It fits its host and every subdomain, for urls whose path begins
with the rule's path. Of the rules that fit, the one with the most host labels wins, then the one with the longest
path; a block and an allow rule for the same host and path are a contradiction and refused.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import table

#: The rule list is broadcast, so its length is checked against this bound.
MAX_RULES = 1_000_000

EXAMPLE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


@dataclass
class _Node:
    """One host label or path segment; `ends` lists rules whose path stops inside the next segment."""

    next: dict[str, _Node] = field(default_factory=dict)
    paths: _Node | None = None
    ends: list[tuple[str, str, str]] = field(default_factory=list)


def build_trie(rules: Sequence[tuple[str, str, str]]) -> _Node:
    """Trie of (verdict, host, path) rules."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be broadcast")
    root, seen = _Node(), {}
    for verdict, host, path in rules:
        if seen.setdefault((host, path), verdict) != verdict:
            raise ValueError(f"rules both allow and block {host}{path}")
        node = root
        for label in reversed(host.split(".")):
            node = node.next.setdefault(label, _Node())
        node.paths = node.paths or _Node()
        node = node.paths
        *whole, rest = path.split("/")
        for segment in whole:
            node = node.next.setdefault(segment, _Node())
        node.ends.append((rest, host + path, verdict))
    return root


def longest_match(trie: _Node, host: str, path: str) -> tuple[str, str] | None:
    """The winning rule and its verdict, or None."""
    found, node = None, trie
    segments = path.split("/")
    for label in reversed(host.split(".")):
        node = node.next.get(label)
        if node is None:
            break
        at, best = node.paths, None
        for segment in segments:
            if at is None:
                break
            fits = [end for end in at.ends if segment.startswith(end[0])]
            best = max(fits, key=lambda end: len(end[0])) if fits else best
            at = at.next.get(segment)
        found = best or found
    return found and (found[1], found[2])


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """Columns page_id, host, path, rule and verdict for every row.

    Rows that no rule fits (also null and malformed urls) get a null rule and the verdict `otherwise`.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def match(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_match(trie.value, h, p) or (None, otherwise) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("match", match("host", "path"))
    return judged.select("page_id", "host", "path", "match.rule", "match.verdict")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by the example rules."""
    return judge_urls(table(spark, folder, "pages"), EXAMPLE_RULES)
