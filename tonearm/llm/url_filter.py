"""URL filtering with longest-match allow and block rules."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.batches import broadcast
from tonearm.session import ship_with_tasks

ship_with_tasks(__name__)

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def precedence(self) -> tuple:
        """Return a sort key that prefers the longest rule, then the longest host, then block over allow."""
        return len(self.host) + len(self.path), len(self.host), self.verdict == BLOCK


class RuleTrie:
    """A trie of URL rules, keyed by host labels in reverse order and then by complete path segments.

    Each node is a dict. Edge keys have the form `label.` or `segment/`, so the two kinds cannot collide. The None
    key holds the rules that terminate at the node, keyed by the path suffix after the last slash.
    """

    def __init__(self, rules: Iterable[UrlRule]):
        self._root: dict = {}
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK) or not host:
                raise ValueError(
                    f"A rule needs a host and the verdict allow or block, unlike {verdict} {host}."
                )
            rule = UrlRule(verdict, host.translate(_LOWER_ASCII), path or "")
            *segments, suffix = rule.path.split("/")
            node = self._root
            for edge in [
                *(f"{label}." for label in reversed(rule.host.split("."))),
                *(f"{s}/" for s in segments),
            ]:
                node = node.setdefault(edge, {})
            rules_by_suffix = node.setdefault(None, {})
            rules_by_suffix[suffix] = max(
                rule, rules_by_suffix.get(suffix, rule), key=UrlRule.precedence
            )

    def best(self, host: str, path: str) -> UrlRule | None:
        """Return the highest-precedence matching rule, or None if no rule matches."""
        return max(
            self._fitting(host, path.split("/")), key=UrlRule.precedence, default=None
        )

    def _fitting(self, host: str, segments: list[str]) -> Iterator[UrlRule]:
        host_node = self._root
        for label in reversed(host.split(".")):
            node = host_node = host_node.get(f"{label}.")
            if node is None:
                return
            for segment in segments:
                yield from (
                    rule
                    for suffix, rule in node.get(None, {}).items()
                    if segment.startswith(suffix)
                )
                if (node := node.get(f"{segment}/")) is None:
                    break


def judge_urls(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matched `rule` (its host and path) and `verdict` for each page.

    The host runs from the first `://` in `url` to the next `/`, `?` or `#`, with A-Z lowercased; it includes any
    port and credentials. The path runs from there to `?` or `#`. The trie is broadcast after a size check, so no
    shuffle is required.

    If no rule matches, `rule` is null and the verdict is `default`. This includes URLs that are null, empty or
    missing `://`, which have an empty host and path. Null IDs, duplicate rows and long URLs are evaluated normally,
    and extra columns are ignored. Empty input returns no rows. Multiple matches are resolved by `UrlRule.precedence`.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError("default must be allow or block.")
    trie = broadcast(pages.sparkSession, RuleTrie(rules))

    @F.arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(map(trie.value.best, hosts.to_pylist(), paths.to_pylist()))
        rule_names = pa.array(
            [rule and rule.host + rule.path for rule in matches], pa.string()
        )
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in matches], pa.string()
        )
        return pa.StructArray.from_arrays([rule_names, verdicts], ["rule", "verdict"])

    url = F.coalesce(F.make_valid_utf8("url"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    return parsed.withColumn("decision", match_rules("host", "path")).select(
        *parsed.columns, "decision.*"
    )
