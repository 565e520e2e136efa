"""URL allow and block rules, matched in a trie of reversed host labels and path segments.

``example.org/es/`` covers ``example.org`` and every subdomain of it, for
paths starting with ``/es/``. The trie first walks the host from its last
label (``org``, ``example``, ...), then the path segment by segment. The
deepest host wins, and on it the longest path; a shallower host counts only
when no path of the deeper ones fits. One URL costs as many steps as it has
labels and segments, whatever the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str
    path: str  # a prefix of the URL's path, starting with "/"


class _Paths:
    """Path rules of one host: children by whole segment, and rules that end inside the next segment."""

    __slots__ = ("children", "endings")

    def __init__(self):
        self.children: dict[str, _Paths] = {}
        self.endings: list[tuple[str, str, str]] = []  # (text the next segment starts with, rule, verdict)


class RuleTrie:
    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        # Of two rules for the same place, block comes first and is found first.
        for verdict, host, path in sorted(set(rules), key=lambda r: r[0] != "block"):
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            paths = node.setdefault(None, _Paths())
            *whole, rest = path.split("/")
            for segment in whole:
                paths = paths.children.setdefault(segment, _Paths())
            paths.endings.append((rest, f"{host}{path}", verdict))
            paths.endings.sort(key=lambda e: -len(e[0]))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the most specific rule that covers the URL, or None."""
        found, node = [], self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if None in node:
                found.append(node[None])
        segments = path.split("/")
        for paths in reversed(found):
            best = None
            for segment in segments:
                best = next((e for e in paths.endings if segment.startswith(e[0])), best)
                paths = paths.children.get(segment)
                if paths is None:
                    break
            if best:
                return best[1], best[2]
        return None


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path of a URL; both empty for null or a text without ``://``."""
    parts = _PARTS.search(url or "")
    return (parts[1].translate(_UPPER), parts[2]) if parts else ("", "")


def judge_urls(pages: DataFrame, rules: Iterable[Rule], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per input row: id, host, path, the rule that decided and the verdict.

    URLs that no rule covers, null and malformed ones among them, get a null
    rule and ``default``. Repeated rows give repeated results. The trie is
    broadcast; its size is that of the rule list given by the caller, not of
    the data. Map-only: no shuffle, and only the id and URL columns are read.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            rows = []
            for url in urls:
                host, path = split_url(url)
                rows.append((host, path, *(trie.value.match(host, path) or (None, default))))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    judged = F.pandas_udf(judge, "host string, path string, rule string, verdict string")
    return pages.select(F.col(id_col), judged(F.col(url_col).cast("string")).alias("_judged")) \
        .select(id_col, "_judged.*")
