"""Allow and block rules for urls, matched in a trie.

A rule is ``host/path``. It fits its host and all subdomains, if the url's
path starts with the rule's. The trie holds host labels from the last to the
first and then path segments, so one walk finds every rule that fits a url.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook.plans.tables import table_path

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
DEFAULT = "allow"
MOST_RULES = 1_000_000  # the trie goes to every executor, so its size is held to this


class Node:
    """A place in the trie. ``ends`` has the rules that end inside the next path segment, after ``longest`` characters at most."""

    __slots__ = ("labels", "segments", "ends", "longest")

    def __init__(self) -> None:
        self.labels: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        self.ends: dict[str, tuple[str, str]] = {}
        self.longest = -1


def build_trie(rules: Sequence[tuple[str, str]]) -> Node:
    """The trie of ``(rule, verdict)``. Of equal rules with both verdicts, block holds."""
    if len(rules) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules")
    root = Node()
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, last = (slash + path).split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        if node.ends.get(last, ("", ""))[1] != "block":
            node.ends[last] = (rule, verdict)
            node.longest = max(node.longest, len(last))
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path. Both are empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def fitting(root: Node, host: str, path: str) -> Iterator[tuple[str, str]]:
    """Every ``(rule, verdict)`` that fits."""
    segments = path.split("/")
    node = root
    for label in reversed(host.split(".")):
        if (node := node.labels.get(label)) is None:
            return
        inner = node
        for segment in segments:
            for size in range(min(len(segment), inner.longest) + 1):
                if segment[:size] in inner.ends:
                    yield inner.ends[segment[:size]]
            if (inner := inner.segments.get(segment)) is None:
                break


def longest(found: tuple[str, str]) -> tuple[int, bool]:
    """What ranks rules that fit: length, then block before allow."""
    return len(found[0]), found[1] == "block"


def judge_urls(df: DataFrame, rules: Sequence[tuple[str, str]] = RULES, default: str = DEFAULT,
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the longest ``rule`` that fits and its ``verdict``.

    Columns of these names are replaced. A url that no rule fits, and a null
    or broken one, gets a null rule and the default verdict.
    """
    shared = df.sparkSession.sparkContext.broadcast(list(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = build_trie(shared.value)
        for urls in batches:
            rows = []
            for host, path in map(split_url, urls):
                rule, verdict = max(fitting(trie, host, path), key=longest, default=(None, default))
                rows.append((host, path, rule, verdict))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    others = [c for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    return df.select(F.struct(*others).alias("row"), judge(F.col(url)).alias("judged")).select("row.*", "judged.*")


def judge_pages_at(spark: SparkSession, folder: str) -> DataFrame:
    pages = spark.read.parquet(table_path(folder, "pages"))
    return judge_urls(pages.select("page_id", "url")).drop("url")
