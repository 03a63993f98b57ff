"""Allow and block verdicts for URLs from a list of host and path rules.

A rule fits its host and all subdomains if the URL's path starts with the
rule's path.  Each URL is expanded into every host suffix with every leading
run of path folders, each rule into its host with the folders of its path, and
both are joined on a short prefix of their SHA-256 digests.  The full digest
and the exact path then confirm a match, and the longest rule wins.  Of rules
that are equally long, the one with the longer host wins, then ``block``.

The host runs from after the first ``://`` to ``/``, ``?``, ``#`` or the end,
with A-Z in lower case; the path from there to ``?``, ``#`` or the end.  A
null URL, or one without ``://``, has an empty host and path and no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest rule list, in rows, that is sent to every task.
BROADCAST_RULES = 100_000
PREFIX_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> list[Column]:
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER)
    return [host.alias("host"), F.regexp_extract(url, pattern, 2).alias("path")]


def _folders(path: Column) -> Column:
    """How many folders ``path`` names: its slashes."""
    return F.size(F.split(path, "/")) - 1


def _leading(path: Column, folders: Column) -> Column:
    return F.when(folders == 0, "").otherwise(
        F.concat(F.array_join(F.slice(F.split(path, "/"), 1, folders), "/"), F.lit("/"))
    )


def _expressions(host: Column, path: Column, max_labels: int, max_folders: int) -> Column:
    """Every host suffix with every run of leading folders, as far as rules go."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels))),
        lambda k: F.array_join(F.slice(labels, F.size(labels) - k + 1, k), "."),
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(_folders(path), F.lit(max_folders))),
        lambda k: _leading(path, k),
    )
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` (or null) and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; nulls in it fit no URL.
    """
    listed = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.sha2(F.concat("host", _leading(F.col("path"), _folders(F.col("path")))), 256).alias(
            "rule_digest"
        ),
        F.col("path").alias("rule_path"),
        F.struct(
            (F.length("host") + F.length("path")).alias("size"),
            F.length("host").alias("host_size"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("found"),
    )
    reach = rules.agg(
        F.count("*"), F.max(F.size(F.split("host", r"\."))), F.max(_folders(F.col("path")))
    ).first()
    taken = {"host", "path", "rule", "verdict"}
    own = [f"`{c}`" for c in pages.columns if c.lower() not in taken]
    # In one struct, so that no name of a page's column can clash with those used here.
    split = pages.select(F.struct(*own).alias("page"), *host_and_path(F.col("url")))
    urls = split.select("host", "path").distinct()
    expanded = urls.select(
        "host",
        "path",
        F.explode(_expressions(F.col("host"), F.col("path"), reach[1] or 1, reach[2] or 0)).alias("e"),
    ).select("host", "path", F.sha2("e", 256).alias("digest"))
    short = F.substring("digest", 1, PREFIX_DIGITS) == F.substring("rule_digest", 1, PREFIX_DIGITS)
    matched = expanded.join(F.broadcast(listed) if reach[0] <= BROADCAST_RULES else listed, short)
    best = (
        matched.where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(F.max("found").alias("found"))
    )
    return split.join(best, ["host", "path"], "left").select(
        "page.*",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
