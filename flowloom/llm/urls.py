"""URL allowlists and blocklists, applied with a sort-merge range join.

Reversing a host's labels gives a key that is a prefix of all its subdomains' keys, so each rule covers
one interval of the sorted keys, and the intervals nest like the domains. URLs and rules are
range-partitioned and sorted together. Each partition is then scanned once with a stack of active rules.

Only the partition boundaries are broadcast, so the rule list can be as large as the crawl. URL keys
have a salt suffix so that a skewed host can be split across partitions. A task holds only the rules
for its current URL's host and parent domains.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    right,
    sequence,
    split,
    translate,
    when,
    xxhash64,
)

from flowloom.functions.arrays import bisect_right

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"
SAMPLED_KEYS_PER_RANGE = 50
BOUNDARY_CHARS = 300

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?(:[0-9]*)?\z"


def _lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_key(host: Column | str) -> Column:
    """Convert ``blog.example.net`` to ``net/example/blog/``. Hosts have no slashes, so prefixes match whole labels."""
    return concat(array_join(reverse(split(host, r"\.")), "/"), lit("/"))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bare_hosts: bool = True,
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for each input row, reading only the ID and URL columns.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. With
    ``bare_hosts``, user info, port and trailing dot are stripped from the host to prevent rule bypasses.

    ``rules`` must follow :data:`RULE_SCHEMA`. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path; a null path is treated as empty. The longest rule takes
    precedence, with ties going to the longer host and then to a block. Any action other than ``allow``
    blocks, and rules without a host are ignored. Unmatched URLs get a null ``rule`` and the ``default``
    verdict. URLs are never truncated, duplicate rows and null IDs are preserved, and empty input
    returns no rows.
    """
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(
        col(page_id).alias("page_id"),
        _lower(
            regexp_replace(host, _HOST_STRIP_PATTERN, "") if bare_hosts else host
        ).alias("host"),
        path.alias("path"),
        F.hex(xxhash64(page_id, url)).alias("salt"),
    )
    keyed_urls = parsed.withColumn(
        "key", concat(host_key("host"), lit("#"), right("salt", lit(6)))
    ).drop("salt")
    keyed_rules = rules.filter(col("host") != "").select(
        _lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        host_key(_lower("host")).alias("key"),
        when(col("action") == ALLOW, ALLOW).otherwise(BLOCK).alias("action"),
    )

    boundaries = _compute_range_boundaries(
        keyed_urls.select("key").union(keyed_rules.select("key"))
    )
    range_starts = lit(boundaries).cast("array<string>")
    first_range = bisect_right(range_starts, col("key"), len(boundaries))
    # "0" sorts immediately after "/", so this is the exclusive upper bound of the keys with the rule's prefix.
    last_range = bisect_right(
        range_starts, regexp_replace("key", r"/\z", "0"), len(boundaries)
    )
    combined = keyed_urls.withColumn("range_no", first_range).unionByName(
        keyed_rules.withColumn("range_no", explode(sequence(first_range, last_range))),
        allowMissingColumns=True,
    )
    ordered = (
        combined.repartitionById(len(boundaries) + 1, "range_no")
        .drop("range_no")
        .sortWithinPartitions("key")
    )
    schema = keyed_urls.selectExpr(
        "page_id", "host", "path", "string(NULL) AS rule", "string(NULL) AS verdict"
    ).schema
    return ordered.mapInArrow(_match_sorted_rules, schema).withColumn(
        "verdict", coalesce("verdict", lit(default))
    )


def _compute_range_boundaries(keys: DataFrame) -> list[str]:
    """Sample boundary keys that give one balanced range per shuffle partition. They do not affect the results."""
    num_ranges = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, num_ranges * SAMPLED_KEYS_PER_RANGE / max(keys.count(), 1))
    sample = sorted(
        key
        for (key,) in keys.sample(fraction, seed=0)
        .select(left("key", lit(BOUNDARY_CHARS)))
        .collect()
    )
    return (
        sorted({sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)})
        if sample
        else []
    )


class _ActiveHostRules:
    """Rules for a host whose key interval contains the current scan position."""

    def __init__(self, key: str, host: str):
        self.key, self.host = key, host
        self.actions: dict[str, str] = {}
        self.path_lengths: set[int] = set()

    def add(self, path: str, action: str) -> None:
        self.path_lengths.add(len(path))
        if self.actions.get(path) != BLOCK:
            self.actions[path] = action

    def fitting(self, path: str) -> list[tuple[str, str]]:
        """Return (rule, action) pairs for the rules whose path is a prefix of ``path``."""
        prefixes = (path[:length] for length in self.path_lengths)
        return [
            (self.host + prefix, self.actions[prefix])
            for prefix in prefixes
            if prefix in self.actions
        ]


def _match_sorted_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        for key, host, path, action in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "action"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if action:
                if not stack or stack[-1].key != key:
                    stack.append(_ActiveHostRules(key, host))
                stack[-1].add(path, action)
            else:
                most_specific_first = (
                    match
                    for host_rules in reversed(stack)
                    for match in host_rules.fitting(path)
                )
                rule, verdict = max(
                    most_specific_first,
                    key=lambda match: len(match[0]),
                    default=(None, None),
                )
                rules.append(rule)
                verdicts.append(verdict)
        urls = batch.filter(batch["action"].is_null()).select(
            ["page_id", "host", "path"]
        )
        urls_with_rule = urls.append_column("rule", pa.array(rules, pa.string()))
        yield urls_with_rule.append_column("verdict", pa.array(verdicts, pa.string()))
