"""Longest-prefix matching of addresses against tables of CIDR networks, as an equi-join."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from flowloom.functions.addresses import (
    fill_host_bits,
    ip_key,
    ip_version,
    ipv4_number,
    parse_ipv4_octets,
    ipv6_key,
    is_private,
)
from flowloom.functions.arrays import bisect_right, find_first
from flowloom.operators.scaling import LookupTable, evaluate_once
from flowloom.sources.storage import Storage, escape_glob

# Session config key for the directory where indexes are cached across jobs.
INDEX_FOLDER_SETTING = "spark.flowloom.prefixIndexDir"
NETWORKS_PER_PAGE = 8
MAX_PAGES = 65_536
IPV4_ADDRESS_COUNT = 2**32
POSITION_BITS = 60


def parse_networks(prefixes: DataFrame) -> DataFrame:
    """Parse the ``network`` column, adding ``ip_version``, ``prefix_len``, ``first_key``, ``last_key`` and ``is_valid``.

    A network is valid if it is in CIDR notation (address/length) and has no host bits set.
    """
    network = col("network")
    parsed = evaluate_once(
        prefixes,
        ip_version=when(network.contains(":"), 6).otherwise(4),
        prefix_len=regexp_extract(network, r"\A[^/]*/([0-9]{1,3})\z", 1).try_cast(
            "int"
        ),
        first_key=ip_key(substring_index(network, "/", 1)),
    )
    first_key = col("first_key")
    prefix_bits = expr("prefix_len + IF(ip_version = 4, 96, 0)")
    is_valid = (prefix_bits <= 128) & (
        fill_host_bits(first_key, prefix_bits, ones=False) == first_key
    )
    return parsed.withColumns(
        {
            "last_key": fill_host_bits(first_key, prefix_bits, ones=True),
            "is_valid": coalesce(is_valid, lit(False)),
        }
    )


def get_prefix_ranges(prefixes: DataFrame) -> DataFrame:
    """Return the valid networks as address ranges; see :func:`parse_networks`."""
    return parse_networks(prefixes).filter("is_valid").drop("is_valid")


def _address_position(version: Column, key: Column) -> Column:
    """Map an address to an order-preserving 64-bit integer, negative for IPv4 so that no IPv6 network covers it.

    For IPv6 it holds the first 60 bits; only longer prefixes need a full key comparison.
    """
    hex_digits = when(version == 4, substring(key, 25, 8)).otherwise(
        substring(key, 1, POSITION_BITS // 4)
    )
    return conv(hex_digits, 16, 10).cast("bigint") - when(
        version == 4, IPV4_ADDRESS_COUNT
    ).otherwise(0)


def with_address_positions(df: DataFrame, addresses: Mapping[str, Column]) -> DataFrame:
    """Parse each named address string into ``<name>_position`` and, for IPv6, ``<name>_key``.

    IPv4-mapped IPv6 is treated as IPv4. Unparsable addresses get a null position and never match.
    """
    parsed, positions = {}, {}
    for name in addresses:
        address, key = col(name), col(f"{name}_key")
        parsed |= {
            f"{name}_octets": parse_ipv4_octets(address),
            f"{name}_key": when(address.contains(":"), ipv6_key(address)),
        }
        ipv4_position = ipv4_number(col(f"{name}_octets")) - IPV4_ADDRESS_COUNT
        positions[f"{name}_position"] = coalesce(
            ipv4_position,
            when(key.isNotNull(), _address_position(ip_version(key), key)),
        )
    with_positions = (
        df.withColumns(dict(addresses)).withColumns(parsed).withColumns(positions)
    )
    return with_positions.drop(*addresses, *[f"{name}_octets" for name in addresses])


class PrefixIndex:
    """Index for longest-prefix matching against several prefix tables with one join.

    A range condition would be planned as a nested loop join. Instead, the address space is range-partitioned
    into pages at the start addresses of sampled networks, and each page becomes one row listing the networks
    that overlap it, longest prefix first. Pages are narrow where networks are dense and wide where they are
    sparse, so every list is short, and even ``::/0`` appears only once per page. A lookup finds the address's
    page by binary search, joins on the page number, and takes the first network containing the address.
    Input rows are neither duplicated nor aggregated, so streaming DataFrames are supported.

    If an index directory is configured for the session, the index is cached there, keyed by a checksum of
    its networks and attributes. Later jobs on the same content load it instead of rebuilding it.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        attributes: Mapping[str, list[Column | str]],
    ):
        """Index the named ``tables``; a match returns that table's ``attributes`` and ``prefix_len``."""
        self.names = list(tables)
        networks = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            [
                table.select("network", struct(*attributes[name]).alias(name))
                for name, table in tables.items()
            ],
        )
        if folder := networks.sparkSession.conf.get(INDEX_FOLDER_SETTING, None):
            self._load_or_build(networks, folder)
        else:
            self._build(networks)

    def _load_or_build(self, networks: DataFrame, folder: str) -> None:
        storage = Storage(networks.sparkSession)
        count, checksum = networks.select(
            F.count("*"), bit_xor(xxhash64(to_json(struct("*"))))
        ).first()
        manifest_path = f"{folder}/{'-'.join(self.names)}_{count}_{checksum}.json"
        if storage.exists(manifest_path):
            self._cuts, pages_path, size_bytes = json.loads(
                storage.read_text(manifest_path)
            )
            self._pages = LookupTable(
                networks.sparkSession.read.parquet(escape_glob(pages_path)), size_bytes
            )
            return
        self._build(networks)
        pages_path = storage.new_folder(folder, "pages")
        self._pages.rows.write.parquet(pages_path)
        # A concurrent job may have already saved the same index.
        with suppress(FileExistsError):
            storage.write_text(
                manifest_path, json.dumps([self._cuts, pages_path, self._pages.size])
            )

    def _build(self, networks: DataFrame) -> None:
        self._cuts = self._choose_cuts(networks)
        version = col("ip_version")
        ranges = get_prefix_ranges(networks.hint("rebalance", "network")).withColumns(
            {
                "low": _address_position(version, col("first_key")),
                "high": _address_position(version, col("last_key")),
                "keys": when(
                    col("prefix_len") > POSITION_BITS, struct("first_key", "last_key")
                ),
            }
        )
        page_numbers = sequence(self._page_of(col("low")), self._page_of(col("high")))

        def collect_longest_first(name: str) -> Column:
            entry = when(
                isnotnull(name),
                struct("prefix_len", "low", "high", "keys", f"{name}.*"),
            )
            return sort_array(collect_list(entry), asc=False).alias(name)

        ranges_by_page = ranges.withColumn("page_no", explode(page_numbers)).groupBy(
            "page_no"
        )
        self._pages = LookupTable.of(
            ranges_by_page.agg(*map(collect_longest_first, self.names))
        )

    @staticmethod
    def _choose_cuts(networks: DataFrame) -> list[int]:
        """Choose page boundaries by sampling. The choice affects only page balance, not correctness."""
        sample = networks.select("network").sample(1 / NETWORKS_PER_PAGE, seed=0)
        capped_sample = sample.orderBy(xxhash64("network")).limit(MAX_PAGES - 1)
        starts = with_address_positions(
            capped_sample, {"start": substring_index("network", "/", 1)}
        ).select("start_position")
        return sorted(
            {-IPV4_ADDRESS_COUNT, *starts.toArrow()[0].drop_null().to_pylist()}
        )

    def _page_of(self, position: Column) -> Column:
        boundaries = split(lit(",".join(map(str, self._cuts))), ",").cast(
            "array<bigint>"
        )
        return when(
            position.isNotNull(), bisect_right(boundaries, position, len(self._cuts))
        )

    def match(
        self,
        df: DataFrame,
        addresses: Sequence[str],
        shorter_than: Column | None = None,
    ) -> DataFrame:
        """Replace each address's position and key columns with a ``<name>`` struct of every table's longest-prefix match.

        ``shorter_than`` restricts the search to networks below that prefix length.
        """

        def find_longest_match(name: str, table: str) -> Column:
            def is_match(entry: Column) -> Column:
                keys = entry["keys"]
                in_range = col(f"{name}_position").between(
                    entry["low"], entry["high"]
                ) & (
                    keys.isNull()
                    | col(f"{name}_key").between(keys["first_key"], keys["last_key"])
                )
                return (
                    in_range
                    if shorter_than is None
                    else in_range & (entry["prefix_len"] < shorter_than)
                )

            return find_first(f"{name}_{table}", is_match).alias(table)

        with_pages = df.withColumns(
            {
                f"{name}_page_no": self._page_of(col(f"{name}_position"))
                for name in addresses
            }
        )
        for name in addresses:
            pages = self._pages.rows.toDF(
                *[f"{name}_{column}" for column in ("page_no", *self.names)]
            )
            with_pages = LookupTable(pages, self._pages.size).join_to(
                with_pages, [f"{name}_page_no"], "left"
            )
        matches = {
            name: struct(*[find_longest_match(name, table) for table in self.names])
            for name in addresses
        }
        temp_cols = [
            f"{name}_{suffix}"
            for name in addresses
            for suffix in ("position", "key", "page_no", *self.names)
        ]
        return with_pages.withColumns(matches).drop(*temp_cols)


def with_parent_networks(prefixes: DataFrame) -> DataFrame:
    """Return the valid networks as ranges, adding each one's most specific supernet as ``parent_network``."""
    index = PrefixIndex({"parent": prefixes}, {"parent": ["network"]})
    first_key = col("first_key")
    with_positions = get_prefix_ranges(prefixes).withColumns(
        {
            "start_position": _address_position(col("ip_version"), first_key),
            "start_key": first_key,
        }
    )
    matched = index.match(with_positions, ["start"], shorter_than=col("prefix_len"))
    return matched.withColumn("parent_network", col("start.parent.network")).drop(
        "start"
    )


def summarize_addresses(flows: DataFrame) -> DataFrame:
    """Return each distinct address string in the flows with its key, IP version, private flag and occurrence count."""
    endpoints = flows.select(explode(array("saddr", "daddr")).alias("addr"))
    address_counts = endpoints.groupBy("addr").agg(F.count("*").alias("uses"))
    addr = col("addr")
    return address_counts.withColumn("ip_key", ip_key(addr)).select(
        "addr",
        ip_version(col("ip_key")).alias("ip_version"),
        "ip_key",
        is_private(addr).alias("is_private"),
        "uses",
    )
