"""Enrich flow endpoints with their network's owner (ASN) and country."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, when

from flowloom.functions.addresses import is_private
from flowloom.operators.prefixes import PrefixIndex, with_address_positions
from flowloom.operators.scaling import evaluate_once

# Maps each tag to its source prefix table and its SQL default value.
TAGS = {
    "asn": ("owners", "0L"),
    "asnorg": ("owners", "''"),
    "country": ("countries", "''"),
}


class EndpointEnricher:
    """Enriches flows using a prefix index built once and reused across batches. Both tables are optional."""

    def __init__(
        self,
        asn_prefixes: DataFrame | None = None,
        country_prefixes: DataFrame | None = None,
    ):
        optional_tables = {"owners": asn_prefixes, "countries": country_prefixes}
        tables = {
            name: table for name, table in optional_tables.items() if table is not None
        }
        attributes = {
            "owners": ["asn", lower("org").alias("asnorg")],
            "countries": [lower("iso_code").alias("country")],
        }
        self._tables = set(tables)
        self._index = PrefixIndex(tables, attributes) if tables else None

    def tag(self, flows: DataFrame, sides: Sequence[str] = ("s", "d")) -> DataFrame:
        """Add ``<side>asn``, ``<side>asnorg`` and ``<side>country`` from ``<side>addr``.

        Uses the longest prefix match in each table, even if its attributes are null.
        Private, unparsable and unmatched addresses default to 0 and ``''``.
        """
        if self._index:
            addresses = {f"{side}networks": col(f"{side}addr") for side in sides}
            public_addresses = {
                name: when(~is_private(address), address)
                for name, address in addresses.items()
            }
            flows = self._index.match(
                with_address_positions(flows, public_addresses), list(public_addresses)
            )
        tags = {}
        for side, (tag, (table, default_sql)) in itertools.product(sides, TAGS.items()):
            value_sql = (
                f"{side}networks.{table}.{tag}" if table in self._tables else "NULL"
            )
            tags[side + tag] = expr(f"coalesce({value_sql}, {default_sql})")
        return evaluate_once(flows.drop(*tags), **tags).drop(
            *[f"{side}networks" for side in sides]
        )
