"""Test address parsing and longest-prefix matching against Python's ipaddress module."""

import ipaddress
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from flowloom.functions.addresses import ip_key, format_ipv6
from flowloom.operators.enrich import EndpointEnricher
from flowloom.operators.prefixes import INDEX_FOLDER_SETTING
from flowloom.plans.maintenance import publish_prefix_ranges
from flowloom.sources.networks import read_asn_csv, read_country_csv
from tests.brute_force.wire import address_text
from tests.odd_tables import ASN_PREFIXES, COUNTRY_PREFIXES
from tests.support import make_flow, table

ADDRESS_FRAGMENTS = [
    "",
    "0",
    "1",
    "00",
    "01",
    "255",
    "256",
    "ffff",
    "FFFF",
    "12345",
    "g",
    " ",
    "\n",
    "٣",
    "1.2.3.4",
    "1.2.3",
    "1.2.3.04",
]
ADDRESS_LIKE_STRINGS = st.one_of(
    st.ip_addresses().map(str),
    st.ip_addresses(v=6).map(lambda address: address.exploded.upper()),
    st.builds(
        str.join,
        st.sampled_from(".:"),
        st.lists(st.sampled_from(ADDRESS_FRAGMENTS), max_size=9),
    ),
    st.lists(
        st.sampled_from(["", "1", "a", "0b0", "1.2.3.4"]), min_size=6, max_size=10
    ).map(":".join),
)


def expected_key(text):
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    return f"{int(address) + (0xFFFF << 32 if address.version == 4 else 0):032x}"


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(ADDRESS_LIKE_STRINGS, min_size=120, max_size=120))
def test_ip_key_matches_standard_library(spark, texts):
    keys = spark.range(1).select(transform(lit(texts), ip_key)).first()[0]
    assert list(zip(texts, keys)) == [(text, expected_key(text)) for text in texts]


def test_format_ipv6_is_canonical_for_all_zero_group_patterns(spark):
    packed_addresses = [
        b"".join(group if mask >> n & 1 else b"\0\0" for n in range(8))
        for mask in range(256)
        for group in (b"\0\x10", b"\xff\xff")
    ]
    rows = (
        spark.createDataFrame([(data,) for data in packed_addresses], "data binary")
        .select(format_ipv6(col("data")))
        .collect()
    )
    assert [row[0] for row in rows] == list(map(address_text, packed_addresses))


def tag_addresses(spark, enricher, addresses):
    flows_df = table(
        spark,
        "flows",
        [make_flow(n, daddr=address) for n, address in enumerate(addresses)],
    )
    return {
        row.daddr: (row.dasn, row.dasnorg, row.dcountry)
        for row in enricher.tag(flows_df).collect()
    }


def test_enriches_addresses_with_asn_and_country(spark):
    expected = {
        "198.18.0.126": (64512, "wide nét ", "de"),
        "198.18.0.127": (0, "single", "de"),
        "198.18.0.128": (64600, "narrow net", "de"),
        "::ffff:c612:80": (64600, "narrow net", "de"),
        "198.18.1.1": (64513, "", ""),
        "198.18.2.1": (0, "", "fr"),
        "2001:db8::2": (64700, "six net", "jp"),
        "::1": (64702, "all six", ""),
        "172.15.0.1": (64800, "edge net", ""),
        **dict.fromkeys(
            [
                "10.1.2.3",
                "172.16.0.1",
                "172.31.255.255",
                "203.0.113.1",
                "999.1.1.1",
                "junk",
            ],
            (0, "", ""),
        ),
    }
    enricher = EndpointEnricher(
        table(spark, "asn_prefixes", ASN_PREFIXES),
        table(spark, "country_prefixes", COUNTRY_PREFIXES),
    )
    assert tag_addresses(spark, enricher, expected) == expected
    assert set(tag_addresses(spark, EndpointEnricher(), expected).values()) == {
        (0, "", "")
    }


def test_longest_prefix_match_with_deeply_nested_networks(spark):
    rng = random.Random(1)
    base_addresses = [
        ipaddress.ip_address(text)
        for text in ("198.18.0.0", "255.255.255.255", "2001:db8::", "ffff::")
    ]
    hosts = [
        type(base)(int(base) ^ rng.getrandbits(rng.randrange(base.max_prefixlen - 8)))
        for base in base_addresses * 200
    ]
    networks = list(
        {
            ipaddress.ip_network(
                (host, rng.randint(0, host.max_prefixlen)), strict=False
            ): 0
            for host in hosts
        }
    )
    hosts += [
        boundary
        for network in networks
        if network.prefixlen > 8
        for boundary in (network[0], network[-1])
    ]
    prefixes_df = table(
        spark,
        "asn_prefixes",
        [dict(network=str(network), asn=network.prefixlen + 1) for network in networks],
    )
    tags = tag_addresses(spark, EndpointEnricher(prefixes_df), map(str, hosts))
    for host in hosts:
        assert tags[str(host)][0] == max(
            (network.prefixlen + 1 for network in networks if host in network),
            default=0,
        )


def test_reuses_persisted_index_until_prefix_table_changes(spark, configure, tmp_path):
    configure({INDEX_FOLDER_SETTING: str(tmp_path)})
    for asn, expected_index_count in ((1, 1), (1, 1), (2, 2)):
        enricher = EndpointEnricher(
            table(spark, "asn_prefixes", [dict(network="198.18.0.0/15", asn=asn)])
        )
        assert tag_addresses(spark, enricher, ["198.19.0.1"]) == {
            "198.19.0.1": (asn, "", "")
        }
        assert len(list(tmp_path.glob("pages-*"))) == expected_index_count


def test_rejects_duplicate_networks_after_normalization(spark, tmp_path):
    prefixes_df = table(
        spark,
        "country_prefixes",
        [dict(network="2001:db8::/32"), dict(network="2001:0DB8::/32")],
    )
    with pytest.raises(ValueError, match="more than once"):
        publish_prefix_ranges(prefixes_df, str(tmp_path / "ranges"))


def test_reads_prefix_tables_from_csv(spark, tmp_path):
    (tmp_path / "asn.csv").write_text(
        'network,autonomous_system_number,autonomous_system_organization\n1.0.0.0/24,64512,"A ""B"", C"\n'
    )
    (tmp_path / "blocks.csv").write_text(
        "network,geoname_id,other\n1.0.0.0/24,7,x\n2.0.0.0/24,,x\n"
    )
    (tmp_path / "places.csv").write_text(
        "geoname_id,locale_code,country_iso_code\n7,en,NA\n7,de,NA\n"
    )
    assert list(map(tuple, read_asn_csv(spark, f"{tmp_path}/asn.csv").collect())) == [
        ("1.0.0.0/24", 64512, 'A "B", C')
    ]
    countries_df = read_country_csv(
        spark, f"{tmp_path}/blocks.csv", f"{tmp_path}/places.csv"
    )
    assert sorted(map(tuple, countries_df.collect())) == [
        ("1.0.0.0/24", "NA"),
        ("2.0.0.0/24", None),
    ]
