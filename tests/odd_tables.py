"""A small synthetic dataset of edge cases: ties, boundary values, hot keys, nulls and malformed values."""

import random

from flowloom.sources.builtin_rules import builtin_field_rules, builtin_label_rules
from tests.messages import (
    CONVERSATIONS,
    VALID_RECORD,
    MISSING,
    pcap_file,
    ethernet_frame,
    flow_line,
)
from tests.support import timestamp_at, make_flow, make_payload, collect_rows

SENSORS = ["north", "north", "North", "007", "a b/c+d%41:ü", ""]
PUBLIC_ADDRESSES = [
    "198.18.0.127",
    "198.18.0.128",
    "198.18.1.1",
    "198.18.2.1",
    "172.15.0.1",
    "172.32.0.1",
    "203.0.113.1",
    "0.0.0.0",
]
IPV6_ADDRESSES = [
    "2001:db8::1",
    "2001:DB8:0:0:0:0:0:1",
    "::ffff:198.18.0.200",
    "::ffff:10.0.0.1",
    "::",
    "fe80::1%eth0",
    "1::2::3",
]
ADDRESSES = [
    *PUBLIC_ADDRESSES,
    *IPV6_ADDRESSES,
    "10.junk",
    "172.31.255.255",
    "192.168.0.1",
    "198.18.01.5",
    " 198.18.0.9",
    "999.1.1.1",
    "jünk",
]
SECONDS_PER_DAY = 86400

ASN_PREFIXES = [
    dict(network=network, asn=asn, org=org)
    for network, asn, org in [
        ("198.18.0.0/24", 64512, "Wide NÉT "),
        ("198.18.0.128/25", 64600, "Narrow Net"),
        ("198.18.0.127/32", None, "Single"),
        ("198.18.1.0/24", 64513, None),
        ("2001:DB8::/32", 64700, "Six Net"),
        ("2001:db8::1/128", 64701, "One Host"),
        ("::/0", 64702, "All Six"),
        ("10.0.0.0/8", 64999, "Inside"),
        ("172.0.0.0/6", 64800, "Edge Net"),
        ("203.0.113.0/33", 1, "Too Long"),
        ("203.0.113.1/24", 2, "Host Bits"),
        ("junk", 3, "Junk"),
    ]
]
COUNTRY_PREFIXES = [
    dict(network=network, iso_code=code)
    for network, code in [
        ("0.0.0.0/1", "ZZ"),
        ("198.18.0.0/23", "DE"),
        ("198.18.1.0/24", None),
        ("198.18.2.0/24", "FR"),
        ("2000::/3", "JP"),
    ]
]


def flow_lines(rng):
    edge_values = [
        MISSING,
        None,
        "5",
        5.0,
        5,
        2**63,
        -(2**63),
        True,
        [],
        {},
        "",
        "Unknown",
        "Ölquanet",
    ]
    lines = [flow_line(**{key: value}) for key in VALID_RECORD for value in edge_values]
    lines += [
        flow_line(
            **{
                rng.choice(list(VALID_RECORD)): rng.choice(edge_values)
                for _ in range(3)
            }
        )
        for _ in range(60)
    ]
    timestamp_suffixes = [
        "29 23:59:59",
        "29 00:00:00.9",
        "29 01:02:03.999999999",
        "30 00:00:00",
        "29T00:00:00",
        "29 24:00:00",
        "9 1:2:3",
    ]
    lines += [
        flow_line(flowStartMilliseconds=f"2024-02-{suffix}")
        for suffix in timestamp_suffixes
    ]
    lines += [
        flow_line(sourceIPv4Address="", sourceIPv6Address=value)
        for value in [*IPV6_ADDRESSES, MISSING, None, 5]
    ]
    lines += [
        "",
        " ",
        "null",
        "[]",
        '{"flows":[]}',
        '{"Flows":{}}',
        '{"flows":{}}',
        "{'flows':{}}",
        flow_line(extra="x" * 9000),
    ]
    lines += [
        flow_line()[:40],
        flow_line()[1:],
        flow_line().replace("vlanId", "VLANID"),
        flow_line(),
        flow_line(),
    ]
    file_names = ["flow.1.json", "flow.2.json", "flow 3+[x]:*/.json", "_other.json.gz"]
    return [
        dict(
            line_id=n,
            sid=rng.choice(SENSORS),
            file_name=rng.choice(file_names),
            json_line=line,
        )
        for n, line in enumerate(lines)
    ]


def flows(rng):
    def make_random_flow(seconds, **overrides):
        values = dict(
            sid=rng.choice(SENSORS),
            saddr=rng.choice(["10.0.0.1"] * 12 + ADDRESSES),
            daddr=rng.choice(["10.0.0.1"] * 4 + ADDRESSES),
            proto=rng.choice([6, 6, 17]),
            dport=rng.choice([22, 443, 502, 70000]),
            vlan=rng.randrange(3),
            dpkts=rng.choice([0, 3, 3, -1]),
            sbytes=rng.choice([0, 100, 100, 5000, -70]),
            dbytes=rng.choice([200, 200, 10**10, -1]),
            sutcp=rng.choice(["", "FPA", "aAAx"]),
            reason=rng.choice(["", "close", "active"]),
            applabel=rng.choice(["", "ssh", "ssh.x.y", "sshd", "tls.", 'öl"\\', ".a"]),
            ingest_ts=timestamp_at(
                seconds + rng.choice([-5, 600, 601, 2 * SECONDS_PER_DAY])
            ),
            is_attack=rng.choice([None, None, False, True]),
        )
        return make_flow(
            0, seconds, rng.choice([0, 1, 300, 599.999, 4000, -3]), **values | overrides
        )

    def make_internal_flow(seconds, src_host, dst_host, port, **overrides):
        return make_flow(
            0,
            seconds,
            saddr=f"10.1.0.{src_host}",
            daddr=f"10.1.0.{dst_host}",
            dport=port,
            **overrides,
        )

    flow_key = dict(
        sid="north", saddr="10.0.0.1", daddr="10.0.0.2", proto=6, dport=502, vlan=0
    )
    rows = [
        make_random_flow(rng.randrange(-3 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY, 300))
        for _ in range(500)
    ]
    rows += [
        make_random_flow(
            rng.randrange(0, 9000, 100),
            **flow_key,
            reason=rng.choice(["active"] * 5 + ["idle"]),
        )
        for _ in range(150)
    ]
    rows += [
        make_flow(0, 450 * n + n % 2 * jitter, dport=jitter)
        for n in range(12)
        for jitter in (0, 9, 200)
    ]
    rows += [
        make_flow(0, 3600 * n, saddr="10.0.0.3", sbytes=10**12 if n in (26, 30) else 7)
        for n in range(31)
    ]
    rows += [
        make_flow(0, 3600 * n, saddr="10.0.0.4", sbytes=10**6 if n == 9 else n)
        for n in range(10)
    ]
    rows += [
        make_random_flow(
            n % 3,
            sid="north",
            saddr="10.0.0.9",
            daddr=f"10.2.0.{n % num_hosts}",
            dport=n // num_hosts,
            dpkts=0,
        )
        | {"stime": timestamp_at(300 * num_hosts)}
        for n in range(25)
        for num_hosts in (1, 5)
    ]
    host_chain = rng.sample(range(100), 24)
    rows += [
        make_internal_flow(0, src_host, dst_host, 20000)
        for src_host, dst_host in zip(host_chain, host_chain[1:])
    ]
    rows += [
        make_internal_flow(10 * n, 100 + n, 101 + n, 445, is_attack=n == 0)
        for n in range(5)
    ]
    rows += [
        make_internal_flow(90, 101, 105, 22),
        make_internal_flow(40, 105, 106, 22),
        make_internal_flow(50, 105, 101, 3389),
        make_internal_flow(60, 105, 107, 5900),
    ]
    rows += [
        row | dict(ingest_ts=timestamp_at(rng.choice([0, SECONDS_PER_DAY])))
        for row in rng.choices(rows, k=40) + rows[:1] * 20
    ]
    return [
        row | {"flow_id": flow_id}
        for row, flow_id in zip(rows, rng.sample(range(len(rows)), len(rows)))
    ]


def packets(rng, count=700):
    """Generate packets for a few connections, with random TCP flags and gaps at and around the flow timeouts."""
    endpoints = [("10.0.0.1", 80), ("10.0.0.1", 9), ("10.0.0.2", 80)]
    connections = [
        (sid, 0, proto, endpoints[0], peer)
        for sid, proto in (("north", 6), ("", 6), ("north", 17))
        for peer in endpoints
    ]
    elapsed_seconds = dict.fromkeys(connections, 0)
    rows = []
    payload_choices = [None, b"", b"a", b"\0\xff" * 400, *CONVERSATIONS["HTTP"][2:]]
    for packet_id in rng.sample(range(count), count):
        sid, vlan, proto, *endpoint_pair = connection = rng.choice(
            connections + connections[2:3] * 5
        )
        elapsed_seconds[connection] += rng.choice(
            [0, 0, 0.0015, 2, 7, 11, 29, 140, 300] * 4 + [300.000001]
        )
        (saddr, sport), (daddr, dport) = rng.sample(endpoint_pair, 2)
        flags = rng.choice(
            [16] * (60 if connection == connections[2] else 3)
            + [None, 2, 2, 18, 17, 4, 3, 194, 24]
        )
        flow_key = dict(
            sid=sid,
            vlan=vlan,
            proto=proto,
            saddr=saddr,
            sport=sport,
            daddr=daddr,
            dport=dport,
        )
        rows.append(
            flow_key
            | dict(
                packet_id=packet_id,
                ts=timestamp_at(elapsed_seconds[connection]),
                ip_bytes=rng.randrange(1500),
                tcp_flags=flags,
                payload=rng.choice(payload_choices),
            )
        )
    return rows


def corrupt_bytes(data, rng):
    """Return ``data`` randomly truncated or with one byte replaced."""
    if not data:
        return data
    offset = rng.randrange(len(data))
    replacement = bytes(
        [rng.choice([0, 1, 10, 12, 0xC0, 0xFF, (data[offset] + 1) % 256])]
    )
    return rng.choice([data[:offset], data[:offset] + replacement + data[offset + 1 :]])


def payloads(rng):
    rows = []
    for proto, port, sent, received in CONVERSATIONS.values():
        variants = [
            (sent, received),
            (received, sent),
            (None, received),
            (sent, b""),
            (None, None),
        ]
        variants += [
            (corrupt_bytes(sent, rng), corrupt_bytes(received, rng)) for _ in range(3)
        ]
        for index, payload_pair in enumerate(variants):
            port_pairs = [(40000, port), (port, 21), (110, 21), (21, 110), (1, 70000)]
            ports = rng.choice(port_pairs) if index else port_pairs[0]
            rows.append(
                make_payload(
                    9 * len(rows),
                    *payload_pair,
                    proto=proto if index != 5 else 1,
                    sport=ports[0],
                    dport=ports[1],
                )
            )
    return rows + [
        make_payload(-1, b"\xe9 ;ZQ;zq ;zq", b"\x7fhi\0\xff\x85;zq"),
        make_payload(-2, b"\x7fhi\0\xff\n"),
    ]


def capture_files(rng):
    frames = [
        ethernet_frame(
            *rng.sample(address_pair, 2),
            proto,
            rng.randbytes(rng.choice([0, 3, 900])),
            vlans=vlans,
            options=options,
        )
        + bytes(padding)
        for address_pair in (
            ["10.0.0.1", "198.18.0.200"],
            ["2001:db8::1", "::ffff:1.2.3.4"],
        )
        for proto in (1, 6, 17)
        for vlans in ([], [0xE007], [1, 2])
        for options, padding in ((b"", 0), (bytes(8), 6))
    ]
    frames += [
        ethernet_frame("10.0.0.1", "10.0.0.2", fragment=fragment)
        for fragment in (0x2000, 0x4000, 1)
    ]
    frames += [corrupt_bytes(rng.choice(frames)[:90], rng) for _ in range(400)] + [b""]
    full_pcap = pcap_file(frames)
    files = [
        full_pcap,
        full_pcap,
        full_pcap[:-1],
        full_pcap[:24],
        full_pcap[:30],
        full_pcap[:10],
        b"",
        b"not a capture" * 9,
    ]
    files += [
        pcap_file(frames[:40], ">"),
        pcap_file(frames[:40], ">", True),
        pcap_file(frames[:40], "<", True),
        pcap_file(frames, link_type=101),
    ]
    return [
        dict(file_id=n, sid=SENSORS[n % len(SENSORS)], file_name="same.pcap", pcap=data)
        for n, data in enumerate(files)
    ]


def dns_sightings(rng):
    def make_sighting(seconds, name, rr_type, value, is_response=True):
        ttl = rng.choice([None, 5, 60])
        header = dict(
            flow_id=1,
            is_response=is_response,
            authoritative=False,
            rcode=0,
            rr_section=1,
            dns_id=1,
        )
        return header | dict(
            ts=timestamp_at(seconds),
            rr_name=name,
            rr_type=rr_type,
            rr_value=value,
            ttl=ttl,
        )

    names = ["a.example", "A.Example", "b.example", "Ü.example", "", "hop9"]
    rows = [
        make_sighting(
            rng.randrange(-2 * SECONDS_PER_DAY, SECONDS_PER_DAY, 1800),
            rng.choice(names),
            rng.choice([1, 28, 16]),
            rng.choice([*ADDRESSES[:9], "", None]),
            n % 9 > 0,
        )
        for n in range(300)
    ]
    rows += [
        make_sighting(
            rng.choice([5, 5, 5, rng.randrange(3_700_000) / 1000]),
            "storm.example",
            1,
            "10.0.0.1",
        )
        for _ in range(3500)
    ]
    rows += [
        make_sighting(n, f"{count}.example", 1, "10.0.0.2")
        for count in (1024, 1025, 2048)
        for n in range(count)
    ]
    # DNS queries, including synthetic names on either side of the length threshold for tunnel detection.
    query_names = [f"{n}.{'é' * (48 + (n > 0))}.Tunnel.test" for n in range(6)] + [
        "a.b",
        "..",
        "a..b",
        " A.b.Ü",
        " a.B.ü",
    ]
    rows += [
        make_sighting(n, name, 16, None, False) | dict(rr_section=0, flow_id=n**5)
        for n, name in enumerate(query_names * 2)
    ]
    cnames = [(f"hop{n}", f"HOP{n + 1}") for n in range(9)] + [
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("in", "x"),
        ("self", "self"),
        ("to", ""),
    ]
    rows += [make_sighting(0, name, 5, target) for name, target in cnames]
    return rows + [
        make_sighting(-1, "hop0", 5, "old"),
        make_sighting(0, "hop1", 5, "zz"),
    ]


def cert_sightings(rng):
    return [
        dict(
            flow_id=rng.choice([1, 2, 3, 4, 10**6]),
            ts=timestamp_at(rng.choice([0, 3599.999999, 3600, 9 * 3600])),
            issuer=rng.choice(["CN=A", "cn=a", "CN=Ü ", "", None]),
            subject=rng.choice(["CN=A", "CN=B", None]),
            serial_no=rng.choice(["01", "1", "", None]),
            not_before=rng.choice([timestamp_at(0)] * 20 + [timestamp_at(1), None]),
            not_after=rng.choice(
                [timestamp_at(9 * 3600)] * 20 + [timestamp_at(0), None]
            ),
        )
        for _ in range(300)
    ]


def anomaly_models(rng):
    def make_random_vector(size, scale):
        return [rng.uniform(-scale, scale) for _ in range(size)]

    weights = [make_random_vector(16, 0.2) for _ in range(32)]
    bias = make_random_vector(32, 0.05)
    means = [5.0, 5.0, 1.0, 1.0, *[0.0] * 6, 7.0, 6.0, 40000.0, 443.0, 0.0, 0.0]
    stds = [*[8.0] * 11, 0.0, 20000.0, 20000.0, 3.0, 3.0]
    return [
        dict(
            sid=sid,
            model_name=name,
            means=means,
            stds=stds,
            weights=weights,
            bias=bias,
            memory_rows=[make_random_vector(32, 0.1) for _ in range(memory_size)],
        )
        for sid, name, memory_size in (
            ("north", "first", 5),
            ("007", "", 3),
            ("", "third", 16),
            ("unused", "fourth", 3),
        )
    ]


def make_edge_case_tables(spark):
    """Return the rows of every edge-case table, keyed by table name."""
    rng = random.Random(7)
    custom_label_rules = [
        dict(
            rule_no=-2,
            app_label=1001,
            rule_name="fetch 'it'",
            rule_kind="signature",
            regex="(?i);zq",
            proto=17,
        ),
        dict(
            rule_no=900,
            app_label=1002,
            rule_name="hello",
            rule_kind="signature",
            regex=r"\A\x7fhi",
        ),
        dict(
            rule_no=-3,
            app_label=1003,
            rule_name="off",
            rule_kind="signature",
            regex="a",
            is_active=False,
        ),
        dict(
            rule_no=-4, app_label=1004, rule_name="ignored", rule_kind="none", regex="a"
        ),
        dict(
            rule_no=901,
            app_label=1005,
            rule_name="anything",
            rule_kind="regex",
            regex="x*",
            ports=[1],
            proto=17,
        ),
    ]
    custom_field_rules = [
        dict(
            rule_no=900,
            app_label=1002,
            elem_name="raw",
            regex=r"hi([\x00-\xff]{3})",
            is_string=False,
        ),
        dict(
            rule_no=-1,
            app_label=1001,
            elem_name="word",
            regex="(Q)?[[:punct:]]",
            is_string=True,
        ),
    ]
    builders = [
        flow_lines,
        flows,
        packets,
        payloads,
        capture_files,
        dns_sightings,
        cert_sightings,
        anomaly_models,
    ]
    return {
        **{builder.__name__: builder(rng) for builder in builders},
        "asn_prefixes": ASN_PREFIXES,
        "country_prefixes": COUNTRY_PREFIXES,
        "label_rules": collect_rows(builtin_label_rules(spark)) + custom_label_rules,
        "field_rules": collect_rows(builtin_field_rules(spark)) + custom_field_rules,
        "app_signatures": [
            dict(signature_no=4, app_name="Anything", proto=17),
            dict(signature_no=3, app_name="DNS", ports=[53, None]),
            dict(signature_no=2, app_name="HTTP", regex=r"HTTP/1\.[01]"),
            dict(
                signature_no=1,
                app_name="TLS",
                proto=6,
                ports=[443],
                regex=r"\A\x16\x03",
            ),
            dict(signature_no=0, app_name="Nothing", ports=[]),
        ],
        "service_domains": [
            dict(domain="example", service_name="Öl Co."),
            dict(domain="plant.example", service_name="Plant"),
            dict(domain="lc.example", service_name="Mid-label"),
        ],
    }
