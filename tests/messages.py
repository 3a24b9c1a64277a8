"""Builders for wire-format test messages. All names, credentials and keys are synthetic."""

import ipaddress
import json
import struct

from tests.brute_force.wire import dnp3_crc

MISSING = object()
VALID_RECORD = {
    "flowStartMilliseconds": "2024-03-10 02:30:01.123",
    "flowEndMilliseconds": "2024-03-10 02:30:03.123",
    "vlanId": 7,
    "protocolIdentifier": 6,
    "sourceIPv4Address": "10.0.0.5",
    "sourceIPv6Address": "",
    "sourceTransportPort": 50000,
    "destinationIPv4Address": "198.18.0.200",
    "destinationIPv6Address": "",
    "destinationTransportPort": 443,
    "initialTCPFlags": "S",
    "unionTCPFlags": "FPA",
    "reverseInitialTCPFlags": "SA",
    "reverseUnionTCPFlags": "PA",
    "octetTotalCount": 700,
    "reverseOctetTotalCount": 3160,
    "packetTotalCount": 5,
    "reversePacketTotalCount": 4,
    "flowEndReason": "close",
    "payloadEntropy": 200,
    "reversePayloadEntropy": 245,
    "averageInterarrivalTime": 510,
    "reverseAverageInterarrivalTime": 600,
    "dataByteCount": 500,
    "reverseDataByteCount": 3000,
    "firstEightNonEmptyPacketDirections": "0e",
    "ndpiL7Protocol": "TLS",
    "ndpiL7SubProtocol": "Example",
}


def flow_line(**overrides):
    record = {
        key: value
        for key, value in (VALID_RECORD | overrides).items()
        if value is not MISSING
    }
    return json.dumps({"flows": record}, ensure_ascii=False, separators=(",", ":"))


def length_prefixed(prefix_size, *parts):
    body = b"".join(parts)
    return len(body).to_bytes(prefix_size, "big") + body


def ethernet_frame(
    saddr,
    daddr,
    proto=6,
    data=b"",
    ports=(40000, 80),
    flags=16,
    vlans=(),
    options=b"",
    fragment=0,
):
    transport_headers = {
        6: struct.pack("!HH8xBB6x", *ports, 0x50 + 4 * len(options), flags) + options,
        17: struct.pack("!HHH2x", *ports, 8 + len(data)),
    }
    body = transport_headers.get(proto, b"") + data
    addresses = ipaddress.ip_address(saddr).packed + ipaddress.ip_address(daddr).packed
    if len(addresses) == 8:
        length_fields = 0x45 + len(options) // 4, 20 + len(options) + len(body)
        ip_header = (
            b"\x08\x00"
            + struct.pack("!BxH2xHxB2x", *length_fields, fragment, proto)
            + addresses
            + options
        )
    else:
        ip_header = (
            b"\x86\xdd" + struct.pack("!B3xHBx", 0x60, len(body), proto) + addresses
        )
    return (
        bytes(12)
        + b"".join(struct.pack("!HH", 0x8100, vlan) for vlan in vlans)
        + ip_header
        + body
    )


def pcap_file(
    frames, byte_order="<", nanoseconds=False, link_type=1, start=1_710_000_000
):
    """Build a pcap file with one frame per second, each timestamped 123456.789 microseconds past the second."""
    magic, fraction = (
        (0xA1B23C4D, 123_456_789) if nanoseconds else (0xA1B2C3D4, 123_456)
    )
    records = (
        struct.pack(f"{byte_order}4I", start + n, fraction, len(frame), len(frame))
        + frame
        for n, frame in enumerate(frames)
    )
    return struct.pack(
        f"{byte_order}IHH8xII", magic, 2, 4, 65535, link_type
    ) + b"".join(records)


def dns_name(domain):
    return (
        b"".join(
            length_prefixed(1, label.encode("latin-1"))
            for label in domain.split(".")
            if label
        )
        + b"\0"
    )


def dns_message(question, *records, flags=0x8400):
    """Build a DNS message from (type, data) records, each named by a compression pointer to the question name."""
    answers = (
        b"\xc0\x0c"
        + struct.pack("!HHI", rr_type, 1, 2**32 - 1)
        + length_prefixed(2, data)
        for rr_type, data in records
    )
    return (
        struct.pack("!4H4x", 0xFFFE, flags, 1, len(records))
        + dns_name(question)
        + b"\0\1\0\1"
        + b"".join(answers)
    )


def encode_der(tag, *parts):
    body = b"".join(parts)
    return bytes([tag]) + (
        length_prefixed(1, body)
        if len(body) < 128
        else b"\x82" + length_prefixed(2, body)
    )


def certificate(use_ec_key=False, extra_extensions=()):
    def encode_oid(oid_hex):
        return encode_der(6, bytes.fromhex(oid_hex))

    def encode_name(*attributes):
        return encode_der(
            0x30,
            *(
                encode_der(0x31, encode_der(0x30, encode_oid(oid_hex), value))
                for oid_hex, value in attributes
            ),
        )

    algorithm = encode_der(0x30, encode_oid("2a864886f70d01010b"), encode_der(5))
    rsa_numbers = encode_der(
        0x30, encode_der(2, b"\0\x80" + bytes(127)), encode_der(2, b"\1\0\1")
    )
    rsa_key = encode_der(
        0x30,
        encode_der(0x30, encode_oid("2a864886f70d010101"), encode_der(5)),
        encode_der(3, b"\0", rsa_numbers),
    )
    ec_key = encode_der(
        0x30,
        encode_der(0x30, encode_oid("2a8648ce3d0201"), encode_oid("2a8648ce3d030107")),
        encode_der(3, bytes(66)),
    )
    tbs_fields = [
        encode_der(2, b"\0" if use_ec_key else b"\0\x8a\x01"),
        algorithm,
        encode_name(
            ("550406", encode_der(0x13, b"XA")),
            ("55040a", encode_der(0x0C, "Prüf, Ltd".encode())),
        ),
        encode_der(
            0x30,
            encode_der(0x17, b"500101000000Z"),
            encode_der(0x18, b"20500607080910Z"),
        ),
        encode_name(
            ("550403", encode_der(0x1E, "plc.example".encode("utf-16-be"))),
            ("550405", encode_der(0x13, b"7")),
        ),
        ec_key if use_ec_key else rsa_key,
    ]
    if not use_ec_key:
        extensions = encode_der(
            0x30,
            encode_der(0x30, encode_oid("551d13"), encode_der(4)),
            encode_der(0x30, encode_oid("883703"), encode_der(4)),
            *extra_extensions,
        )
        tbs_fields = [
            encode_der(0xA0, encode_der(2, b"\2")),
            *tbs_fields,
            encode_der(0xA3, extensions),
        ]
    return encode_der(
        0x30, encode_der(0x30, *tbs_fields), algorithm, encode_der(3, b"\0\xab\xcd")
    )


def tls_records(*messages, record_size=16384):
    handshake = b"".join(
        bytes([message_type]) + length_prefixed(3, body)
        for message_type, body in messages
    )
    return b"".join(
        b"\x16\3\1" + length_prefixed(2, handshake[offset : offset + record_size])
        for offset in range(0, len(handshake), record_size)
    )


def client_hello(host=b"Plc.Example"):
    extensions = [
        b"\x1a\x1a\0\0",
        b"\0\0"
        + length_prefixed(2, length_prefixed(2, b"\0", length_prefixed(2, host))),
        b"\0\x0a" + length_prefixed(2, length_prefixed(2, b"\xfa\xfa\0\x1d\0\x17")),
        b"\0\x0b" + length_prefixed(2, length_prefixed(1, b"\0\1")),
    ]
    return 1, b"\3\3" + bytes(32) + length_prefixed(1, bytes(4)) + length_prefixed(
        2, b"\x0a\x0a\xc0\x2f\x0a\x1a"
    ) + b"\1\0" + length_prefixed(2, *extensions)


SERVER_HELLO = 2, b"\3\3" + bytes(33) + b"\xc0\x2f\0"


def ssh_payload(banner, name_lists, *messages):
    kexinit = (
        b"\x14"
        + bytes(16)
        + b"".join(
            length_prefixed(4, names.encode()) for names in name_lists.split(";")
        )
        + bytes(5)
    )
    return banner + b"".join(
        length_prefixed(4, b"\4", message, bytes(4)) for message in (kexinit, *messages)
    )


def modbus_message(transaction_id, function_code, data=b"", unit=1):
    return struct.pack("!H2x", transaction_id) + length_prefixed(
        2, bytes([unit, function_code]), data
    )


def dnp3_frame(user_data):
    blocks = [
        struct.pack("<HBBHH", 0x6405, len(user_data) + 5, 0xC4, 65519, 3),
        *(user_data[offset : offset + 16] for offset in range(0, len(user_data), 16)),
    ]
    return b"".join(block + dnp3_crc(block) for block in blocks)


def enip_message(command, data=b"", status=0):
    return struct.pack("<HHII12x", command, len(data), 0xF0000001, status) + data


def crlf_lines(*lines):
    return "".join(f"{line}\r\n" for line in lines).encode("latin-1")


# One sample conversation per protocol: (IP protocol, port, client payload, server payload).
CONVERSATIONS = {
    "HTTP": (
        6,
        80,
        crlf_lines(
            "GET /a HTTP/1.1",
            "host: www.Plant.example:80",
            "Cookie: " + "c" * 201,
            "X-IMSI: 001010",
            "Via: a",
            "Via: b",
            "",
        )
        + crlf_lines(
            "POST /../../../x HTTP/1.0",
            "Authorization: Basic bWFkZTp1cA==",
            "Accept:",
            "DNT: 1",
            "",
        )
        * 2,
        crlf_lines(
            "HTTP/1.1 429 Slow \x85 down",
            *["Set-Cookie: " + "s" * 150] * 5,
            "Date: never",
            "",
        ),
    ),
    "FTP": (
        6,
        21,
        crlf_lines("USER nobody", "pass made-up", "TYPE I", "RETR a.bin"),
        crlf_lines("220 an FTP server", "331 more"),
    ),
    "IMAP": (
        6,
        143,
        crlf_lines('a1 LOGIN "x" "made up"', "a2 SELECT in"),
        crlf_lines("* OK hi", "* 3 EXISTS", "* 0 RECENT"),
    ),
    "RTSP": (
        6,
        554,
        crlf_lines("PLAY rtsp://cam.example/0 RTSP/1.0", "CSeq: 2"),
        crlf_lines("RTSP/1.0 200 OK", "CSeq: 2"),
    ),
    "SIP": (
        17,
        5060,
        crlf_lines("INVITE sip:a@b.example SIP/2.0", "To: <a>", "From: <b>"),
        crlf_lines("SIP/2.0 180 Ringing"),
    ),
    "IRC": (
        6,
        6667,
        crlf_lines("NICK bot", "JOIN #a", "JOIN #a"),
        crlf_lines(":irc.example 001 bot :hello"),
    ),
    "NNTP": (
        6,
        119,
        crlf_lines("MODE READER", "QUIT"),
        crlf_lines("200 news here", "205 bye"),
    ),
    "POP3": (
        6,
        110,
        crlf_lines("USER nobody", "pAsS made-up", "STAT"),
        crlf_lines("+OK", "-ERR no"),
    ),
    "TFTP": (17, 69, b"\0\2boot/fw-1.0.img\0OCTET\0blksize\0001024\0", None),
    "SMTP": (
        6,
        25,
        crlf_lines(
            "EHLO a.example",
            "mail from:<a@a.example> size=12",
            "RCPT TO:<b@b.example>",
            "RCPT TO: none",
            "data",
        )
        + crlf_lines(
            "DKIM-Signature: v=1;",
            "\tb=x",
            "SUBJECT:  r\xe9port: one\t",
            " two ",
            "no colon",
            "Subject: other",
            "",
        )
        + crlf_lines(
            "MAIL FROM:<text@only.example>",
            "DATA",
            "Content-Disposition: attachment;",
            ' FileName="a b.pdf"; x',
            "..",
        )
        + crlf_lines(
            "see <http://a.example/x?y>\nHTTP://no.example https://b.example",
            ".",
            "RCPT TO:<c@c.example>",
            "DATA",
            ".",
        )
        + crlf_lines(
            "MAIL FROM:<>", "DATA", "content-disposition: inline; filename=c.txt;size=1"
        )
        + b"Subject: unfinished",
        crlf_lines("220 mail.example ESMTP", "550 no"),
    ),
    "DNS": (
        17,
        53,
        dns_message("Www.caf\xe9.Plant.example", flags=0x0100),
        dns_message(
            "Www.Plant.example",
            (1, bytes([198, 18, 0, 255])),
            (28, ipaddress.ip_address("2001:db8:0:0:1:0:0:1").packed),
            (5, b"\3cdn\xc0\x10"),
            (15, b"\0\x0a\0"),
            (
                16,
                length_prefixed(1, b"a\xff")
                + length_prefixed(1, b"")
                + length_prefixed(1, b"b"),
            ),
            (33, struct.pack("!3H", 1, 2, 65535) + dns_name("sip.example")),
            (
                6,
                dns_name("ns.example")
                + b"\4root\xc0\x10"
                + struct.pack("!5I", 2**32 - 1, 2, 3, 4, 5),
            ),
            (43, b"\xff\xfe\x08\x02\xaa"),
            (
                46,
                struct.pack("!HBB3IH", 1, 13, 3, 60, 2**32 - 1, 7, 9)
                + dns_name("example")
                + b"\xbb",
            ),
            (46, b"short"),
            (47, dns_name("next.example") + b"\0\1\x40"),
            (48, b"\1\1\3\x0d\xcc"),
            (
                50,
                b"\1\0\0\5"
                + length_prefixed(1, b"")
                + length_prefixed(1, b"\xdd")
                + b"\0\1\x40",
            ),
            (51, b"\1\0\0\5" + length_prefixed(1, b"\xee")),
            (99, b"other"),
        ),
    ),
    "TLS": (
        6,
        443,
        tls_records(client_hello(), record_size=50) + b"\x17\3\3\0\1x",
        tls_records(
            SERVER_HELLO,
            (
                11,
                length_prefixed(
                    3,
                    length_prefixed(3, certificate()),
                    length_prefixed(3, b"junk"),
                    length_prefixed(3, certificate(True)),
                ),
            ),
        ),
    ),
    "SSH": (
        6,
        22,
        ssh_payload(
            b"SSH-2.0-Client 1\r\n", "k1,k2,k3;h1;c1,c2;x;m1;x;none;x;;", b"\x1e"
        ),
        ssh_payload(
            b"welcome\nSSH-1.99-Server\n",
            "k3,k2;h1;c2;c9;m2;m9;none;zlib;;",
            b"\x1f" + length_prefixed(4, b"p"),
            b"\x21" + length_prefixed(4, b"\xab"),
        ),
    ),
    "Modbus": (
        6,
        502,
        b"".join(
            [
                *[modbus_message(9, 6, b"\0\1\0\2")] * 3,
                modbus_message(65535, 3),
                modbus_message(2, 16, unit=255),
            ]
        ),
        modbus_message(9, 6, b"\0\1\0\2") + modbus_message(9, 0x86, b"\2"),
    ),
    "DNP3": (
        6,
        20000,
        dnp3_frame(b"\xc0\xc1\1" + bytes(range(29)))
        + dnp3_frame(b"")
        + dnp3_frame(b"\1\2\3\4")[:-1]
        + b"!",
        dnp3_frame(b"\xc0\xc1\x81\0\0\xab"),
    ),
    "ENIP": (
        6,
        44818,
        enip_message(0x65, b"\1\0\0\0") + enip_message(0xFFFF),
        enip_message(0x65, status=100),
    ),
}
