"""Built-in rule tables based on the protocol specifications. Union them with your own rules.

Element names match those read by the protocol records in :mod:`flowloom.operators.protocols.text`.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowloom.functions.tcp import TCP, UDP
from flowloom.schemas import TABLE_SCHEMAS

ANY_PROTOCOL = 0

# Initial payload patterns, most specific first: (name, label (default port), extra ports, transport, pattern).
PROTOCOL_PATTERNS = [
    ("SSDP", 1900, [], UDP, r"\A(?:M-SEARCH|NOTIFY) \* HTTP/1"),
    (
        "HTTP",
        80,
        [8080],
        ANY_PROTOCOL,
        r"\A(?:[A-Z-]+ \S+ HTTP/\d\.\d\r?\n|HTTP/\d\.\d \d{3})",
    ),
    (
        "TLS",
        443,
        [465, 636, 853, 993, 995, 8443, 8883],
        TCP,
        r"(?s)\A\x16\x03[\x00-\x04]..(?:\x01|\x02)\x00..\x03",
    ),
    ("SSH", 22, [], TCP, r"(?m)^SSH-\d\.\d+-"),
    ("RTSP", 554, [8554], ANY_PROTOCOL, r"\A(?:[A-Z_]+ \S+ )?RTSP/\d\.\d\s"),
    ("SIP", 5060, [], ANY_PROTOCOL, r"\A(?:[A-Z]+ \S+ )?SIP/2\.0\s"),
    ("SMTP", 25, [587], TCP, r"(?i)\A(?:(?:HE|EH)LO \S|220\b.*\bE?SMTP\b)"),
    ("POP3", 110, [], TCP, r"\A(?:\+OK|-ERR)\s"),
    (
        "IMAP",
        143,
        [],
        TCP,
        r"(?i)\A(?:\* (?:OK|PREAUTH|BYE) |\w+ (?:CAPABILITY|LOGIN|STARTTLS|AUTHENTICATE)\s)",
    ),
    (
        "IRC",
        194,
        [6667],
        TCP,
        r"\A(?:(?:PASS \S+\s+|CAP LS.*\n)?NICK \S+\s|:\S+ (?:\d{3}|NOTICE) )",
    ),
    ("NNTP", 119, [], TCP, r"(?i)\A(?:MODE READER\s|20[01] .*(?:NNTP|news))"),
    ("VMConsole", 902, [], TCP, r"\A220 .*Authentication Daemon"),
    ("FTP", 21, [], TCP, r"(?i)\A(?:220\b.*FTP|331[ -]|USER \S+\r?\n)"),
    ("SMB", 139, [445], TCP, r"(?s)\A\x00...[\xfc-\xff]SMB"),
    (
        "S7",
        102,
        [],
        TCP,
        r"(?s)\A\x03\x00..(?:.[\xd0\xe0].{5}[\xc0-\xc2][\x01\x02]|\x02\xf0\x80\x32)",
    ),
    ("RDP", 3389, [], TCP, r"(?s)\A\x03\x00...[\xd0\xe0]\x00\x00"),
    ("VNC", 5900, [], TCP, r"\ARFB \d+\.\d+\n"),
    ("Rsync", 873, [], TCP, r"\A@RSYNCD:"),
    ("MQTT", 1883, [], TCP, r"(?s)\A\x10[\x80-\xff]{0,3}.\x00.MQ(?:TT|Isdp)"),
    ("XMPP", 5222, [5269], TCP, r"\A(?:<\?xml[^>]*>)?\s*<stream:stream\s"),
    ("BitTorrent", 6881, [], TCP, r"\A\x13BitTorrent protocol"),
    ("Gnutella", 6346, [], TCP, r"\AGNUTELLA[ /]"),
    ("YMSG", 5050, [], TCP, r"\AYMSG"),
    ("MSNP", 1863, [], TCP, r"\AVER \d+ MSNP"),
    ("OfficeUpdate", 2223, [], ANY_PROTOCOL, r"\AMSOPID"),
    ("MGCP", 2427, [2727], ANY_PROTOCOL, r"\A[A-Z]{4} \d+ \S+ MGCP "),
    ("Megaco", 2944, [], ANY_PROTOCOL, r"\A(?:MEGACO|!)/\d+\s"),
    ("OPCUA", 4840, [], TCP, r"(?s)\A(?:HEL|ACK)F..\x00\x00"),
    ("BGP", 179, [], TCP, r"(?s)\A\xff{16}..[\x01-\x05]"),
    ("PPTP", 1723, [], TCP, r"(?s)\A..\x00\x01\x1a\x2b\x3c\x4d"),
    ("MySQL", 3306, [], TCP, r"(?s)\A.\x00\x00\x00\x0a\d+\.\d+\."),
    (
        "LDAP",
        389,
        [],
        ANY_PROTOCOL,
        r"(?s)\A\x30(?:\x84...|\x82.|\x81)?.\x02\x01.[\x60\x63\x77]",
    ),
    ("Telnet", 23, [], TCP, r"\A(?:\xff[\xfb-\xfe][\x00-\x31]){2}"),
    (
        "QUIC",
        51443,
        [],
        UDP,
        r"\A[\xc0-\xff](?:\x00{3}\x01|\x6b\x33\x43\xcf|\xff\x00\x00[\x1b-\x22])",
    ),
    ("DHCP", 67, [68], UDP, r"(?s)\A[\x01\x02].{235}\x63\x82\x53\x63"),
    ("STUN", 3478, [], ANY_PROTOCOL, r"(?s)\A[\x00\x01]...\x21\x12\xa4\x42"),
    (
        "SNMP",
        161,
        [162],
        UDP,
        r"(?s)\A\x30(?:\x82.|\x81)?.\x02\x01(?:[\x00\x01]\x04|\x03\x30)",
    ),
    (
        "TFTP",
        69,
        [],
        UDP,
        r"(?i)\A\x00[\x01\x02][^\x00]+\x00(?:netascii|octet|mail)\x00",
    ),
    ("IKE", 500, [4500], UDP, r"(?s)\A.{17}\x20[\x22-\x25][\x00\x08\x20\x28]\x00"),
    ("DNP3", 20000, [], ANY_PROTOCOL, r"(?s)\A\x05\x64[^\x00-\x04].{7}"),
    (
        "DNS",
        53,
        [137, 5353],
        UDP,
        r"(?s)\A..[\x00\x01\x80-\x87].\x00\x01\x00.\x00.\x00.[\x01-\x3f]",
    ),
    ("Modbus", 502, [], TCP, r"(?s)\A..\x00{3}[\x02-\xfe].[\x01-\x2b\x81-\xab]"),
    (
        "ENIP",
        44818,
        [2222],
        ANY_PROTOCOL,
        r"(?s)\A[\x04\x63-\x66\x6f\x70]\x00.{8}\x00\x00.{8}\x00{4}",
    ),
    ("IEC104", 2404, [], TCP, r"\A\x68\x04[\x07\x0b\x13\x23\x43\x83]\x00{3}"),
    ("BACnet", 47808, [], UDP, r"(?s)\A\x81[\x0a\x0b][\x00-\x05].\x01"),
    (
        "SOCKS5",
        1080,
        [],
        TCP,
        r"\A\x05[\x01-\x03][\x00-\x02]{1,3}(?:\z|\x05\x01\x00|\x01)",
    ),
    (
        "NTP",
        123,
        [],
        UDP,
        r"(?s)\A(?:[\x19-\x1d\x21-\x25\xd9-\xdd\xe1-\xe5][\x00-\x10].{46})+\z",
    ),
]

_LINE_PATTERN = r"([^\r\n]*)"


def _header_pattern(name: str) -> str:
    return rf"(?im)^(?:{name}):[ \t]*{_LINE_PATTERN}"


def _header_patterns(names: str) -> dict[str, str]:
    return {
        name.lower().replace("-", "_"): _header_pattern(name) for name in names.split()
    }


def _command_pattern(names: str, tag: str = "") -> str:
    return rf"(?im)^{tag}((?:{'|'.join(names.split())})\b[^\r\n]*)"


# Field extraction rules: (label, element prefix, option group (None if always enabled), patterns by element).
FIELD_PATTERNS = [
    (
        80,
        "http",
        None,
        {
            "request": r"(?m)^([A-Z]+ \S+) HTTP/\d",
            "status": r"(?m)^HTTP/\d\.\d (\d{3}[^\r\n]*)",
            "version": r"\bHTTP/\d\.\d",
            **_header_patterns(
                "Host User-Agent Server Authorization Connection Referer Location Content-Length Content-Type Age "
                "Accept Accept-Language Via X-Forwarded-For Refresh Cookie Set-Cookie"
            ),
        },
    ),
    (
        80,
        "http",
        "mobile",
        {
            "imei": _header_pattern(r"[\w-]*IMEI"),
            "imsi": _header_pattern(r"[\w-]*IMSI"),
            "msisdn": _header_pattern(r"[\w-]*(?:MSISDN|Calling-Line-Id|Identity)"),
            "subscriber": _header_pattern(r"[\w-]*Subscriber"),
        },
    ),
    (
        80,
        "http",
        "extra",
        {
            "device_id": _header_pattern(r"[\w-]*Device-?Id"),
            **_header_patterns(
                "Accept-Charset Accept-Encoding Allow Content-Encoding Content-Language Content-Location Date DNT "
                "Expect Expires From Last-Modified Proxy-Authorization Upgrade Warning X-Forwarded-Host "
                "X-Forwarded-Proto X-Forwarded-Server X-UA-Compatible X-Wap-Profile"
            ),
        },
    ),
    (
        21,
        "ftp",
        None,
        {
            "user": rf"(?im)^USER {_LINE_PATTERN}",
            "password": rf"(?im)^PASS {_LINE_PATTERN}",
            "type": r"(?im)^TYPE (\w)",
            "transfer": _command_pattern("APPE REST RETR STOR STOU"),
            "response": r"(?m)^(\d{3})[ -]",
        },
    ),
    (
        143,
        "imap",
        None,
        {
            "login": rf"(?im)^\w+ LOGIN {_LINE_PATTERN}",
            "authenticate": r"(?im)^\w+ AUTHENTICATE (\S+)",
            "starttls": _command_pattern("STARTTLS", tag=r"\w+ "),
            "command": _command_pattern(
                "APPEND COPY CREATE DELETE EXAMINE LIST RENAME SELECT STATUS",
                tag=r"\w+ ",
            ),
            "capability": rf"(?im)^\* CAPABILITY {_LINE_PATTERN}",
            "exists": r"(?im)^\* (\d+) EXISTS",
            "recent": r"(?im)^\* (\d+) RECENT",
        },
    ),
    (
        554,
        "rtsp",
        None,
        {
            "command": r"(?m)^([A-Z_]+) \S+ RTSP/\d",
            "url": r"(?m)^[A-Z_]+ (\S+) RTSP/\d",
            "version": r"\bRTSP/\d\.\d",
            "status": r"(?m)^RTSP/\d\.\d (\d{3})",
            **_header_patterns(
                "CSeq User-Agent Transport Location Content-Type Content-Length packets_received jitter"
            ),
        },
    ),
    (
        5060,
        "sip",
        None,
        {
            "command": r"(?m)^([A-Z]+) \S+ SIP/\d",
            "invite": r"(?m)^INVITE (\S+) SIP/\d",
            "address": _header_pattern("To|From|Contact"),
            **_header_patterns("Via Max-Forwards User-Agent Content-Length"),
        },
    ),
    (
        25,
        "smtp",
        None,
        {
            "hello": _command_pattern("EHLO HELO"),
            "starttls": _command_pattern("STARTTLS"),
            "response": r"(?m)^(?:220|[45]\d\d)[ -][^\r\n]*",
        },
    ),
    (194, "irc", None, {"message": r"(?m)^(?::\S+ +)?((?:[A-Z]+|\d{3}) [^\r\n]*)"}),
    (
        119,
        "nntp",
        None,
        {
            "command": r"(?m)^([A-Z]{4,}(?: [^\r\n]*)?)\r",
            "response": r"(?m)^\d{3} [^\r\n]*",
        },
    ),
    (
        110,
        "pop",
        None,
        {
            "command": _command_pattern(
                "USER PASS APOP AUTH CAPA STLS STAT LIST UIDL RETR TOP DELE RSET NOOP QUIT"
            ),
            "response": r"(?m)^(?:\+OK|-ERR)\b[^\r\n]*",
        },
    ),
    (
        69,
        "tftp",
        None,
        {
            "filename": r"\A\x00[\x01\x02]([^\x00]+)\x00",
            "mode": r"\A\x00[\x01\x02][^\x00]+\x00([^\x00]+)\x00",
        },
    ),
]


def _table(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    records = [
        dict(zip(schema.names, (rule_no, *row)))
        for rule_no, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def builtin_label_rules(spark: SparkSession) -> DataFrame:
    """Build a ``label_rules`` table with one rule per protocol."""
    rows = [
        (label, name, "regex", pattern, ports, proto, True)
        for name, label, ports, proto, pattern in PROTOCOL_PATTERNS
    ]
    return _table(spark, "label_rules", rows)


def builtin_field_rules(spark: SparkSession) -> DataFrame:
    """Build a ``field_rules`` table for the text protocols, with the ``mobile`` and ``extra`` groups disabled."""
    rows = [
        (
            label,
            f"{prefix}_{element}",
            pattern,
            True,
            option_group is None,
            option_group,
        )
        for label, prefix, option_group, patterns in FIELD_PATTERNS
        for element, pattern in patterns.items()
    ]
    return _table(spark, "field_rules", rows)
