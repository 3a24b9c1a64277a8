"""Reference protocol decoders that parse payloads sequentially."""

import hashlib
import ipaddress
import re
from contextlib import suppress
from datetime import datetime


class MalformedError(Exception):
    pass


def require(condition):
    if not condition:
        raise MalformedError


class ByteReader:
    def __init__(self, data, position=0, end=None):
        self.data, self.position = data or b"", position
        self.end = len(self.data) if end is None else end

    @property
    def left(self):
        return self.end - self.position

    def take(self, size):
        require(0 <= size <= self.left)
        self.position += size
        return self.data[self.position - size : self.position]

    def rest(self):
        return self.take(self.left)

    def number(self, size, byteorder="big"):
        return int.from_bytes(self.take(size), byteorder)

    def field(self, prefix_size):
        return self.take(self.number(prefix_size))

    def numbers(self, size):
        return [self.number(size) for _ in range(self.left // size)]


def _decode_messages(flow, parser, sequence_column="message_no"):
    for direction, payload in enumerate([flow["spayload"], flow["dpayload"]]):
        with suppress(MalformedError):
            for sequence_no, fields in enumerate(parser(ByteReader(payload)), start=1):
                yield {
                    "flow_id": flow["flow_id"],
                    "direction": direction,
                    sequence_column: sequence_no,
                    **fields,
                }


def decode_modbus(flow):
    def parse_messages(side):
        while True:
            transaction = side.number(2)
            protocol = side.number(2)
            body = side.field(2)
            require(protocol == 0 and 2 <= len(body) <= 254)
            yield dict(
                transaction_no=transaction,
                unit_no=body[0],
                function_code=body[1] % 128,
                is_exception=body[1] > 127,
                data_hex=body[2:].hex(),
            )

    return _decode_messages(flow, parse_messages)


def decode_enip(flow):
    def parse_messages(side):
        while True:
            command, size, session, status, _ = (
                side.number(size, "little") for size in (2, 2, 4, 4, 12)
            )
            yield dict(
                command_code=command,
                session_handle=session,
                status_code=status,
                data_hex=side.take(size).hex(),
            )

    return _decode_messages(flow, parse_messages)


def dnp3_crc(data):
    crc = 0
    for byte in data:
        for bit in range(8):
            crc = crc >> 1 ^ (0xA6BC if (crc ^ byte >> bit) & 1 else 0)
    return (crc ^ 0xFFFF).to_bytes(2, "little")


def decode_dnp3(flow):
    def parse_messages(side):
        while True:
            header = side.take(8)
            require(header[:2] == b"\x05\x64" and header[2] >= 5)
            crc_checks = [side.take(2) == dnp3_crc(header)]
            user_data = b""
            while remaining := header[2] - 5 - len(user_data):
                block = side.take(min(16, remaining))
                crc_checks.append(side.take(2) == dnp3_crc(block))
                user_data += block
            has_app_header = len(user_data) >= 3 and user_data[0] & 0x40
            yield dict(
                source_address=header[6] + 256 * header[7],
                destination_address=header[4] + 256 * header[5],
                function_code=user_data[2] if has_app_header else None,
                object_hex=(
                    user_data[5 if user_data[2] >= 129 else 3 :].hex()
                    if has_app_header
                    else None
                ),
                crc_ok=all(crc_checks),
            )

    return _decode_messages(flow, parse_messages)


def _read_dns_name(reader):
    labels, jumps = [], 0
    while size := reader.number(1):
        if size >= 192:
            reader = ByteReader(reader.data, (size & 63) << 8 | reader.number(1))
            jumps = jumps + 1
            require(jumps <= len(reader.data))
        else:
            require(size < 64)
            labels.append(reader.take(size).decode("latin-1"))
    return ".".join(labels)


# RDATA fields by record type. Each maps to a byte width for integers, or to a reader name otherwise.
_DNS_RDATA_LAYOUTS = {
    1: {"rr_value": "ipv4"},
    2: {"rr_value": "name"},
    5: {"rr_value": "name"},
    6: dict(
        rr_value="name",
        soa_mailbox="name",
        soa_serial=4,
        soa_refresh=4,
        soa_retry=4,
        soa_expire=4,
        soa_minimum=4,
    ),
    12: {"rr_value": "name"},
    15: {"preference": 2, "rr_value": "name"},
    16: {"rr_value": "strings"},
    28: {"rr_value": "ipv6"},
    33: {"preference": 2, "srv_weight": 2, "srv_port": 2, "rr_value": "name"},
}
_DNSSEC_RDATA_LAYOUTS = {
    43: dict(key_tag=2, algorithm_no=1, digest_type=1, material="rest"),
    46: dict(
        type_covered=2,
        algorithm_no=1,
        label_count=1,
        original_ttl=4,
        expiration=4,
        inception=4,
        key_tag=2,
    )
    | dict(other_name="name", material="rest"),
    47: dict(other_name="name", type_bitmap="rest"),
    48: dict(flags=2, key_protocol=1, algorithm_no=1, material="rest"),
    50: dict(
        algorithm_no=1,
        flags=1,
        iterations=2,
        salt="field",
        material="field",
        type_bitmap="rest",
    ),
    51: dict(algorithm_no=1, flags=1, iterations=2, salt="field"),
}


def _parse_dns_rdata(data, layout):
    def read_strings():
        return data.field(1).decode("latin-1") + read_strings() if data.left else ""

    readers = {
        "ipv4": lambda: str(ipaddress.ip_address(data.take(4))),
        "ipv6": lambda: address_text(data.take(16)),
        "name": lambda: _read_dns_name(data),
        "strings": read_strings,
        "field": lambda: data.field(1).hex(),
        "rest": lambda: data.rest().hex(),
    }
    fields = {
        name: readers[spec]() if spec in readers else data.number(spec)
        for name, spec in layout.items()
    }
    require(data.left == 0)
    return fields


def address_text(packed):
    address = ipaddress.ip_address(packed)
    mapped = getattr(address, "ipv4_mapped", None)
    return str(address) if mapped is None else f"::ffff:{mapped}"


def _decode_dns(flow):
    def parse_records(side):
        dns_id, flags, *counts = (side.number(2) for _ in range(6))
        header = dict(
            dns_id=dns_id,
            is_response=flags >> 15 == 1,
            authoritative=flags >> 10 & 1 == 1,
            rcode=flags % 16,
        )
        for section in (
            section for section, count in enumerate(counts) for _ in range(count)
        ):
            record = header | dict(
                rr_section=section, rr_name=_read_dns_name(side), rr_type=side.number(2)
            )
            side.take(2)
            if section:
                record["ttl"], size = side.number(4), len(side.field(2))
                rdata = ByteReader(side.data, side.position - size, side.position)
                if record["rr_type"] in _DNS_RDATA_LAYOUTS:
                    record |= _parse_dns_rdata(
                        rdata, _DNS_RDATA_LAYOUTS[record["rr_type"]]
                    )
                with suppress(MalformedError, KeyError):
                    record |= _parse_dns_rdata(
                        rdata, _DNSSEC_RDATA_LAYOUTS[record["rr_type"]]
                    ) | {"is_dnssec": True}
            yield record | {"target_name": record.get("rr_value")}

    return _decode_messages(flow, parse_records, "record_no")


def _select_columns(records, extra_columns):
    columns = [
        "flow_id",
        "direction",
        "record_no",
        "rr_name",
        "rr_type",
        *extra_columns,
    ]
    return [{name: record.get(name) for name in columns} for record in records]


def decode_dns_records(flow):
    return _select_columns(
        _decode_dns(flow),
        "dns_id is_response authoritative rcode rr_section ttl rr_value".split(),
    )


def decode_dns_details(flow):
    columns = {
        name for rr_type in (6, 15, 33) for name in _DNS_RDATA_LAYOUTS[rr_type]
    } ^ {"rr_value", "target_name"}
    return _select_columns(
        (
            record
            for record in _decode_dns(flow)
            if record["rr_section"] and record["rr_type"] in (6, 15, 33)
        ),
        columns,
    )


def decode_dnssec(flow):
    columns = {name for layout in _DNSSEC_RDATA_LAYOUTS.values() for name in layout}
    return _select_columns(
        (record for record in _decode_dns(flow) if "is_dnssec" in record), columns
    )


def _reassemble_handshake(side):
    records, handshake = ByteReader(side), b""
    while records.left >= 5 and records.take(3)[0] == 22:
        handshake += records.take(min(records.number(2), records.left))
    return ByteReader(handshake)


def _parse_hello(side, message_type):
    with suppress(MalformedError):
        messages = _reassemble_handshake(side)
        require(messages.number(1) == message_type)
        body = ByteReader(messages.field(3))
        hello = {"version": body.number(2), "random": body.take(32), "extensions": []}
        require(len(body.field(1)) <= 32)
        if message_type == 1:
            ciphers = body.field(2)
            require(ciphers and len(ciphers) % 2 == 0 and body.field(1))
            hello["ciphers"] = ByteReader(ciphers).numbers(2)
        else:
            hello.update(cipher=body.number(2), compression=body.number(1))
        extensions = ByteReader(body.field(2) if body.left else b"")
        require(not body.left)
        while extensions.left:
            hello["extensions"].append((extensions.number(2), extensions.field(2)))
        return hello
    return {}


def _read_extension_list(hello, target_type, prefix_size):
    data = next(
        (
            data
            for ext_type, data in hello.get("extensions", [])
            if ext_type == target_type
        ),
        b"",
    )
    return ByteReader(data[prefix_size:][: int.from_bytes(data[:prefix_size], "big")])


def decode_tls_handshakes(flow):
    client = _parse_hello(flow["spayload"], 1)
    server = _parse_hello(flow["dpayload"], 2)
    sni_reader = _read_extension_list(client, 0, 2)
    host_names = []
    with suppress(MalformedError):
        while True:
            name_type, name = sni_reader.number(1), sni_reader.field(2)
            host_names += [name.decode("latin-1")] if name_type == 0 else []
    yield dict(
        flow_id=flow["flow_id"],
        record_version=ByteReader(flow["spayload"], 1).number(2) if client else None,
        client_version=client.get("version"),
        offered_ciphers=client.get("ciphers"),
        server_name=next(iter(host_names), None),
        server_version=server.get("version"),
        server_cipher=server.get("cipher"),
        compression_method=server.get("compression"),
    )


def _md5(text):
    return None if text is None else hashlib.md5(text.encode("latin-1")).hexdigest()


def tls_fingerprints(flow):
    def build_fingerprint(hello, ciphers, *extra_fields):
        fields = [
            ciphers,
            [ext_type for ext_type, _ in hello["extensions"]],
            *extra_fields,
        ]
        without_grease = [
            [n for n in values if not re.fullmatch(r"(.a)\1", f"{n:04x}")]
            for values in fields
        ]
        return ",".join(
            "-".join(map(str, values))
            for values in [[hello["version"]], *without_grease]
        )

    client = _parse_hello(flow["spayload"], 1)
    server = _parse_hello(flow["dpayload"], 2)
    groups = _read_extension_list(client, 10, 2).numbers(2)
    formats = _read_extension_list(client, 11, 1).numbers(1)
    ja3 = (
        build_fingerprint(client, client["ciphers"], groups, formats)
        if client
        else None
    )
    ja3s = build_fingerprint(server, [server["cipher"]]) if server else None
    if client or server:
        yield dict(
            flow_id=flow["flow_id"],
            ja3=ja3,
            ja3_hash=_md5(ja3),
            ja3s=ja3s,
            ja3s_hash=_md5(ja3s),
        )


def _parse_der(data):
    reader, nodes = ByteReader(data), []
    while reader.left:
        tag, size = reader.number(1), reader.number(1)
        content = reader.take(size if size < 128 else reader.number(size - 128))
        nodes.append((tag, _parse_der(content) if tag & 0x20 else content))
    return nodes


def _decode_oid(node):
    septets = re.findall(rb"[\x80-\xff]*[\x00-\x7f]", node[1])
    first, *rest = (
        int("".join(f"{byte & 127:07b}" for byte in group), 2) for group in septets
    )
    return ".".join(
        map(str, [*(divmod(first, 40) if first < 80 else (2, first - 80)), *rest])
    )


def _parse_x509(der):
    short_names = dict(
        zip((f"2.5.4.{n}" for n in (6, 8, 7, 10, 11, 3)), "C ST L O OU CN".split())
    )

    def format_distinguished_name(node):
        pairs = [
            (_decode_oid(attr_type), attr_value)
            for _, rdn in node[1]
            for _, (attr_type, attr_value) in rdn
        ]
        charsets = {12: "utf-8", 28: "utf-32-be", 30: "utf-16-be"}
        return ", ".join(
            f"{short_names.get(oid, oid)}={text.decode(charsets.get(tag, 'latin-1'))}"
            for oid, (tag, text) in pairs
        )

    def parse_timestamp(node):
        text = node[1].decode()
        century = "" if node[0] == 24 else "20" if int(text[:2]) < 50 else "19"
        return datetime.strptime(century + text, "%Y%m%d%H%M%SZ")

    ((cert_tag, ((tbs_tag, tbs_cert), algorithm, signature)),) = _parse_der(der)
    require(cert_tag == tbs_tag == 0x30)
    version = tbs_cert.pop(0)[1][0][1][0] + 1 if tbs_cert[0][0] == 0xA0 else 1
    (_, key_type), (_, key) = tbs_cert[5][1]
    key_bits = 256 if key_type[1:] == [(6, bytes.fromhex("2a8648ce3d030107"))] else None
    if _decode_oid(key_type[0]) == "1.2.840.113549.1.1.1":
        key_bits = len(f"{int(_parse_der(key[1:])[0][1][0][1].hex(), 16):b}")
    return dict(
        cert_version=version,
        serial_no=tbs_cert[0][1].hex().lstrip("0") or "0",
        issuer=format_distinguished_name(tbs_cert[2]),
        subject=format_distinguished_name(tbs_cert[4]),
        not_before=parse_timestamp(tbs_cert[3][1][0]),
        not_after=parse_timestamp(tbs_cert[3][1][1]),
        key_algorithm=_decode_oid(key_type[0]),
        key_bits=key_bits,
        signature_algorithm=_decode_oid(algorithm[1][0]),
        signature_hex=signature[1][1:].hex(),
        extension_oids=(
            [_decode_oid(ext[1][0]) for ext in tbs_cert[-1][1][0][1]]
            if tbs_cert[-1][0] == 0xA3
            else []
        ),
    )


def _iter_certificate_chain(flow):
    messages = _reassemble_handshake(flow["dpayload"])
    with suppress(MalformedError):
        while messages.number(1) != 11:
            messages.field(3)
        body = ByteReader(messages.take(min(messages.number(3), messages.left)))
        chain = ByteReader(body.take(min(body.number(3), body.left)))
        for cert_no, der in enumerate(iter(lambda: chain.field(3), None), start=1):
            yield dict(
                flow_id=flow["flow_id"],
                cert_no=cert_no,
                cert_sha1=hashlib.sha1(der).hexdigest(),
            ), der


def decode_tls_certificates(flow):
    columns = "cert_version serial_no issuer subject not_before not_after key_algorithm key_bits signature_algorithm"
    for certificate, der in _iter_certificate_chain(flow):
        fields = dict.fromkeys([*columns.split(), "signature_hex", "extension_oids"])
        with suppress(MalformedError, ValueError, IndexError, TypeError):
            fields = _parse_x509(der)
        yield certificate | fields


def decode_tls_extensions(flow):
    for (certificate, der), fields in zip(
        _iter_certificate_chain(flow), decode_tls_certificates(flow)
    ):
        extensions = (
            _parse_der(der)[0][1][0][1][-1][1][0][1] if fields["extension_oids"] else []
        )
        for ext_no, (_, (oid, *critical_flag, (_, value))) in enumerate(
            extensions, start=1
        ):
            row = dict(
                ext_no=ext_no,
                extension_oid=_decode_oid(oid),
                value_hex=value.hex(),
                dns_names=None,
                is_ca=None,
            )
            with suppress(MalformedError, ValueError):
                ((tag, members),) = _parse_der(value)
                require(tag == 0x30)
                if _decode_oid(oid) == "2.5.29.17":
                    row["dns_names"] = [
                        name.decode("latin-1") for tag, name in members if tag == 0x82
                    ]
                if _decode_oid(oid) == "2.5.29.19":
                    row["is_ca"] = any(
                        tag == 1 and content != b"\0" for tag, content in members
                    )
            yield certificate | row | {
                "is_critical": critical_flag not in ([], [(1, b"\0")])
            }


def _parse_ssh_payload(side):
    lines = (side or b"").split(b"\n")
    banner_index = next(
        (n for n, line in enumerate(lines[:-1]) if line.startswith(b"SSH-")), None
    )
    if banner_index is None:
        return None, None, {}
    packets = ByteReader(b"\n".join(lines[banner_index + 1 :]))
    messages = {}
    name_lists = None
    with suppress(MalformedError):
        while 21 not in messages:
            packet = ByteReader(packets.field(4))
            padding = packet.number(1)
            message = ByteReader(packet.take(packet.left - padding))
            messages.setdefault(message.number(1), message)
    with suppress(MalformedError, KeyError):
        messages[20].take(16)
        name_lists = [messages[20].field(4).decode("latin-1") for _ in range(10)]
    return lines[banner_index].rstrip(b"\r").decode("latin-1"), name_lists, messages


def decode_ssh(flow):
    (client_banner, client, _), (server_banner, server, replies) = map(
        _parse_ssh_payload, [flow["spayload"], flow["dpayload"]]
    )
    row = dict(
        flow_id=flow["flow_id"],
        client_banner=client_banner,
        server_banner=server_banner,
        host_key=None,
    )
    for name, n in dict(
        kex=0, host_key_algorithm=1, cipher=2, mac=4, compression_method=6
    ).items():
        common_algorithms = (
            [
                algorithm
                for algorithm in client[n].split(",")
                if algorithm and algorithm in server[n].split(",")
            ]
            if client and server
            else []
        )
        row[name] = next(iter(common_algorithms), None)
    with suppress(MalformedError, KeyError):
        row["host_key"] = (replies.get(33) or replies[31]).field(4).hex()
    row["client_algorithms"] = client and ";".join(client[n] for n in (0, 2, 4, 6))
    row["server_algorithms"] = server and ";".join(server[n] for n in (0, 3, 5, 7))
    yield row | dict(
        hassh=_md5(row["client_algorithms"]),
        server_hassh=_md5(row["server_algorithms"]),
    )


def _unfold_lines(lines):
    unfolded = []
    for line in lines:
        if unfolded and line[:1] in (" ", "\t"):
            unfolded[-1] += line
        else:
            unfolded.append(line)
    return unfolded


def _parse_mails(flow):
    mails = []
    envelope = dict(sender=None, declared_size=None, recipients=[])
    mail = None
    for line in (flow["spayload"] or b"").decode("latin-1").split("\r\n")[:-1]:
        addresses = re.findall("<([^>]*)>", line)[:1]
        if mail and not mail["is_complete"]:
            mail["is_complete"] = line == "."
            mail["lines"] += [] if line == "." else [line]
        elif line.lower() == "data":
            mail = dict(
                envelope,
                flow_id=flow["flow_id"],
                message_no=len(mails) + 1,
                lines=[],
                is_complete=False,
            )
            mails.append(mail)
        elif line.lower().startswith("mail from:"):
            size = re.search(r"(?i) SIZE=(\d+)", line)
            envelope = dict(
                sender=next(iter(addresses), None),
                declared_size=size and int(size[1]),
                recipients=[],
            )
        elif line.lower().startswith("rcpt to:"):
            envelope["recipients"] = envelope["recipients"] + addresses
    return mails


def decode_mail_messages(flow):
    for mail in _parse_mails(flow):
        lines = [*mail.pop("lines"), ""]
        pairs = [
            line.split(":", 1)
            for line in _unfold_lines(lines[: lines.index("")])
            if ":" in line
        ]
        headers = [
            dict(header_name=name, header_value=value.strip(" \t"))
            for name, value in pairs
            if name[:4].lower() != "dkim"
        ]
        subject = next(
            (
                header["header_value"]
                for header in headers
                if header["header_name"].lower() == "subject"
            ),
            None,
        )
        yield mail | dict(headers=headers, subject=subject)


def extract_mail_links(flow):
    for mail in _parse_mails(flow):
        filenames, urls = [], []
        for line in _unfold_lines(mail["lines"]):
            urls += re.findall(r"https?://[!#-;=?-~]+", line)
            if (
                line.lower().startswith("content-disposition:")
                and "filename=" in line.lower()
            ):
                text = line[line.lower().index("filename=") + 9 :]
                filenames.append(
                    text.split('"')[1]
                    if text.startswith('"')
                    else re.split("[; \t]", text)[0]
                )
        yield dict(
            flow_id=mail["flow_id"],
            message_no=mail["message_no"],
            filenames=filenames,
            urls=urls,
        )
