"""Reference pcap reader and flow meter that process packets sequentially."""

import math
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime, timedelta

from tests.brute_force.wire import MalformedError, ByteReader, address_text, require


def _decode_frame(frame):
    frame.take(12)
    ether_type, vlan = frame.number(2), 0
    if ether_type == 0x8100:
        vlan = frame.number(2) % 4096
        ether_type = frame.number(2)
    require(ether_type in (0x0800, 0x86DD))
    if ether_type == 0x0800:
        header = frame.take(20)
        header += frame.take(header[0] % 16 * 4 - 20)
        require(header[0] // 16 == 4 and header[6] % 32 == header[7] == 0)
        ip_bytes = header[2] * 256 + header[3]
        proto = header[9]
        addresses = (header[12:16], header[16:20])
    else:
        header = frame.take(40)
        require(header[0] // 16 == 6)
        ip_bytes = header[4] * 256 + header[5] + 40
        proto = header[6]
        addresses = (header[8:24], header[24:])
    body = ByteReader(frame.take(min(frame.left, ip_bytes - len(header))))
    sport, dport = (body.number(2), body.number(2)) if proto in (6, 17) else (0, 0)
    flags = None
    if proto == 6:
        *_, data_offset_byte, flags = body.take(10)
        body.take(6)
        body.take(data_offset_byte // 16 * 4 - 20)
    elif proto == 17:
        body.take(4)
    saddr, daddr = map(address_text, addresses)
    endpoints = dict(
        vlan=vlan, proto=proto, saddr=saddr, sport=sport, daddr=daddr, dport=dport
    )
    return endpoints | dict(ip_bytes=ip_bytes, tcp_flags=flags, payload=body.rest())


def read_capture(file):
    reader = ByteReader(file["pcap"])
    byte_order = "big" if file["pcap"][:1] == b"\xa1" else "little"
    with suppress(MalformedError):
        magic, *_, link_type = (reader.number(4, byte_order) for _ in range(6))
        require(magic in (0xA1B2C3D4, 0xA1B23C4D) and link_type == 1)
        for frame_no in range(1, len(file["pcap"])):
            seconds, fraction, captured_length, _ = (
                reader.number(4, byte_order) for _ in range(4)
            )
            frame = ByteReader(reader.take(captured_length))
            ts = datetime(1970, 1, 1) + timedelta(
                0, seconds, fraction // (1000 if magic == 0xA1B23C4D else 1)
            )
            with suppress(MalformedError):
                yield dict(
                    file_id=file["file_id"],
                    frame_no=frame_no,
                    sid=file["sid"],
                    ts=ts,
                    **_decode_frame(frame),
                )


def entropy(data):
    bits = -sum(
        count / len(data) * math.log2(count / len(data))
        for count in Counter(data).values()
    )
    return min(255, math.floor(32 * bits + 1e-9))


def split_into_flows(packets, idle=300, active=1800):
    """Yield each flow's packets, with ``flags`` and ``direction`` added, and whether its segment has a later flow."""
    segments_by_key = defaultdict(list)
    for packet in sorted(
        packets, key=lambda packet: (packet["ts"], packet["packet_id"])
    ):
        packet = dict(
            packet, flags=(packet["tcp_flags"] or 0) if packet["proto"] == 6 else 0
        )
        packet["sender"] = packet["saddr"], packet["sport"]
        endpoints = frozenset([packet["sender"], (packet["daddr"], packet["dport"])])
        segments = segments_by_key[
            packet["sid"], packet["vlan"], packet["proto"], endpoints
        ]
        if (
            not segments
            or packet["ts"] - segments[-1][-1]["ts"] > timedelta(seconds=idle)
            or packet["flags"] & 18 == 2
            and any(prior_packet["flags"] & 5 for prior_packet in segments[-1])
        ):
            segments.append([])
        segments[-1].append(packet)
    for segment in (
        segment for segments in segments_by_key.values() for segment in segments
    ):
        periods = defaultdict(list)
        for packet in segment:
            periods[
                (packet["ts"] - segment[0]["ts"]) // timedelta(seconds=active)
            ].append(packet)
        for period, flow in periods.items():
            yield [
                dict(packet, direction=int(packet["sender"] != flow[0]["sender"]))
                for packet in flow
            ], period < max(periods)


def meter(packets, idle=300, active=1800, payload_bytes=2048, live=False):
    def format_tcp_flags(subset):
        return "".join(
            letter
            for bit, letter in enumerate("FSRPAUEC")
            if any(packet["flags"] >> bit & 1 for packet in subset)
        )

    capture_end_times = {
        packet["sid"]: packet["ts"]
        for packet in sorted(packets, key=lambda packet: packet["ts"])
    }
    for flow, has_continuation in split_into_flows(packets, idle, active):
        record = {
            name: flow[0][name]
            for name in "sid vlan proto saddr sport daddr dport".split()
        }
        record.update(
            first_packet_id=flow[0]["packet_id"],
            stime=flow[0]["ts"],
            ltime=flow[-1]["ts"],
        )
        for direction, prefix in enumerate("sd"):
            sent = [packet for packet in flow if packet["direction"] == direction]
            payload = b"".join(packet["payload"] or b"" for packet in sent)
            metrics = dict(
                pkts=len(sent),
                bytes=sum(packet["ip_bytes"] for packet in sent),
                data=len(payload),
                entropy=entropy(payload[:payload_bytes]),
                itcp=format_tcp_flags(sent[:1]),
                utcp=format_tcp_flags(sent[1:]),
                iat=(
                    (sent[-1]["ts"] - sent[0]["ts"])
                    // timedelta(milliseconds=len(sent) - 1)
                    if len(sent) > 1
                    else 0
                ),
            )
            record.update({prefix + name: value for name, value in metrics.items()})
        payload_directions = [
            packet["direction"] for packet in flow if packet["payload"]
        ][:8]
        end_reasons = dict(
            close=any(packet["flags"] & 5 for packet in flow),
            active=has_continuation,
            idle=live
            or capture_end_times[record["sid"]] - record["ltime"]
            > timedelta(seconds=idle),
            eof=True,
        )
        record["spd"] = (
            f"{sum(bit << position for position, bit in enumerate(payload_directions)):02x}"
        )
        yield record | {
            "reason": next(reason for reason, applies in end_reasons.items() if applies)
        }
