"""Test that WARC files round-trip losslessly and are valid for other readers. The pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re
import tracemalloc
import zlib

import pytest

from flowloom.llm import queries
from flowloom.llm.warc import list_records, read_chunks, write_archives
from flowloom.llm.warc_format import read_record_chunks
from tests.llm.support import table, with_conflicting_columns
from tests.support import NO_BROADCAST_CONF, assert_same_rows, data_dir, read_table

LISTING_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
LARGE_PAYLOAD = random.Random(0).randbytes(150_000).hex() + "é"
PAGES = [
    (7, "http://a.test/", "<p>same</p>"),
    (3, "http://a.test/\r\nWARC-Type: forged", "<p>same</p>"),
    (None, "http://a.test/é", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://b.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (6, "http://b.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (8, "http://c.test/", LARGE_PAYLOAD),
    (9, "http://c.test/", LARGE_PAYLOAD),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def brute_force_warc_records(pages, min_bytes):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, text in pages
            if (text or "") == (html or "") and other_id is not None
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_bytes
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        yield dict(
            zip(
                LISTING_COLUMNS, (page_id, len(payload), digest(payload), *type_and_ref)
            )
        )


def test_matches_brute_force_on_sample_data(spark):
    pages = [tuple(row.values()) for row in read_table(data_dir(), "pages")]
    assert_same_rows(
        queries.archived_pages(spark, data_dir()).select(LISTING_COLUMNS),
        brute_force_warc_records(pages, 0),
    )


@pytest.mark.parametrize("min_bytes, settings", [(0, {}), (12, NO_BROADCAST_CONF)])
def test_edge_case_pages_round_trip(spark, configure, tmp_path, min_bytes, settings):
    configure(settings)
    output_dir = f"{tmp_path}/a b%20[1]"
    pages_df = with_conflicting_columns(table(spark, "pages", PAGES)).coalesce(2)
    archives = write_archives(
        pages_df, output_dir, min_bytes, chunk_bytes=999, archive_bytes=700
    ).collect()
    assert len(archives) > 2 and sum(row.records for row in archives) == len(PAGES)
    chunks_df = read_chunks(spark, output_dir, chunk_bytes=4096)
    assert_same_rows(
        list_records(chunks_df).select(LISTING_COLUMNS),
        brute_force_warc_records(PAGES, min_bytes),
    )

    payload = b""
    for chunk in chunks_df.filter("page_id = '8'").orderBy("chunk_no").collect():
        payload += chunk.data
        assert len(chunk.data) <= 4096 and not chunk.fault
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload),
            digest(payload),
        )
    assert payload.decode() == LARGE_PAYLOAD
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_each_record_is_one_well_formed_gzip_member(spark, tmp_path):
    write_archives(table(spark, "pages", PAGES), f"{tmp_path}/out", chunk_bytes=999)
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    record_count = 0
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        fields = dict(
            line.split(": ", 1) for line in header.decode("ascii").split("\r\n")[1:]
        )
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert fields["WARC-Type"] == (
            "revisit" if "WARC-Refers-To" in fields else "response"
        )
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        remaining = decompressor.unused_data
        record_count = record_count + 1
    assert record_count == len(PAGES)


def test_reads_third_party_archives_and_flags_corruption(spark, tmp_path):
    def build_record(payload, digest_input):
        header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Payload-Digest: sha1:{digest(digest_input)}\r\n"
        return (
            f"{header}content-length: {len(payload)}\r\n\r\n".encode()
            + payload
            + b"\r\n\r\n"
        )

    # Every file except the first is deliberately corrupted.
    valid_record = build_record(b"hello", b"hello")
    files = {
        "good.warc.gz": gzip.compress(valid_record * 2),
        "forged.warc": build_record(b"hello", b"other"),
        "cut.warc": valid_record + valid_record[:-6],
        "torn.warc.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:30],
        "text.warc": b"no archive",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    chunks = read_chunks(spark, str(tmp_path)).collect()
    assert {
        chunk.archive.rpartition("/")[2] for chunk in chunks if chunk.fault
    } == files.keys() - {"good.warc.gz"}
    assert [(chunk.record_type, chunk.data) for chunk in chunks if not chunk.fault] == [
        ("resource", b"hello")
    ] * 4


def test_reader_streams_large_record_with_bounded_memory():
    size = 50 * 2**20
    compressed = gzip.compress(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size + bytes(size), 1
    )
    tracemalloc.start()
    bytes_read = sum(
        len(chunk["data"])
        for chunk in read_record_chunks(
            gzip.GzipFile(fileobj=io.BytesIO(compressed)), 2**16
        )
    )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < size / 20
