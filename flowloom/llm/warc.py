"""Read and write WARC archives as a table of bounded payload chunks, keyed by record ID and chunk number.

Neither the writer nor the reader buffers a whole record or archive. Tasks stream their own files
through PyArrow filesystems, which read credentials from the executor environment.
"""

from __future__ import annotations

import functools
import gzip
import io
import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    sequence,
    sha1,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowloom.llm.warc_format import (
    RECORD_END,
    REVISIT,
    read_record_chunks,
    build_record_headers,
)
from flowloom.operators.scaling import LookupTable
from flowloom.sources.storage import Storage, arrow_location, escape_glob
from flowloom.sources.tables import materialize

CHUNK_BYTES = 64 * 2**10
ARCHIVE_BYTES = 2**30
BATCH_BYTES = 16 * 2**20
BATCH_ROWS = 1024
GZIP_LEVEL = 3

CHUNK_SCHEMA = """
    archive string, record_id string, chunk_no long, is_last boolean, data binary,
    bytes_so_far long, digest_so_far string,
    record_type string, url string, page_id string, refers_to_record string, fault string
"""
_ARCHIVE_SCHEMA = "name string, records long, bytes long"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
) -> DataFrame:
    """Write one record per row to ``.warc.gz`` files in a new folder and return (name, records, bytes) per file.

    The payload is UTF-8 text or bytes; null is treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the minimum page ID becomes the response record,
    and the others become revisit records that reference it and have no payload. Null IDs sort last, and
    ties are broken by URL. A null URL is written as ``about:blank``. Rows that match on all three
    columns produce duplicates of the same record. No other column is read.

    Each record is a separate gzip member, and files roll over once they reach ``archive_bytes``. Files
    are hidden until all tasks have finished, and those from failed attempts stay hidden. Empty input
    creates a folder with no archives.
    """
    storage = Storage(pages.sparkSession)
    folder = storage.qualify(folder)
    if storage.exists(folder):
        raise FileExistsError(folder)
    normalized = pages.select(
        col(page_id).cast("long").alias("page_id"),
        col(url).cast("binary").alias("url"),
        coalesce(col(payload).cast("binary"), lit(b"")).alias("payload"),
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write = functools.partial(
        _write_temp_archives, folder=folder, date=date, archive_bytes=archive_bytes
    )
    staged = materialize(
        _split_into_chunks(
            _mark_revisits(normalized, min_revisit_bytes), chunk_bytes
        ).mapInArrow(write, _ARCHIVE_SCHEMA)
    )
    archives = materialize(
        staged.mapInArrow(functools.partial(_publish, folder=folder), _ARCHIVE_SCHEMA)
    )
    storage.write_text(f"{folder}/_SUCCESS", "")
    return archives


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add each record's digest, size and name, plus the referenced ``original`` for revisit records."""
    # SHA-1 collisions can be crafted, so payloads are also compared on a second hash.
    digests = {
        "sha1": unhex(sha1("payload")),
        "check": xxhash64("payload"),
        "size": length("payload"),
    }
    record_hash = unhex(
        sha1(
            concat(
                "sha1",
                expr("binary(concat_ws(' ', ifnull(string(page_id), ''), hex(url)))"),
            )
        )
    )
    records = pages.withColumns(digests).withColumn("name", record_hash)
    first_record = F.min(
        struct(isnull("page_id").alias("is_unnumbered"), "page_id", "url", "name")
    )
    groups = records.groupBy(*digests).agg(
        first_record.alias("original"), count("*").alias("rows")
    )
    originals = LookupTable.of(
        groups.where(when(col("rows") > 1, col("size") >= min_bytes)).drop("rows")
    )
    joined = originals.join_to(records, list(digests), "left")
    return joined.withColumn(
        "original", when(col("original.name") != col("name"), col("original"))
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each record into ordered (record, chunk_no, is_last, data) rows. A revisit has one empty chunk."""
    stored_bytes = when(col("original").isNull(), col("size")).otherwise(0)
    last_chunk_no = greatest(ceil(stored_bytes / chunk_bytes) - 1, lit(0)).cast("int")
    return records.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    ).select(
        struct("name", "page_id", "url", "sha1", "size", "original").alias("record"),
        "chunk_no",
        (col("chunk_no") == last_chunk_no).alias("is_last"),
        substring(
            "payload",
            col("chunk_no") * chunk_bytes + 1,
            least(stored_bytes, lit(chunk_bytes)),
        ).alias("data"),
    )


def _write_temp_archives(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = arrow_location(folder)
    chunks = (
        chunk
        for batch in batches
        for start in range(0, len(batch), 64)
        for chunk in batch.slice(start, 64).to_pylist()
    )
    for first_chunk in chunks:
        name = f"{uuid.uuid4().hex}.warc.gz"
        num_records = 0
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/_{name}.draft", buffer_size=2**20
        ) as archive:
            for chunk in itertools.chain([first_chunk], chunks):
                if chunk["chunk_no"] == 0:
                    compressor = zlib.compressobj(GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
                    archive.write(
                        compressor.compress(build_record_headers(chunk["record"], date))
                    )
                archive.write(compressor.compress(chunk["data"]))
                if chunk["is_last"]:
                    archive.write(compressor.compress(RECORD_END) + compressor.flush())
                    num_records += 1
                    if archive.tell() >= archive_bytes:
                        break
            size = archive.tell()
        yield pa.record_batch(
            {"name": [name], "records": [num_records], "bytes": [size]}
        )


def _publish(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Rename temporary files from successful task attempts to their final names. This is idempotent."""
    fs, path = arrow_location(folder)
    for batch in batches:
        for name in batch["name"].to_pylist():
            try:
                fs.move(f"{path}/_{name}.draft", f"{path}/{name}")
            except OSError:
                if not fs.get_file_info(f"{path}/{name}").is_file:
                    raise
        yield batch


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder into a DataFrame with :data:`CHUNK_SCHEMA`.

    Each record's payload, excluding HTTP headers, is split into chunks of at most ``chunk_bytes``; an
    empty payload yields one empty chunk. ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) are
    cumulative, so the last chunk's values cover the whole payload. The last chunk has a ``fault`` if
    the digest differs from the declared one. A truncated or malformed archive yields its readable
    chunks, followed by a row with only ``archive`` and ``fault`` set.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))
    batch_rows = min(max(BATCH_BYTES // chunk_bytes, 1), BATCH_ROWS)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for rows in itertools.batched(
            _read_archive_chunks(paths, chunk_bytes), batch_rows
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        reader.load(escape_glob(folder))
        .select("path")
        .mapInArrow(read_partition, CHUNK_SCHEMA)
    )


def _read_archive_chunks(archives: Iterable[str], chunk_bytes: int) -> Iterator[dict]:
    for archive in archives:
        fs, path = arrow_location(archive)
        with io.BufferedReader(
            fs.open_input_stream(path, compression=None), 2**20
        ) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw, mode="rb") if path.endswith(".gz") else raw
            )
            try:
                for chunk in read_record_chunks(stream, chunk_bytes):
                    yield chunk | {"archive": archive}
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                yield {"archive": archive, "fault": str(error)}


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per complete record in a chunk table, without reassembling payloads.

    A revisit takes ``payload_bytes`` and ``payload_digest`` from the referenced record, along with its
    page ID as ``refers_to``. All three are null if the referenced record is missing from the table.
    """
    records = materialize(
        chunks.where("is_last").selectExpr(
            "try_cast(page_id AS long) AS page_id",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
            *["record_type", "record_id", "refers_to_record", "url", "fault"],
        )
    )
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    stored = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    candidates = stored.selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    referenced_ids = revisits.select("refers_to_record").distinct()
    originals = LookupTable.of(
        candidates.dropDuplicates(["refers_to_record"]).join(
            referenced_ids, "refers_to_record"
        )
    )
    return stored.unionByName(
        originals.join_to(revisits, ["refers_to_record"], "left"),
        allowMissingColumns=True,
    )
