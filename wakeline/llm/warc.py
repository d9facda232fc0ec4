"""Read and write indexed web archives (WARC 1.1), fetching records by byte range instead of scanning files.

Each record is a separate gzip member. Tasks access files through `pyarrow.fs`, so the folder can be on a shared
mount, HDFS or an object store. Each task attempt writes to unique file names and only the committed attempt is
indexed, so losing an executor leaves at worst an orphaned file.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.files import resolve_filesystem
from wakeline.llm.words import clean_text, text_slices
from wakeline.operators.joins import lookup_join
from wakeline.sources.files import Folder
from wakeline.sources.scratch import materialize

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_GZIP_WBITS = 31


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to `folder/records` and an index to `folder/index` (must not exist). Return the index.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are deduplicated: the page with the
    largest id becomes the response record and the rest become revisits. Finding duplicates shuffles only digests.

    Null HTML becomes an empty payload. A null URL is stored as `about:blank`; spaces and control characters in URLs are
    percent-encoded. Pages with a null id and duplicate rows of a response are always written as responses. Pages are
    never split across records. Empty input produces an empty index and no record files. Other columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    records_uri = target / "records"
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = clean_text(html_col).cast("binary")
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.make_valid_utf8(F.col(url_col).cast("string")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicate_payloads = materialize(
        rows.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("page_id").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    original = F.when(
        F.col("page_id") < F.col("original.page_id"), F.col("original")
    ).alias("original")
    records = lookup_join(
        rows, duplicate_payloads, ["content"], "left", spread_by=["page_id"]
    )
    records = records.select("page_id", "url", "payload", original)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iter = (
            row
            for batch in batches
            for row_slice in text_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        for entries in _write_files(row_iter, records_uri, warc_date, file_bytes):
            yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)

    records.mapInArrow(write_partition, _schema_to_ddl(INDEX_SCHEMA)).write.parquet(
        target / "index"
    )
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's `page_id`, `url`, `record_type`, `payload_digest`, `file`, `offset`, `length`."""
    return spark.read.schema(_schema_to_ddl(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_records(
    index_rows: DataFrame,
    folder: str,
    *,
    max_gap: int = 1 << 16,
    max_read: int = 1 << 22,
) -> DataFrame:
    """Read and parse the records referenced by `index_rows`, which can be any rows of the index.

    Byte ranges are sorted, and those at most `max_gap` bytes apart are coalesced into reads of up to `max_read` bytes
    (or one record, if longer). Response digests are recomputed, and a mismatch with the declared digest fails the job.
    Revisits have a null `payload`; see `resolve_revisits`. Duplicate index rows produce duplicate records.
    """
    records_uri = Folder(index_rows.sparkSession, folder) / "records"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(records_uri)
        for batch in batches:
            offsets, lengths = batch["offset"].to_numpy(), batch["length"].to_numpy()
            for file_name, row_slice in coalesce_ranges(
                batch["file"].to_pylist(), offsets, lengths, max_gap, max_read
            ):
                read_start, ends = (
                    int(offsets[row_slice.start]),
                    offsets[row_slice] + lengths[row_slice],
                )
                with filesystem.open_input_file(f"{root}/{file_name}") as file:
                    data = memoryview(
                        file.read_at(int(ends.max()) - read_start, read_start)
                    )
                members = (
                    data[start - read_start : end - read_start]
                    for start, end in zip(offsets[row_slice], ends)
                )
                yield pa.RecordBatch.from_pylist(
                    [_parse_record(member) for member in members], RECORD_SCHEMA
                )

    # Fix the partition count: AQE would size partitions by the small index rows, not by the records they reference.
    num_partitions = int(
        index_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        index_rows.select("file", "offset", "length")
        .dropna()
        .repartition(num_partitions, "file", F.floor(F.col("offset") / max_read))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, _schema_to_ddl(RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's `payload_bytes`, and `payload` if that column exists, from the response it references.

    The values stay null if that response is not in `records`.
    """
    records = materialize(records)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    join_keys = ["refers_to", "payload_digest"]
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.filter(is_revisit).drop(*payload_cols)
    originals = records.filter(~is_revisit).select(
        F.col("page_id").alias("refers_to"), "payload_digest", *payload_cols
    )
    originals = originals.join(
        revisits.select(join_keys).distinct(), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    return records.filter(~is_revisit).unionByName(
        lookup_join(revisits, originals, join_keys, "left", spread_by=["page_id"])
    )


def coalesce_ranges(
    files: list[str],
    offsets: np.ndarray,
    lengths: np.ndarray,
    max_gap: int,
    max_read: int,
) -> Iterator[tuple[str, slice]]:
    """Coalesce byte ranges, already sorted by file and offset, and yield a file name and row slice per read."""
    starts = offsets.tolist()
    ends = (offsets + lengths).tolist()
    first_row = 0
    for row in range(1, len(files) + 1):
        if (
            row == len(files)
            or files[row] != files[first_row]
            or starts[row] - ends[row - 1] > max_gap
            or ends[row] - starts[first_row] > max_read
        ):
            yield files[first_row], slice(first_row, row)
            first_row = row


def _schema_to_ddl(schema: pa.Schema) -> str:
    return ", ".join(
        f"{field.name} {'bigint' if field.type == pa.int64() else field.type}"
        for field in schema
    )


def _write_files(
    rows: Iterator[dict], records_uri: str, warc_date: str, file_bytes: int
) -> Iterator[list[dict]]:
    """Write the rows to WARC files of about `file_bytes` each, and yield their index entries in batches."""
    filesystem, root = resolve_filesystem(records_uri)
    row = next(rows, None)
    while row:
        filesystem.create_dir(root)
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        entries = []
        offset = 0
        with filesystem.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=1 << 20
        ) as file:
            while row and offset < file_bytes:
                member, entry = _format_record(row, warc_date)
                file.write(member)
                entries.append(
                    entry | {"file": file_name, "offset": offset, "length": len(member)}
                )
                offset, row = offset + len(member), next(rows, None)
                if len(entries) == 10_000:
                    yield entries
                    entries = []
        yield entries


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url, safe="!#$%&'()*+,/:;=?@[]") if url else "about:blank"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_record(row: dict, warc_date: str) -> tuple[bytes, dict]:
    page_id = row["page_id"]
    payload = row["payload"]
    original = row["original"]
    digest = _digest(payload)
    url = _target_uri(row["url"])
    record_type = "revisit" if original else "response"
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "WARC/1.1\r\n" + "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    member = zlib.compress(
        b"%b\r\n%b\r\n\r\n" % (header.encode(), block), 3, _GZIP_WBITS
    )
    return member, {
        "page_id": page_id,
        "url": url,
        "record_type": record_type,
        "payload_digest": digest,
    }


def _parse_record(member: memoryview) -> dict:
    header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[body.index(b"\r\n\r\n") + 4 : int(fields["Content-Length"])]
        if _digest(payload) != digest:
            raise ValueError(
                f"The payload of {fields['WARC-Record-ID']} doesn't match its digest"
            )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }
