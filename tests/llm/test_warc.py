"""Tests for lossless WARC round trips and byte-range reads. The pages, including malformed URLs, are synthetic."""

import base64
import gzip
import hashlib
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import generate_text, table
from wakeline.llm import warc

RNG = Random(13)
HTML = [
    None,
    "",
    "é\r\n\r\nWARC/1.1\r\n",
    *["same"] * 9,
    generate_text(RNG, 400_000),
    *(generate_text(RNG, 99) for _ in range(20)),
]
PAGES = [
    {"page_id": n, "url": f"http://site.test/{n}" if n else None, "html": html}
    for n, html in enumerate(HTML)
]
PAGES += [
    {"page_id": None, "url": "http://site.test/a b\r\nWARC-Type: x", "html": "same"},
    PAGES[11],
    PAGES[3],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    return archive_dir, warc.write_archive(
        table(spark, "pages", PAGES, clashing=True).coalesce(2),
        str(archive_dir),
        file_bytes=3000,
    )


def test_payloads_round_trip_and_are_deduplicated(archive):
    archive_dir, index = archive
    records = warc.resolve_revisits(
        warc.read_records(index, str(archive_dir), max_read=1000)
    ).collect()
    expected = []
    for page in PAGES:
        payload = (page["html"] or "").encode()
        refers_to = {0: 1, **dict.fromkeys(range(3, 11), 11)}.get(page["page_id"])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page["page_id"],
                "revisit" if refers_to else "response",
                refers_to,
                digest,
                len(payload),
                payload,
            )
        )
    actual = [(row.page_id, *row[2:6], bytes(row.payload)) for row in records]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_files_are_valid_warc_and_index_covers_all_bytes(archive):
    archive_dir, index = archive
    entries = index.orderBy("file", "offset").collect()
    files = {
        path.name: path.read_bytes() for path in (archive_dir / "records").iterdir()
    }
    assert len(files) > 2 and sum(map(len, files.values())) == sum(
        entry.length for entry in entries
    )
    for entry in entries:
        header, _, body = gzip.decompress(
            files[entry.file][entry.offset : entry.offset + entry.length]
        ).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (fields["WARC-Type"], fields["WARC-Target-URI"]) == (
            entry.record_type,
            entry.url,
        )
        assert ("WARC-Refers-To" in fields) == (entry.record_type == "revisit")


def test_reads_only_selected_byte_ranges(spark, tmp_path):
    index = warc.write_archive(
        table(spark, "pages", PAGES[:20]).coalesce(1),
        str(tmp_path),
        min_revisit_bytes=5,
    )
    assert index.filter("record_type = 'revisit'").isEmpty()
    # Zero out all other records to verify that they aren't parsed.
    [path], selected_df = (tmp_path / "records").iterdir(), index.filter(
        "page_id IN (2, 14, 15)"
    )
    original = path.read_bytes()
    corrupted = bytearray(path.stat().st_size)
    for entry in selected_df.collect():
        corrupted[entry.offset : entry.offset + entry.length] = original[
            entry.offset : entry.offset + entry.length
        ]
    path.write_bytes(corrupted)
    assert {
        row.page_id: row.payload.decode()
        for row in warc.read_records(selected_df, str(tmp_path)).collect()
    } == {n: HTML[n] for n in (2, 14, 15)}


def test_coalesces_nearby_byte_ranges():
    offsets = np.array([0, 10, 25, 50, 60, 0])
    lengths = np.array([10, 10, 5, 10, 90, 5])
    reads = list(
        warc.coalesce_ranges([*"aaaaab"], offsets, lengths, max_gap=5, max_read=40)
    )
    assert reads == [
        ("a", slice(0, 3)),
        ("a", slice(3, 4)),
        ("a", slice(4, 5)),
        ("b", slice(5, 6)),
    ]
