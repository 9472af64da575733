"""Test lossless WARC round trips and reading of third-party archives, including corrupt ones."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from email.parser import BytesHeaderParser

import pytest
from pyspark.sql import functions as F

from subtally.llm.binary_files import open_file, scan_files
from subtally.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from subtally.llm.warc_format import (
    FormatError,
    format_record,
    gzip_member,
    parse_records,
    parse_response,
)
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_documents, random_words

CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


@pytest.mark.parametrize(("compress", "whole_bytes"), [(True, 0), (False, 1 << 20)])
def test_round_trip(spark, tmp_path, every_big_key_hot, compress, whole_bytes):
    # Synthetic page that mimics the end of a chunked body and the start of another record.
    fake_boundary = "\r\n0\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    long_text = " ".join(random_words(random.Random(9), 9000))
    docs, texts = make_edge_case_documents(
        spark, [fake_boundary, "é" * 999, long_text, *["same"] * 9]
    )
    url = F.when(F.col("doc_id") % 2 == 0, "http://example.com/a b\r\nWARC-Type: é")
    pages = docs.withColumns(
        {"page_id": F.col("doc_id"), "html": F.col("text"), "url": url}
    )
    write_archives(
        pages,
        str(output_dir := tmp_path / "crawl[1]"),
        layout=ArchiveLayout(301, 77, 25, compress),
    )

    archives = [
        list(parse_records(io.BytesIO(file.read_bytes())))
        for file in output_dir.glob("part-*")
    ]
    assert all(
        len(records) <= 25 and all(len(block) <= 301 for _, block in records)
        for records in archives
    )
    assert any(
        records[1][0]["warc-type"] == "continuation" for records in archives if records
    )

    records = read_archives(spark, str(output_dir), whole_bytes)
    assert records.filter(
        "record_type = 'warcinfo' AND problem IS NULL"
    ).count() == sum(map(bool, archives))
    response_ids = {
        text: max(page_id for page_id in texts if texts[page_id] == text)
        for text in texts.values()
    }
    payloads = [
        (page_id, text.encode() if response_ids[text] == page_id else None, None)
        for page_id, text in texts.items()
    ]
    captures = records.filter("record_type IS DISTINCT FROM 'warcinfo'")
    assert_rows(captures.select("page_id", "payload", "problem"), payloads)
    expected = [
        (
            page_id,
            len(text.encode()),
            base64.b32encode(hashlib.sha1(text.encode()).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[text] == page_id
            else ("revisit", response_ids[text])
        )
        for page_id, text in texts.items()
    ]
    assert_rows(resolve_revisits(records), expected)


def _members(archive: bytes):
    """Yield the headers and content block of each gzip member without using the parser under test."""
    while archive:
        decompressor = zlib.decompressobj(wbits=31)
        raw_header, _, rest = decompressor.decompress(archive).partition(b"\r\n\r\n")
        version, _, headers = raw_header.partition(b"\r\n")
        headers = BytesHeaderParser().parsebytes(headers)
        assert (
            decompressor.eof
            and version == b"WARC/1.1"
            and rest[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        yield headers, rest[:-4]
        archive = decompressor.unused_data


def test_files_start_with_warcinfo_and_have_one_gzip_member_per_record(spark, tmp_path):
    pages = spark.range(0, 40, numPartitions=2).selectExpr(
        "id AS page_id", "'urn:page' AS url", "string(id) AS html"
    )
    write_archives(
        pages,
        str(output_dir := tmp_path / "crawl"),
        layout=ArchiveLayout(file_records=8),
    )
    assert {file.suffixes[-2] + file.suffix for file in output_dir.glob("part-*")} == {
        ".warc.gz"
    }

    archives = [list(_members(file.read_bytes())) for file in output_dir.glob("part-*")]
    for archive in archives:
        assert [headers["WARC-Type"] for headers, _ in archive] == [
            "warcinfo",
            *["response"] * 7,
        ][: max(len(archive), 2)]
    assert len(
        {headers["WARC-Record-ID"] for archive in archives for headers, _ in archive}
    ) == 40 + len(archives)
    bodies = {
        headers["Page-ID"]: block.split(b"\r\n")[-4]
        for archive in archives
        for headers, block in archive[1:]
    }
    assert bodies == {str(page_id): b"%d" % page_id for page_id in range(40)}


@pytest.mark.parametrize("size", [0, 255, (16 << 20) - 1, 16 << 20])
def test_compressed_record_of_any_size_ends_with_zero_byte(size):
    compressed = gzip_member(bytes(size))
    assert compressed[-1] == 0 and gzip.decompress(compressed) == bytes(size)


def test_large_archive_is_streamed_with_bounded_memory(spark, tmp_path):
    (tmp_path / "a b+100%.warc").write_bytes(
        format_record({"WARC-Type": "resource"}, bytes(100_000)) * 400
    )
    [file] = scan_files(spark, str(tmp_path), whole_bytes=1 << 20).collect()
    tracemalloc.start()
    with open_file(file.path, file.content) as archive:
        lengths = [len(block) for _, block in parse_records(archive)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert file.content is None and lengths == [100_000] * 400 and peak_bytes < 4 << 20


def _make_record(block: bytes, *headers: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def _make_response(name: str, block: bytes, *headers: str) -> bytes:
    folded_header = "Content-Type:\r\n application/http"
    return _make_record(
        block, "WARC-Type: response", f"WARC-Record-ID: {name}", folded_header, *headers
    )


def _make_segments(
    name: str, total_length: int = len(CHUNKED_HTTP_HEADER) + 15
) -> list[bytes]:
    continuation_headers = [
        "WARC-Type: continuation",
        "WARC-Record-ID: part",
        f"WARC-Segment-Origin-ID: {name}",
    ]
    return [
        _make_response(name, CHUNKED_HTTP_HEADER + b"5\r", "WARC-Segment-Number: 1"),
        _make_record(b"\nhel", *continuation_headers, "WARC-Segment-Number: 2"),
        _make_record(
            b"lo\r\n0\r\n\r\n",
            *continuation_headers,
            "WARC-Segment-Number: 3",
            f"WARC-Segment-Total-Length: {total_length}",
        ),
    ]


@pytest.mark.parametrize("whole_bytes", [0, 1 << 20])
def test_reassembles_segments_across_files_and_reports_errors(
    spark, tmp_path, whole_bytes
):
    # These archives are synthetic and deliberately corrupted.
    complete, no_middle, no_last, no_first = map(
        _make_segments, ["whole", "gap", "cut", "headless"]
    )
    wrong_digest = f"sha1:{'A' * 32}"
    unsegmented = [
        _make_response("plain", b"HTTP/1.0 200 OK\r\n\r\n5\r\nas it is"),
        _make_response("framing", CHUNKED_HTTP_HEADER + b"5\r\nhi\r\n0\r\n\r\n"),
        _make_response(
            "block",
            CHUNKED_HTTP_HEADER + b"0\r\n\r\n",
            f"WARC-Block-Digest: {wrong_digest}",
        ),
        _make_response(
            "payload",
            CHUNKED_HTTP_HEADER + b"0\r\n\r\n",
            f"WARC-Payload-Digest: {wrong_digest}",
        ),
    ]
    records = [
        complete[2],
        complete[1],
        no_middle[0],
        no_middle[2],
        *no_last[:2],
        *no_first[1:],
        *_make_segments("length", 1000),
        *unsegmented,
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records) + complete[0][:-10])
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [complete[1], complete[0], complete[2]]))[:-40]
    )
    (tmp_path / "c.warc").write_bytes(b"not an archive")
    assert_rows(
        read_archives(spark, str(tmp_path), whole_bytes).select(
            "record_id", "payload", "problem"
        ),
        [
            ("whole", b"hello", None),
            ("plain", b"5\r\nas it is", None),
            ("gap", None, "a segment is missing or stored in two versions"),
            ("headless", None, "a segment is missing or stored in two versions"),
            ("cut", None, "the last segment is missing"),
            ("length", None, "the segments do not add up to the stated length"),
            ("framing", None, "the chunk framing is broken"),
            ("block", None, "a block differs from its digest"),
            ("payload", None, "the payload differs from its digest"),
            (None, None, "the archive ends inside a record"),
            (None, None, "the archive's compression is damaged"),
            (None, None, "no record starts where one should"),
        ],
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reader_resumes_after_corrupt_data(spark, tmp_path, pack):
    # This archive is synthetic and deliberately corrupted between the segments of one response.
    first, second, third = _make_segments("whole")
    bad_length_record = (
        b"WARC/1.0\r\nContent-Length: many\r\n\r\nits block\r\nof two lines\r\n\r\n"
    )
    (tmp_path / "a.warc").write_bytes(
        pack(first + b"stray\r\n\r\nlines\r\n" + second + bad_length_record + third)
    )
    assert_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("whole", b"hello", None),
            (None, None, "no record starts where one should"),
            (None, None, "a record has no usable length"),
        ],
    )


def test_chunk_extensions_and_trailers_are_dropped():
    body = b"A;name=x\r\n0123\r\n6789\r\n01 \r\n!\r\n0\r\nExpires: 0\r\n\r\n"
    assert parse_response(CHUNKED_HTTP_HEADER + body) == b"0123\r\n6789!"
    with pytest.raises(FormatError):
        parse_response(CHUNKED_HTTP_HEADER + b"1\r\n!\r\n")
