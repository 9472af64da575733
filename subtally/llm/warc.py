"""Write web pages to WARC archives and read them back, reassembling segmented records.

A long response is stored as a first segment plus continuation records, which may be in other files. The reader
groups segments by origin id, sorts them by segment number, and validates that none is missing and that their total
length matches the declared length. Only then does it decode the chunked transfer encoding.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from subtally.llm.binary_files import open_file, scan_files, write_files
from subtally.llm.frames import (
    map_batches,
    deduplicate_by_key,
    releasing_shuffles,
    materialize,
    use_small_batches,
)
from subtally.llm.warc_format import (
    FormatError,
    Record,
    format_record,
    format_response,
    gzip_member,
    parse_count,
    parse_records,
    parse_response,
    sha1_base32,
)
from subtally.operators.skew import salted_join
from subtally.workspace import scratch_scope

# Standard profile URI for revisit records that omit the payload because its digest matches another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "refers_to_id": "warc-refers-to",
    "page_id": PAGE_ID_FIELD.lower(),
    "stated_digest": "warc-payload-digest",
    "content_type": "content-type",
    "origin_id": "warc-segment-origin-id",
}
_COUNT_FIELDS = {
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RAW_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["file", "problem", *_TEXT_FIELDS], pa.string())
    | dict.fromkeys(_COUNT_FIELDS, pa.int64())
    | {"block": pa.binary()}
)
_PASSTHROUGH_COLUMNS = [
    "file",
    "record_id",
    "record_type",
    "url",
    "refers_to_id",
    "page_id",
]
_DECODED_SCHEMA = pa.schema(
    dict.fromkeys(_PASSTHROUGH_COLUMNS, pa.string())
    | {"payload": pa.binary(), "payload_digest": pa.string(), "problem": pa.string()}
)
_BATCH_BYTES = 4 << 20
_WARCINFO_BLOCK = b"software: subtally\r\nformat: WARC File Format 1.1\r\n"


@dataclass(frozen=True)
class ArchiveLayout:
    """Size limits and compression settings for WARC output.

    Blocks are capped at ``segment_bytes``, so a file holds at most ``file_records * segment_bytes`` bytes plus headers.
    """

    segment_bytes: int = 8 << 10
    chunk_bytes: int = 4 << 10
    file_records: int = 4096
    compress: bool = True

    def __post_init__(self):
        if min(self.segment_bytes, self.chunk_bytes) < 1 or self.file_records < 2:
            raise ValueError(
                "Segments and chunks must hold something, and a file more than its warcinfo record."
            )


def write_archives(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``), captured at ``date``, to the new directory ``path``.

    Among pages with identical HTML, the one with the largest id is written as a response and the rest as revisits of
    it. Null HTML is treated as empty, and a null URL becomes ``about:blank``. Rows with a null id are dropped, the
    rest are deduplicated by id, and other columns are ignored.

    Each file starts with a warcinfo record. Compressed files are named ``*.warc.gz`` and use one gzip member per
    record, as indexers require. Uncompressed files are named ``*.warc``.
    """

    def format_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _format_partition(batches, date, layout)

    use_small_batches(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = deduplicate_by_key(pages, "page_id", ["html", "url"]).select(
        "page_id", "url", payload.alias("payload")
    )
    with scratch_scope(), releasing_shuffles(pages.sparkSession):
        digests = materialize(
            pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
        )
        responses = digests.groupBy("digest").agg(
            F.max("page_id").alias("response"), F.count("*").alias("pages")
        )
        revisits = salted_join(digests, responses.where("pages > 1"), ["digest"]).where(
            "page_id != response"
        )
        pages_with_refs = pages.join(
            materialize(revisits.select("page_id", "response")), "page_id", "left"
        )
        suffix, last_byte = (".warc.gz", "\0") if layout.compress else (".warc", "\n")
        write_files(
            pages_with_refs.mapInArrow(format_pages, "record binary"),
            path,
            suffix,
            last_byte,
            layout.file_records,
        )


def read_archives(
    spark: SparkSession, path: str, stream_threshold_bytes: int = 64 << 20
) -> DataFrame:
    """Read the archives under ``path``, one row per logical record. Files over ``stream_threshold_bytes`` are streamed.

    Returns ``file``, ``record_id``, ``record_type``, ``url``, ``refers_to_id``, ``page_id``, ``payload``,
    ``payload_digest`` and ``problem``. Revisits have their declared digest and a null payload. Corrupt records have
    a null payload and an error message in ``problem``. An unreadable section of a file yields one such row, and
    reading resumes after it unless the compression itself is corrupt. Identical segments are deduplicated.
    """
    raw_records = materialize(
        map_batches(
            scan_files(spark, path, stream_threshold_bytes),
            _parse_files,
            from_arrow_schema(_RAW_RECORD_SCHEMA),
        )
    )
    is_segment = (
        F.col("segment").isNotNull() | F.col("origin_id").isNotNull()
    ) & F.col("record_id").isNotNull()
    records = raw_records.where(~is_segment).unionByName(
        _reassemble_segments(raw_records.where(is_segment))
    )
    decoded = map_batches(records, _decode_records, from_arrow_schema(_DECODED_SCHEMA))
    return decoded.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """List responses and revisits with the size and digest of their full payload, without shuffling payloads.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``, the page id of the
    response a revisit references. Values derived only from the payload are null if it is corrupt or missing.
    """
    captures = records.where(F.col("record_type").isin("response", "revisit")).drop(
        "file", "url"
    )
    captures = materialize(
        captures.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'")
    targets = responses.groupBy(
        F.col("record_id").alias("refers_to_id"), "payload_digest"
    ).agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = salted_join(
        revisits.drop("payload_bytes"),
        materialize(targets),
        ["refers_to_id", "payload_digest"],
        "left",
    )
    resolved = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return one row per origin id with the first segment's headers, the concatenated blocks and any error."""
    header_columns = [
        name
        for name in segments.columns
        if name not in ("block", "problem", "record_id")
    ]
    grouped = segments.groupBy(
        F.coalesce("origin_id", "record_id").alias("origin")
    ).agg(
        F.min_by(F.struct(*header_columns), F.struct("segment", "file")).alias("head"),
        F.sort_array(
            F.collect_set(
                F.struct("segment", F.col("block").cast("string").alias("block"))
            )
        ).alias("parts"),
        F.max("total_length").alias("stated_length"),
        F.min("problem").alias("problem"),
    )
    parts = F.col("parts")
    is_consecutive = parts["segment"].eqNullSafe(
        F.sequence(F.lit(1).cast("long"), F.size(parts).cast("long"))
    )
    length = F.aggregate(
        parts["block"],
        F.lit(0).cast("long"),
        lambda total, block: total + F.octet_length(block),
    )
    problem = F.coalesce(
        "problem",
        F.when(~is_consecutive, "a segment is missing or stored in two versions")
        .when(F.col("stated_length").isNull(), "the last segment is missing")
        .when(
            length != F.col("stated_length"),
            "the segments do not add up to the stated length",
        ),
    )
    block = F.concat_ws("", parts["block"]).cast("binary")
    return grouped.select(
        F.col("origin").alias("record_id"),
        "head.*",
        block.alias("block"),
        problem.alias("problem"),
    )


def _record_id(key: int | str, date: str, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date}/{key}/{segment_number}').urn}>"


def _format_partition(
    batches: Iterable[pa.RecordBatch], date: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's pages as WARC records, inserting a warcinfo record at the start of each output file."""
    num_written = 0
    for batch in batches:
        records = []
        for page in batch.to_pylist():
            for record in _format_page_records(**page, date=date, layout=layout):
                if (num_written + len(records)) % layout.file_records == 0:
                    records.append(_format_warcinfo_record(record, date))
                records.append(record)
        num_written += len(records)
        encoded = list(map(gzip_member, records)) if layout.compress else records
        yield pa.record_batch({"record": pa.array(encoded, pa.binary())})


def _format_warcinfo_record(next_record: bytes, date: str) -> bytes:
    """Serialize a file's warcinfo record. Its id is derived from the next record, which is unique to that file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(sha1_base32(next_record), date),
        "WARC-Date": date,
    }
    return format_record(
        fields | {"Content-Type": "application/warc-fields"}, _WARCINFO_BLOCK
    )


def _format_page_records(
    page_id: int,
    url: str | None,
    payload: bytes,
    response: int | None,
    date: str,
    layout: ArchiveLayout,
) -> Iterator[bytes]:
    capture_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
    }
    fields = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, date),
        **capture_fields,
        PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if response is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(response, date),
        }
        yield format_record(fields, format_response(None, layout.chunk_bytes))
        return

    block = format_response(payload, layout.chunk_bytes)
    size = layout.segment_bytes
    first, *rest = (block[start : start + size] for start in range(0, len(block), size))
    yield format_record(fields | {"WARC-Segment-Number": 1 if rest else None}, first)
    for segment_number, segment in enumerate(rest, start=2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page_id, date, segment_number),
            **capture_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(rest) + 1 else None
            ),
        }
        yield format_record(continuation_fields, segment)


def _parse_files(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in zip(batch["path"].to_pylist(), batch["content"]):
        with open_file(path, content.as_py()) as archive:
            for record in parse_records(archive):
                rows.append(row := _record_to_row(path, record))
                buffered_bytes += len(row.get("block", b"")) + len(path)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)


def _record_to_row(path: str, record: Record | FormatError) -> dict:
    if isinstance(record, FormatError):
        return {"file": path, "problem": str(record)}
    fields, block = record
    is_valid = _is_digest_consistent(
        fields.get("warc-block-digest"), sha1_base32(block)
    )
    return {
        "file": path,
        "problem": None if is_valid else "a block differs from its digest",
        "block": block,
        **{column: fields.get(name) for column, name in _TEXT_FIELDS.items()},
        **{
            column: parse_count(fields.get(name))
            for column, name in _COUNT_FIELDS.items()
        },
    }


def _is_digest_consistent(stated: str | None, computed: str) -> bool:
    """Return True if the declared digest matches the computed one or is unverifiable (missing or not Base32 SHA-1)."""
    return not re.fullmatch(
        r"(?i)sha1:[A-Z2-7]{32}", stated or ""
    ) or stated.upper().endswith(computed)


def _decode_records(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    inputs = (
        batch[name].to_pylist()
        for name in ("record_type", "content_type", "block", "stated_digest", "problem")
    )
    decoded = zip(*map(_decode_record, *inputs))
    yield pa.record_batch(
        [*batch.select(_PASSTHROUGH_COLUMNS).columns, *decoded], schema=_DECODED_SCHEMA
    )


def _decode_record(
    record_type: str | None,
    content_type: str | None,
    block: bytes,
    stated: str | None,
    problem: str | None,
) -> tuple[bytes | None, str | None, str | None]:
    """Decode a complete record into ``(payload, payload_digest, problem)``."""
    if problem:
        return None, None, problem
    if record_type == "revisit":
        return None, stated and stated.rpartition(":")[2].upper(), None
    is_http_response = record_type == "response" and (
        content_type or ""
    ).lower().startswith("application/http")
    try:
        payload = parse_response(block) if is_http_response else block
    except FormatError as error:
        return None, None, str(error)
    digest = sha1_base32(payload)
    return (
        (payload, digest, None)
        if _is_digest_consistent(stated, digest)
        else (None, None, "the payload differs from its digest")
    )
