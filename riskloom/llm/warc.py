"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts mid-file can't distinguish a real record from one embedded in a payload; that requires following
the record lengths from the start of the file. Each task therefore scans a byte range and emits every candidate record
with the offset of its successor. Pointer jumping then finds the candidates reachable from the start of the file:
first within each range, then across ranges using joins, in O(log n) rounds for a file with n ranges.

Tasks open archives through Arrow, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm import warc_records
from riskloom.llm.batches import (
    MAX_SLICE_BYTES,
    MAX_SLICE_ROWS,
    limit_batch_bytes,
    null_to_empty,
    iter_slices,
)
from riskloom.llm.frames import digest, aggregate_by_key, materialize
from riskloom.sources.storage import list_names, qualify_path

RANGE_BYTES = 4 * 1024**2
MAX_FILE_BYTES = 1024**3

# Record type of the sentinel row that marks where an archive becomes unreadable.
DAMAGED = "damaged"

_RANGES_PER_TASK = 16
_BUFFER_BYTES = 256 * 1024
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe="/:@"))


def _open_input_file(location: str) -> BinaryIO:
    file_system, path = _resolve_location(location)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_page_record(row: dict, date: str, compress: bool) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    payload_digest = warc_records.base32_sha1(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page["id"], page["url"], payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, page):
        return warc_records.build_record(
            fields, http_header.encode() + payload, compress
        )
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, original["id"], original["url"], payload_digest
        ),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    return warc_records.build_record(fields, http_header.encode(), compress)


def _write_file(
    output_dir: str, name: str, records: Iterable[bytes], max_bytes: int
) -> dict:
    """Write records to a temp file until it reaches ``max_bytes``, then rename it so task retries are idempotent."""
    file_system, path = _resolve_location(output_dir)
    file_system.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    n_records = 0
    n_bytes = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            stream.write(record)
            n_records, n_bytes = n_records + 1, n_bytes + len(record)
            if n_bytes >= max_bytes:
                break
    file_system.move(temp_path, f"{path}/{name}")
    return {"file": f"{output_dir}/{name}", "n_records": n_records, "n_bytes": n_bytes}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    max_file_bytes: int = MAX_FILE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new or empty directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID (nulls last, ties broken by
    URL) and its exact duplicates are written as responses, and the rest as revisits. A null ``html`` is written as
    empty and a null ``url`` as ``about:blank``. Returns one row per ``file`` with ``n_records`` and ``n_bytes``.
    """
    spark = pages.sparkSession
    output_dir = qualify_path(spark, output_dir)
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} isn't empty")
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    url = coalesce("url", lit("about:blank"))
    page = struct(
        isnull("page_id").alias("lacks_id"),
        col("page_id").alias("id"),
        url.alias("url"),
    )
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        page.alias("page"), payload.alias("payload"), digest("html").alias("content")
    )
    eligible = captures.where(length("payload") >= min_revisit_bytes)
    originals = aggregate_by_key(
        eligible,
        "content",
        F.min("page").alias("original"),
        F.count("*").alias("n_pages"),
    )
    with_originals = captures.join(
        materialize(originals.where("n_pages > 1").drop("n_pages")), "content", "left"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_slices(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        records = (_build_page_record(row, date, compress) for row in rows)
        for file_index, first in zip(count(), records):
            name = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc{'.gz' if compress else ''}"
            yield pa.RecordBatch.from_pylist(
                [_write_file(output_dir, name, chain([first], records), max_file_bytes)]
            )

    limit_batch_bytes(spark)
    # Sort deterministically so that every task attempt rolls over to a new file at the same records.
    sorted_captures = with_originals.sortWithinPartitions("page", "content")
    return materialize(
        sorted_captures.mapInArrow(
            write_partition, "file string, n_records bigint, n_bytes bigint"
        )
    )


def _find_successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor within the range, or its own index if there is none."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _pointer_jump(
    pointers: np.ndarray, is_reachable: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resolve each pointer to the tail of its chain, and mark every node reachable from an already marked node."""
    is_reachable = is_reachable.copy()
    for _ in range(len(pointers).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]
    return pointers, is_reachable


def _scan_range(file: str, file_bytes: int, start: int, end: int) -> dict:
    """Return the ``offsets``, ``successors`` and chain ``exits`` of the candidate records starting in a byte range."""
    with _open_input_file(file) as stream:
        if stream.read(len(warc_records.GZIP_MAGIC)) == warc_records.GZIP_MAGIC:
            magic, find_record_end = (
                warc_records.GZIP_MAGIC,
                warc_records.end_of_gzip_member,
            )
        else:
            magic, find_record_end = (
                warc_records.PLAIN_MAGIC,
                warc_records.end_of_plain_record,
            )
        stream.seek(start)
        content = stream.read(end - start + len(magic) - 1)
        magic_offsets = (
            start + match.start() for match in re.finditer(re.escape(magic), content)
        )
        edges = [
            (offset, successor)
            for offset in magic_offsets
            if (successor := find_record_end(stream, offset, file_bytes))
        ]
    offsets, successors = np.array(edges, np.int64).reshape(-1, 2).T
    tail_indices, _ = _pointer_jump(
        _find_successor_indices(offsets, successors), np.zeros(len(offsets), bool)
    )
    return {
        "offsets": offsets,
        "successors": successors,
        "exits": successors[tail_indices],
    }


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in (
        batch[i : i + 1] for batch in batches for i in range(len(batch))
    ):
        for name, values in _scan_range(**byte_range.to_pylist()[0]).items():
            byte_range = byte_range.append_column(
                name, pa.array([values], pa.list_(pa.int64()))
            )
        yield byte_range


def _find_entry_offsets(candidates: DataFrame) -> DataFrame:
    """Find the first ``offset`` in each range that is reachable from the start of its ``file``, if there is one."""
    exit_edges = (
        candidates.select(
            "file", "file_bytes", "end", inline(arrays_zip("offsets", "exits"))
        )
        .where("exits >= end AND exits < file_bytes")
        .selectExpr("file", "offsets AS offset", "exits AS target")
    )
    reachable = candidates.where("start = 0").select(
        "file", col("start").alias("offset")
    )
    possible_entries = reachable.union(exit_edges.select("file", "target")).distinct()
    # Force a sort-merge join: the planner knows only the candidates' size before exploding, and would broadcast them.
    edges = materialize(
        exit_edges.join(possible_entries.hint("merge"), ["file", "offset"])
    )
    while not edges.isEmpty():
        reachable = materialize(
            reachable.union(
                edges.join(reachable, ["file", "offset"]).select("file", "target")
            )
        )
        two_hop_edges = edges.join(
            edges.toDF("file", "target", "beyond"), ["file", "target"]
        )
        edges = materialize(
            two_hop_edges.select("file", "offset", col("beyond").alias("target"))
        )
    return reachable


def _read_range(
    file: str, end: int, entry: int, offsets: list[int], successors: list[int]
) -> Iterator[dict]:
    """Yield the records in a byte range that are reachable from its ``entry`` offset."""
    offsets = np.array(offsets, np.int64)
    successors = np.array(successors, np.int64)
    _, is_record = _pointer_jump(
        _find_successor_indices(offsets, successors), offsets == entry
    )
    with _open_input_file(file) as stream:
        stream.seek(entry)
        for offset, successor in zip(
            offsets[is_record].tolist(), successors[is_record].tolist(), strict=True
        ):
            for record in warc_records.parse_records(stream.read(successor - offset)):
                row = {"file": file, "offset": offset, "record_type": DAMAGED}
                if record:
                    fields, payload = record
                    row |= {
                        "record_type": fields.get("warc-type"),
                        "fields": fields,
                        "payload": payload,
                    }
                    row["payload_digest"] = warc_records.base32_sha1(payload)
                yield row
        if stream.tell() < end:
            yield {"file": file, "offset": stream.tell(), "record_type": DAMAGED}


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    byte_ranges = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    rows, n_bytes = [], 0
    for row in chain.from_iterable(
        _read_range(**byte_range) for byte_range in byte_ranges
    ):
        rows.append(row)
        n_bytes += len(row.get("payload", b""))
        if n_bytes >= MAX_SLICE_BYTES or len(rows) >= MAX_SLICE_ROWS:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, location: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read uncompressed or per-record gzipped archives from a file, directory or glob pattern, one row per record.

    Returns ``file``, ``offset``, ``record_type``, the header ``fields`` keyed by lowercase name, the stored ``payload``
    and its ``payload_digest`` (Base32 SHA-1). Archives embedded in a payload are not parsed. In a truncated or corrupt
    file, a :data:`DAMAGED` row marks the end of the record chain, since later record boundaries can't be verified.
    Empty files and directories produce no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .load(location)
        .selectExpr("path AS file", "length AS file_bytes")
    )
    starts = explode(sequence(lit(0), col("file_bytes") - 1, lit(range_bytes)))
    ranges = files.where("file_bytes > 0").withColumn("start", starts)
    ranges = ranges.withColumn("end", least(col("start") + range_bytes, "file_bytes"))
    n_tasks = max(
        spark.sparkContext.defaultParallelism, ranges.count() // _RANGES_PER_TASK
    )

    scan_schema = f"{ranges.schema.toNullable().toDDL()}, offsets array<long>, successors array<long>, exits array<long>"
    candidates = materialize(
        ranges.repartition(n_tasks, "file", "start").mapInArrow(
            _scan_ranges, scan_schema
        )
    )
    entries = _find_entry_offsets(candidates).selectExpr(
        "file", f"offset - offset % {range_bytes} AS start", "offset AS entry"
    )
    reachable_ranges = candidates.join(entries, ["file", "start"]).select(
        "file", "end", "entry", "offsets", "successors"
    )
    return reachable_ranges.repartition(n_tasks, "file", "end").mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index the response and revisit records from :func:`read_archives`, resolving each revisit to its response.

    Returns ``page_id``, the response's ``payload_bytes`` and ``payload_digest``, ``record_type``, ``refers_to``
    (a revisit's original page ID) and ``url``. Columns taken from the response are null if it is missing.
    """
    fields = col("fields")
    is_revisit = col("record_type") == "revisit"
    captures = materialize(
        records.where(col("record_type").isin("response", "revisit")).select(
            fields["warc-page-id"].try_cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            fields["warc-target-uri"].alias("url"),
            when(is_revisit, fields["warc-refers-to"])
            .otherwise(fields["warc-record-id"])
            .alias("response_id"),
        )
    )
    response_metadata = struct("page_id", "payload_bytes", "payload_digest")
    responses = captures.where(~is_revisit).withColumn("response", response_metadata)
    response_lookup = aggregate_by_key(
        responses, "response_id", F.min("response").alias("response")
    )
    return responses.unionByName(
        captures.where(is_revisit).join(response_lookup, "response_id", "left")
    ).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        when(is_revisit, col("response.page_id")).alias("refers_to"),
        "url",
    )
