"""Tests that WARC archives round-trip exactly regardless of byte-range splits. Pages and corruption are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from riskloom.llm import queries, warc
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.texts import random_text, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


def expected_index(pages) -> list[tuple]:
    rows, first_id_by_payload = [], {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return rows


@pytest.mark.parametrize(
    "is_gzipped, range_bytes", [(False, 97), (False, 10**6), (True, 301)]
)
def test_does_not_parse_records_embedded_in_payloads(
    spark, tmp_path, is_gzipped, range_bytes
):
    def serialize_record(block: bytes) -> bytes:
        # Use compression level 0 so a gzip member embedded in a payload appears verbatim in the file.
        return (
            gzip.compress(make_warc_record(block), compresslevel=0)
            if is_gzipped
            else make_warc_record(block)
        )

    # The embedded "tail" record ends at the same offset as its enclosing record, so a real record follows it.
    blocks = [
        b"",
        serialize_record(b"inner") * 9,
        make_warc_record(b"tail")[:-4],
        b"WARC/1.0\r\n" * 5,
        b"last",
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(serialize_record, blocks)))
    offsets = [
        sum(len(serialize_record(block)) for block in blocks[:n])
        for n in range(len(blocks))
    ]

    records_df = warc.read_archives(spark, str(tmp_path), range_bytes)
    assert_same_rows(records_df.select("offset", "payload"), zip(offsets, blocks))


def test_reports_corruption_at_first_unparseable_offset(spark, tmp_path):
    record = make_warc_record(b"x" * 50)
    files = {
        "cut": record + record[:-9],
        "junk": b"?" + record,
        "empty": b"",
        "cut.gz": gzip.compress(record * 2) + b"?",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    records_df = warc.read_archives(spark, str(tmp_path), 64)
    expected = [
        ("cut", 0, "resource"),
        ("cut", len(record), "damaged"),
        ("junk", 0, "damaged"),
    ]
    expected += [("cut.gz", 0, "resource")] * 2 + [
        ("cut.gz", len(files["cut.gz"]) - 1, "damaged")
    ]
    assert_same_rows(
        records_df.selectExpr(
            "substring_index(file, '/', -1)", "offset", "record_type"
        ),
        expected,
    )


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, no_broadcasts, compress
):
    embedded_record = "\r\n\r\n" + make_warc_record(b"\xc3\xa9").decode()
    pages = [
        *[
            (3, "http://a.invalid/", "same"),
            (1, None, "same"),
            (1, None, "same"),
            (None, "", "same"),
        ],
        *[
            (5, "http://b.invalid/\r\nWARC-Type: x", None),
            (4, "ü", ""),
            (6, "", embedded_record),
            (7, "", random_text(200_000, 1)),
        ],
    ]
    output_dir = str(tmp_path / "new 100% folder")
    pages_df = with_clashing_columns(make_df(spark, PAGES_SCHEMA, pages))
    files = warc.write_archives(
        pages_df, output_dir, compress=compress, max_file_bytes=900
    ).collect()
    assert len(files) > 1 and sum(file.n_records for file in files) == len(pages)

    assert_same_rows(
        warc.index_pages(warc.read_archives(spark, output_dir)).drop("url"),
        expected_index(pages),
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, output_dir)


def test_does_not_deduplicate_payloads_below_min_revisit_bytes(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "a", "ab"), (2, "a", "ab"), (3, "a", "aé"), (4, "a", "aé")],
    )
    warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        content.count(b"WARC-Type: response"),
        content.count(b"WARC-Type: revisit"),
    ) == (3, 1)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        warc.write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path)).collect()
        == []
    )
    assert warc.index_pages(warc.read_archives(spark, str(tmp_path))).collect() == []


@pytest.mark.slow
def test_all_pages_round_trip(spark, data_dir):
    expected = expected_index(queries.read(spark, data_dir, "pages").collect())
    assert_same_rows(queries.archived_pages(spark, data_dir).drop("url"), expected)
