"""Read delivered CSV files as numbered lines and parse each record against its own file's header."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    struct,
    url_decode,
    xxhash64,
)

from riskloom.functions.columns import quoted, sql_string_array
from riskloom.functions.csv_lines import (
    is_well_formed,
    malformed_reason,
    split_padded_fields,
)
from riskloom.operators.frames import evaluate_once
from riskloom.operators.lookup import Lookup
from riskloom.operators.partitioning import repartition_if_small
from riskloom.schemas import SOURCES
from riskloom.sources import storage

# Provenance of a staged row. The underscore prefix avoids collisions with source columns.
FILE_NAME = "_file_name"
LINE_NO = "_line_no"
PROVENANCE_COLUMNS = [FILE_NAME, LINE_NO]

_LINE_AND_HEADER = ("line_text", "header", "n_columns")


@dataclass(frozen=True)
class Delivery:
    """CSV files represented as lines ``(file_name, line_no, source_name, line_text)``.

    A file's first line is its header, and each subsequent non-empty line is a record. Files from the same
    source may differ in columns, column order and header case. No step processes a file as a single
    unit, so files can be any size. ``files`` has one row per file: ``file_name, source_name,
    header_line_no, header`` and the header's lowercase ``names``. If records were counted during
    line numbering, ``record_counts`` holds the ``source_name`` and ``n_records`` of each input split.
    """

    lines: DataFrame
    files: Lookup
    record_counts: DataFrame | None = None

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Delivery:
        """Create a delivery from lines already loaded into a landing table."""
        return cls(
            repartition_if_small(lines, "line_no"),
            _build_header_lookup(_get_first_lines(lines)),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, sources: Iterable[str] = SOURCES
    ) -> Delivery:
        """Read the files of the given sources from a folder, or read a single file.

        A file's name is its path relative to the folder, and its source is found by case-insensitive prefix
        match: ``bureau.csv``, ``BUREAU_2024.csv`` and ``bureau/march.csv`` all belong to ``bureau``.
        The longest match takes precedence, and files of other sources aren't opened. A Spark-style output
        folder ``x.csv``, whose part files each start with the header, is treated as the single file ``x.csv``.
        """
        return cls.from_text_scan(
            spark.read.option("recursiveFileLookup", True).text(folder), folder, sources
        )

    @classmethod
    def from_text_scan(
        cls, text_df: DataFrame, folder: str, sources: Iterable[str] = SOURCES
    ) -> Delivery:
        """Like :meth:`from_folder`, but use an existing text scan, such as a micro-batch of new files."""
        lines, record_counts = assign_line_numbers(text_df, folder, list(sources))
        return cls(
            lines, _build_header_lookup(lines.where("line_no = 1")), record_counts
        )

    @classmethod
    def in_place(
        cls, spark: SparkSession, folder: str, sources: Iterable[str] = SOURCES
    ) -> Delivery:
        """Like :meth:`from_folder`, but skip materialization, for jobs that only need well-formed records.

        Line numbers are null, so the header is indistinguishable from a repeated header and counts as malformed.
        """
        scan, file_name = _scan(
            spark.read.option("recursiveFileLookup", True).text(folder),
            folder,
            list(sources),
        )
        first_splits = scan.where("file_block_start = 0").withColumn(
            "place", monotonically_increasing_id()
        )
        part_headers = first_splits.groupBy("file_path", "source_name").agg(
            min_by("line_text", "place").alias("line_text")
        )
        headers = part_headers.groupBy(file_name, "source_name").agg(
            min_by("line_text", "file_path").alias("line_text")
        )
        null_line_no = lit(None).cast("bigint").alias("line_no")
        lines = repartition_if_small(scan, "line_text").select(
            file_name, null_line_no, "source_name", "line_text"
        )
        return cls(
            lines,
            _build_header_lookup(headers.withColumn("line_no", lit(1).cast("bigint"))),
        )

    @classmethod
    def from_openings(
        cls,
        spark: SparkSession,
        folder: str,
        sources: Iterable[str] = SOURCES,
        n_records: int = 100,
    ) -> Delivery:
        """Like :meth:`from_folder`, but read only the header and the first ``n_records`` of each file."""
        sources = list(sources)
        return cls.from_text_scan(
            _scan_file_heads(spark, folder, sources, n_records), folder, sources
        )

    def with_lines(self, lines: DataFrame) -> Delivery:
        """Return a delivery with filtered or enriched ``lines``, reusing the existing header lookup."""
        return Delivery(lines, self.files)

    def of_source(self, source: str) -> Delivery:
        """Filter the delivery to a single source."""
        matches_source = col("source_name") == source
        return Delivery(
            self.lines.where(matches_source), self.files.where(matches_source)
        )

    def file_columns(self) -> DataFrame:
        """Return one row ``(file_name, source_name, position, column_name)`` per header column."""
        return self.files.rows.selectExpr(
            "file_name", "source_name", "posexplode(names) AS (position, column_name)"
        )

    @cached_property
    def column_names(self) -> dict[str, list[str]]:
        """Column names per source, in first-seen order. The collected result scales with table width, not row count."""
        first_seen = F.min(struct("file_name", "position")).alias("appearance")
        columns = (
            self.file_columns()
            .groupBy("source_name", "column_name")
            .agg(first_seen)
            .collect()
        )
        names_by_source: dict[str, list[str]] = {}
        for row in sorted(columns, key=lambda row: row.appearance):
            names_by_source.setdefault(row.source_name, []).append(row.column_name)
        return names_by_source

    def records(self, *header_exprs: str) -> DataFrame:
        """Return the records with a ``well_formed`` flag and, for malformed records, a ``reason``.

        ``header_exprs`` adds SQL expressions over the header's lowercase ``names``, evaluated once per file.
        """
        with_headers = self._with_headers(
            "header_line_no", "header", "size(names) AS n_columns", *header_exprs
        )
        records = with_headers.where(
            "line_no IS DISTINCT FROM header_line_no AND line_text != ''"
        )
        well_formed = is_well_formed(*_LINE_AND_HEADER)
        reason = f"if({well_formed}, NULL, {malformed_reason(*_LINE_AND_HEADER)})"
        validated = records.selectExpr(
            "*", f"{well_formed} AS well_formed", f"{reason} AS reason"
        )
        return validated.drop("header_line_no", "header", "n_columns")

    def _with_headers(self, *header_exprs: str) -> DataFrame:
        """Join header metadata to the lines. Many files share few headers, so a large lookup is deduplicated first."""
        if self.files.is_small:
            return self.files.select(*header_exprs).join(self.lines)
        header_key_by_file, headers = self._shared_headers
        return (
            headers.select(*header_exprs)
            .join(header_key_by_file.join(self.lines))
            .drop("header_key")
        )

    @cached_property
    def _shared_headers(self) -> tuple[Lookup, Lookup]:
        keyed = self.files.rows.selectExpr(
            "*", "unhex(md5(header_line_no || ',' || header)) AS header_key"
        )
        headers = keyed.drop("file_name", "source_name").distinct()
        return Lookup.of(
            keyed.select("file_name", "header_key"), ["file_name"]
        ), Lookup.of(headers, ["header_key"])

    def malformed(self) -> DataFrame:
        """Return the raw lines that can't be parsed as records, each with a ``reason``."""
        return self.records().where("NOT well_formed").drop("well_formed")

    def text_arrays(
        self, column_groups: Mapping[str, Sequence[str]], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return well-formed records as :data:`PROVENANCE_COLUMNS`, ``keep`` and one array per column group.

        Empty fields and columns missing from a file become null; all other values are preserved as is.
        """
        position_exprs, value_exprs = [], []
        for group, columns in column_groups.items():
            position_exprs.append(
                f"transform({sql_string_array(columns)}, name -> int(array_position(names, name))) AS {group}_at"
            )
            value_exprs.append(
                f"transform({group}_at, n -> if(fields[n] = '', NULL, fields[n])) AS {group}"
            )
        parsed = evaluate_once(
            self.records(*position_exprs).where("well_formed"),
            {"fields": split_padded_fields("line_text")},
        )
        return parsed.selectExpr(
            f"file_name AS {FILE_NAME}", f"line_no AS {LINE_NO}", *keep, *value_exprs
        )

    def text_table(self, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
        """Like :meth:`text_arrays`, but return one string column per name in ``columns``."""
        column_exprs = [
            f"_texts[{index}] AS {quoted(name)}" for index, name in enumerate(columns)
        ]
        return self.text_arrays({"_texts": columns}, keep).selectExpr(
            *PROVENANCE_COLUMNS, *keep, *column_exprs
        )


def _build_header_lookup(first_lines: DataFrame) -> Lookup:
    header_exprs = [
        "file_name",
        "source_name",
        "line_no AS header_line_no",
        "line_text AS header",
    ]
    padded = first_lines.selectExpr(
        "*", f"{split_padded_fields('lower(line_text)')} AS fields"
    )
    return Lookup.of(
        padded.selectExpr(*header_exprs, "slice(fields, 2, size(fields) - 2) AS names"),
        ["file_name"],
    )


def _get_first_lines(lines: DataFrame) -> DataFrame:
    """Return each file's first line, prefiltering on the highest starting line number to skip later text."""
    max_start = (
        lines.groupBy("file_name")
        .agg(F.min("line_no").alias("start"))
        .select(F.max("start"))
        .scalar()
    )
    first_line = F.min(struct("line_no", "source_name", "line_text")).alias("first")
    return (
        lines.where(col("line_no") <= max_start)
        .groupBy("file_name")
        .agg(first_line)
        .select("file_name", "first.*")
    )


def _scan(
    text_df: DataFrame, folder: str, sources: list[str]
) -> tuple[DataFrame, Column]:
    """Return the given sources' lines with split metadata and ``source_name``, plus a ``file_name`` expression."""
    file_name, source_name = _file_and_source(
        text_df.sparkSession, folder, {*SOURCES, *sources}
    )
    scan = text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "value AS line_text"
    )
    source_lines = scan.withColumn("source_name", source_name).where(
        col("source_name").isin(sources)
    )
    return source_lines, file_name.alias("file_name")


def _scan_file_heads(
    spark: SparkSession, folder: str, sources: list[str], n_records: int
) -> DataFrame:
    """Return each file's first lines as a text scan. Tasks read via Arrow because Spark's reader can't stop early."""

    def read_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
            with io.TextIOWrapper(
                file_system.open_input_stream(path), "utf-8-sig", "replace"
            ) as stream:
                lines, n_read = [], 0
                while n_read < n_records and (line := stream.readline()):
                    n_read += bool(lines) and line != "\n"
                    lines.append(line.removesuffix("\n"))
            if lines:
                yield pa.record_batch({"value": lines, "file_path": [uri] * len(lines)})

    _, source_name = _file_and_source(spark, folder, {*SOURCES, *sources})
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    source_files = listing.select("_metadata.file_path").where(
        source_name.isin(sources)
    )
    file_heads = source_files.mapInArrow(read_heads, "value string, file_path string")
    return file_heads.selectExpr(
        "value", "struct(file_path, 0L AS file_block_start) AS _metadata"
    )


def assign_line_numbers(
    text_df: DataFrame, folder: str, sources: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Convert a text scan of ``folder`` into the ``lines`` and ``record_counts`` of a :class:`Delivery`.

    Input splits are read in parallel, so a line's number is its position within its split plus the line count
    of all preceding splits. The scan is materialized first because a rescan might split the files differently.
    Later passes read that compressed snapshot and see the same lines even if the folder changes.
    """
    source_lines, file_name = _scan(text_df, folder, sources)
    split_key = ["file_path", "file_block_start"]
    indexed = source_lines.withColumns(
        {"split_hash": xxhash64(*split_key), "place": monotonically_increasing_id()}
    )
    snapshot = storage.materialize(
        indexed.withColumn("has_text", col("line_text") != "")
    )

    file_window = Window.partitionBy("file_name").orderBy(*split_key)
    repeats_header = (col("file_block_start") == 0) & (
        row_number().over(file_window) > 1
    )
    # Every file and part file starts with a header, which is excluded from the record count.
    n_records = expr(
        "count_if(has_text) - int(file_block_start = 0 AND min_by(has_text, place)) AS n_records"
    )
    splits = (
        snapshot.groupBy(*split_key, "source_name")
        .agg(
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
            n_records,
        )
        .withColumns({"split_hash": xxhash64(*split_key), "file_name": file_name})
        .withColumn("first_place", col("first_place") + repeats_header.cast("int"))
        .withColumn(
            "last_line_no",
            F.sum(expr("last_place - first_place + 1")).over(file_window),
        )
        .drop(*split_key)
    )
    # A hash is a cheaper join key than a path. `place` is unique, so the range filter resolves any hash collision.
    split_lookup = Lookup.of(splits, ["split_hash"])
    joined = split_lookup.select(
        "file_name", "first_place", "last_place", "last_line_no"
    ).join(repartition_if_small(snapshot, "place"))
    matched = joined.where("place BETWEEN first_place AND last_place")
    lines = matched.selectExpr(
        "file_name",
        "last_line_no - (last_place - place) AS line_no",
        "source_name",
        "line_text",
    )
    return lines, split_lookup.rows.select("source_name", "n_records")


def _file_and_source(
    spark: SparkSession, folder: str, sources: Iterable[str]
) -> tuple[Column, Column]:
    """Return expressions that extract the path relative to ``folder`` and the source from the ``file_path`` URI."""
    root = storage.uri_path(spark, folder).rstrip("/")
    if not storage.is_folder(spark, folder):
        root = root.rpartition("/")[0]
    root_pattern = rf"^[^/]*+(?://[^/]*+)?+{re.escape(root)}/"
    source_pattern = "|".join(
        map(re.escape, sorted(sources, key=lambda name: (-len(name), name)))
    )
    encoded_name = regexp_replace(
        "file_path", rf"{root_pattern}|(?i:(?<=\.csv)/part-[^/]*\z)", ""
    )
    file_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    return file_name, lower(
        regexp_extract("file_path", f"{root_pattern}((?i){source_pattern})", 1)
    )
