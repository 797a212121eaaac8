"""Tests for reading and profiling CSV files. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import gzip

from riskloom.operators import file_profiles
from riskloom.operators.lookup import BROADCAST_LIMIT_SETTING
from riskloom.plans.clean_layer import count_records
from riskloom.plans.definitions import create_derived_tables
from riskloom.sources import storage
from riskloom.sources.constraints import Constraints
from riskloom.sources.deliveries import Delivery
from tests.building import make_delivery, make_df, write_files
from tests.comparing import assert_same_rows
from tests.measuring import measured


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    lines = ["credit_id", *("" if i % 7 == 0 else str(i) for i in range(2000))]
    delivery = Delivery.from_folder(spark, write_files(tmp_path, {"bureau.csv": lines}))
    assert_same_rows(
        delivery.lines.select("line_no", "line_text"), enumerate(lines, start=1)
    )


def test_files_map_to_source_by_longest_path_prefix(spark, tmp_path):
    source_by_file = {
        "BUREAU 2024+50%.csv": "bureau",
        "bureau/march.csv": "bureau",
        "bureau_balance.csv": "bureau_balance",
        # Not a valid gzip file, so opening it would fail.
        "application_test.csv.gz": None,
        "readme.txt": None,
    }
    folder = write_files(
        tmp_path / "from the sender", dict.fromkeys(source_by_file, ["a"])
    )
    files_df = Delivery.from_folder(
        spark, folder, ["bureau", "bureau_balance"]
    ).files.rows
    assert_same_rows(
        files_df.select("file_name", "source_name"),
        [pair for pair in source_by_file.items() if pair[1]],
    )


def test_reads_single_gzip_file_with_bom_and_crlf(spark, tmp_path):
    path = tmp_path / "bureau.csv.gz"
    path.write_bytes(gzip.compress("A,B\r\n1,é\r\n".encode("utf-8-sig")))
    assert_same_rows(
        Delivery.from_folder(spark, str(path)).text_table(["a", "b"]),
        [("bureau.csv.gz", 2, "1", "é")],
    )


def test_part_files_are_read_as_one_file_with_one_header(spark, tmp_path):
    parts = {
        "bureau.csv/part-0.csv": ["a", "1"],
        "bureau.csv/part-1.csv": ["a"],
        "bureau.csv/part-2.csv": ["a", "2"],
    }
    lines_df = Delivery.from_folder(spark, write_files(tmp_path, parts)).lines
    assert_same_rows(
        lines_df.drop("source_name"),
        [("bureau.csv", n, text) for n, text in enumerate("a12", start=1)],
    )


def test_count_records_does_not_rescan_lines(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    # Synthetic files with empty lines, repeated headers and an unclosed quote.
    files = {
        "bureau_1.csv": [
            "a",
            *("" if i % 4 == 0 else str(i) for i in range(2000)),
            "a",
            '"open',
        ],
        "bureau.csv/part-0.csv": ["a", "1", "1"],
        "bureau.csv/part-1.csv": ["a"],
        "bureau.csv/part-2.csv": ["", "2"],
        "bureau_balance.csv": ["a"],
        "pos_cash_balance.csv": ["", "", "1"],
        "application_test.csv": [],
    }
    delivery = Delivery.from_folder(spark, write_files(tmp_path, files))
    expected = [("bureau", 1505), ("bureau_balance", 0), ("pos_cash_balance", 1)]
    with measured(spark) as metrics:
        assert_same_rows(count_records(delivery), expected)

    assert_same_rows(count_records(Delivery.from_lines(delivery.lines)), expected)
    assert_same_rows(count_records(delivery.of_source("bureau")), expected[:1])
    assert_same_rows(
        count_records(delivery.with_lines(delivery.lines.limit(0))),
        [(source, 0) for source, _ in expected],
    )
    assert metrics.rows_read < 100


def test_in_place_profile_reads_source_files_and_matches_profile_of_copy(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 500)
    files = {
        "bureau_1.csv": [
            "A,b",
            *(f"{n},{n % 3 or 'NA'}" for n in range(300)),
            "A,b",
            "cut",
        ]
    }
    folder = write_files(
        tmp_path,
        {
            **files,
            "bureau.csv/part-0.csv": ["c,a", "x,1"],
            "bureau.csv/part-1.csv": ["c,a"],
        },
    )
    in_place = Delivery.in_place(spark, folder)
    assert all(folder in path for path in in_place.lines.inputFiles())
    assert_same_rows(
        *map(
            file_profiles.profile_sources,
            (in_place, Delivery.from_folder(spark, folder)),
        )
    )


def test_preview_reads_only_first_records_of_each_file(spark, tmp_path):
    # The gzip file is deliberately truncated, so a full read would fail.
    content = gzip.compress("\n".join(["A", "", *map(str, range(500_000))]).encode())
    (tmp_path / "bureau 1.csv.gz").write_bytes(content[:-100])
    delivery = Delivery.from_openings(
        spark, write_files(tmp_path, {"bureau_2.csv": ["A", "short"]}), n_records=2
    )
    expected = [
        ("bureau 1.csv.gz", 3, "0"),
        ("bureau 1.csv.gz", 4, "1"),
        ("bureau_2.csv", 2, "short"),
    ]
    assert_same_rows(delivery.text_table(["a"]), expected)


def test_parses_many_files_with_wide_headers_without_shuffle(spark, set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, 100_000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    header = ",".join(f"column_{i}" for i in range(100))
    delivery = make_delivery(
        spark, {f"s_{i}": [header, "1" + "," * 99] for i in range(200)}
    )
    df = delivery.text_table(["column_0"])
    assert not delivery.files.is_small and df.where("column_0 = '1'").count() == 200
    assert (
        "Exchange hashpartitioning"
        not in df._jdf.queryExecution().executedPlan().toString()
    )


def test_columns_are_resolved_from_per_file_headers(spark):
    delivery = make_delivery(
        spark, {"s_1": ["A,B", '1,"x ""y"", z"', '"", NA'], "s_2": ['"c.d",b', "3,4"]}
    )
    assert delivery.column_names == {"s": ["a", "b", "c.d"]}
    expected = [
        ("s_1", 2, "1", 'x "y", z', None),
        ("s_1", 3, None, " NA", None),
        ("s_2", 2, None, "4", "3"),
    ]
    assert_same_rows(delivery.text_table(["a", "b", "c.d"]), expected)


def test_classifies_malformed_lines_regardless_of_starting_line_number(spark):
    text_by_line = {
        10: "a,b",
        11: "1,2",
        13: "",
        14: "a,b",
        15: '1,"2',
        16: "3",
        20: "4,5,",
        21: "  ",
    }
    lines_df = make_df(
        spark,
        "landing_lines",
        [("f", line_no, "s", text) for line_no, text in text_by_line.items()],
    )
    reasons = {
        14: "repeated_header",
        15: "bad_quoting",
        16: "too_few_fields",
        20: "too_many_fields",
    }
    malformed_df = Delivery.from_lines(lines_df).malformed()
    assert dict(malformed_df.select("line_no", "reason").collect()) == {
        **reasons,
        21: "too_few_fields",
    }


def test_scan_csv_infers_schema_from_all_values(spark):
    lines = [
        "Whole,Gapped,Pointed,Empty,Mixed,Day",
        "1,1,1.0,,1,2020-01-01",
        "2,NA,2e0,,x,",
        " 3,3,3,,null,",
    ]
    delivery = make_delivery(spark, {"s_1": lines})
    df = file_profiles.scan_csv(delivery, "s")
    assert df.schema.simpleString() == (
        "struct<whole:bigint,gapped:double,pointed:double,empty:double,mixed:string,day:string>"
    )
    expected = [
        (1, 1.0, 1.0, None, "1", "2020-01-01"),
        (2, None, 2.0, None, "x", None),
        (3, 3.0, 3.0, None, None, None),
    ]
    assert_same_rows(df, expected)
    assert file_profiles.scan_csv(delivery, "s", ["MIXED", "WHOLE"]).columns == [
        "whole",
        "mixed",
    ]


def test_scan_csv_with_limit_infers_schema_from_first_records_only(spark):
    sparse_lines = ["a", "1", *[""] * 9, "2", "x"]
    short_lines = ["a", "3"]
    long_lines = ["a", "4", "5", *["x"] * 20]
    delivery = make_delivery(
        spark, {"s_1": sparse_lines, "s_2": short_lines, "s_3": long_lines}
    )
    df = file_profiles.scan_csv(file_profiles.limit_records_per_file(delivery, 2), "s")
    assert df.dtypes == [("a", "bigint")]
    assert_same_rows(df, [(1,), (2,), (3,), (4,), (5,)])


def test_create_derived_tables_writes_ddl_and_creates_empty_table(spark, warehouse):
    delivery = make_delivery(
        spark,
        {
            "loans_1": [
                "SK_ID_CURR,TARGET,Kids,Income,Job title",
                "1,0,2,,cook",
                "2,1,0,7,",
            ]
        },
    )
    create_derived_tables(delivery, warehouse)

    df = warehouse["clean.loans"].read()
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "smallint",
        "bigint",
        "decimal(14,3)",
        "string",
    ]
    assert df.isEmpty()
    assert warehouse["clean.loans"].constraints == Constraints(
        ["sk_id_curr"], ["target"], 100
    )
    assert storage.read_text(
        spark, f"{warehouse.root}/definitions/loans/000001.sql"
    ).splitlines() == [
        "CREATE TABLE loans (",
        "    sk_id_curr BIGINT PRIMARY KEY,",
        "    target SMALLINT NOT NULL,",
        "    kids BIGINT,",
        "    income NUMERIC(14,3),",
        '    "job title" VARCHAR(100)',
        ");",
    ]
