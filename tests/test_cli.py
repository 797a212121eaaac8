"""End-to-end CLI tests, from a directory of synthetic CSV files to score explanations."""

from __future__ import annotations

import pytest

from riskloom.cli import QUERIES, main
from riskloom.sources.jdbc import Database
from tests.building import write_files
from tests.comparing import assert_same_rows

FILES = {
    "application_train.csv": [
        "SK_ID_CURR,TARGET,EXT_SOURCE_2",
        *(f"{n},{int(n < 20)},{n / 100}" for n in range(60)),
    ],
    "application_test.csv": [
        "SK_ID_CURR,EXT_SOURCE_2",
        "100,0.01",
        "101,0.9",
        "102,oops",
    ],
    "bureau.csv": ["CREDIT_ID,SK_ID_CURR", "1,100", "1,100", "2,100", "3"],
    "installments_payments.csv": [
        "payment_id,loan_id,sk_id_curr,installment_no,posted_at",
        "1,1,1,1,2024-01-01 00:00:00",
    ],
}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a CLI command and reads its output as a DataFrame."""

    def run_command(*argv: object):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert main([*map(str, argv), "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_refresh_move_and_query_a_table(run, tmp_path):
    input_dir = write_files(tmp_path / "raw", FILES)
    warehouse_root = tmp_path / "warehouse"
    row_counts_df = run("full-refresh", input_dir, warehouse_root, "public.applicants")
    assert_same_rows(
        row_counts_df, [("public.applicants", 60), ("public.applicants_rejects", 0)]
    )
    assert_same_rows(
        run("move", warehouse_root, "public.applicants", "staging"),
        [("staging.applicants", 60)],
    )
    assert_same_rows(
        run("sql", warehouse_root, "SELECT sum(target) AS n FROM staging.applicants"),
        [(20,)],
    )


@pytest.mark.parametrize(
    "command, measure, expected",
    [
        ("profile-files FOLDER --sources bureau", "sum(n_present)", 6),
        ("check-headers FOLDER", "sum(n_records)", 68),
        (
            "derive-tables FOLDER ROOT --sources bureau",
            "count_if(sql_type = 'BIGINT')",
            2,
        ),
        (
            "smoke-load FOLDER --source application_test",
            "max(error)",
            "line 4: bad_number in ext_source_2",
        ),
        ("load-columns FOLDER ROOT clean.t --columns ext_source_2", "max(n_rows)", 60),
        (
            "append-files FOLDER ROOT clean.t --source application_test",
            "max(file_name)",
            "application_test.csv",
        ),
        ("stage FOLDER ROOT", "sum(n_rows)", 67),
        ("chunked-load FOLDER ROOT march --batch-size 40", "max(batch_no)", 2),
        ("clean-histories FOLDER ROOT", "sum(n_clean)", 3),
        ("load-multiline FOLDER ROOT clean.t bureau", "max(n_rows)", 3),
        ("watch-payments FOLDER ROOT clean.t", "max(n_rows)", 1),
    ],
)
def test_commands_on_input_directory(run, tmp_path, command, measure, expected):
    placeholders = {
        "FOLDER": write_files(tmp_path / "raw", FILES),
        "ROOT": tmp_path / "warehouse",
    }
    assert (
        run(*[placeholders.get(arg, arg) for arg in command.split()])
        .selectExpr(measure)
        .first()[0]
        == expected
    )


def test_compact_and_export_a_table(spark, run, warehouse, set_conf):
    for _ in range(2):
        warehouse["clean.t"].append(spark.range(3))
    assert_same_rows(run("compact", warehouse.root, "clean.t"), [("clean.t", 6)])

    set_conf("spark.riskloom.jdbc.url", "jdbc:derby:memory:exported;create=true")
    run("export", warehouse.root, "clean.t")
    assert Database.from_session(spark).count(spark, "t") == 6


def test_refresh_database_loads_files_and_preserves_data_when_files_are_missing(
    spark, run, tmp_path, set_conf
):
    set_conf("spark.riskloom.jdbc.url", "jdbc:derby:memory:refreshed;create=true")
    run(
        "refresh-database", write_files(tmp_path / "raw", FILES), tmp_path / "warehouse"
    )
    with pytest.raises(FileNotFoundError):
        run(
            "refresh-database",
            write_files(tmp_path / "other", {"bureau.csv": ["a"]}),
            tmp_path / "warehouse",
        )
    assert Database.from_session(spark).count(spark, "application_train") == 60


def test_builtin_query_prints_results(spark, data_dir, capsys):
    assert "stored_scorecard" not in QUERIES
    assert main(["query", "class_balance", data_dir]) == 0
    assert "|target|n_rows|share" in capsys.readouterr().out
