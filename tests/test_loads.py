"""Tests that loads quarantine invalid records, can be rerun, and resume after a failure. All data is synthetic."""

from __future__ import annotations

import random
from itertools import batched

import pytest

from riskloom.operators import cleaning
from riskloom.operators.lookup import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from riskloom.operators.validation import with_raw_rows
from riskloom.plans import chunked, clean_layer, multiline, staging
from riskloom.schemas import APPLICATION_TRAIN, BUREAU
from riskloom.sources.constraints import Constraints
from riskloom.sources.storage import list_names, get_shared_folder
from tests.building import make_delivery, make_df, stopped_at_commit
from tests.comparing import assert_same_rows
from tests.measuring import measured

SPEC = APPLICATION_TRAIN.only(
    ["sk_id_curr", "target", "code_gender", "amt_income_total"]
)
CREDITS_SPEC = BUREAU.only(["credit_id", "sk_id_curr"])
HEADER = "SK_ID_CURR,TARGET"


def make_applicant_delivery(spark, **files: list[str]):
    return make_delivery(
        spark, {f"application_train_{name}": lines for name, lines in files.items()}
    )


def collect_by_file(df) -> dict:
    return {row.file_name.rpartition("_")[2]: row[1:] for row in df.collect()}


def test_restaging_overwrites_only_rows_from_same_source(spark, warehouse):
    staging.stage_sources(
        make_delivery(spark, {"a_1": ["x", "1", "1,2"], "b_1": ["y", "3,4"]}),
        warehouse,
        ["a", "b"],
    )
    table = staging.stage_as_text(
        make_delivery(spark, {"a_2": ["z,X", " NA ,1e30", "5"]}), warehouse, "a"
    )

    assert_same_rows(table.read().select("z", "x"), [(" NA ", "1e30")])
    assert_same_rows(
        warehouse[staging.MALFORMED_TABLE].read().select("line_text"),
        [("5",), ("3,4",)],
    )


def test_chunked_load_resumes_without_losing_or_duplicating_batches(spark, warehouse):
    rng = random.Random(2)
    line_counts = {"a_long": 40, "a_short": 3, "a_empty": 0, "b_long": 13}
    files = {
        name: [
            "x",
            *(rng.choice([str(i % 5), str(i), "", "1,2"]) for i in range(n_lines)),
        ]
        for name, n_lines in line_counts.items()
    }
    expected_log, expected_staged = [], []
    for name, lines in files.items():
        records = [
            (line_no, text)
            for line_no, text in enumerate(lines, start=1)
            if text and line_no > 1
        ]
        for batch_no, batch in enumerate(batched(records, 4), start=1):
            valid = [
                (name, line_no, batch_no, text)
                for line_no, text in batch
                if "," not in text
            ]
            expected_log.append(
                (
                    name,
                    batch_no,
                    name[0],
                    batch[0][0],
                    batch[-1][0],
                    len(valid),
                    len(batch) - len(valid),
                )
            )
            expected_staged += valid

    delivery = make_delivery(spark, files)
    warehouse["staging.a"].append(
        make_df(spark, "stale string", [("from an earlier load",)])
    )
    with stopped_at_commit(chunked.BATCH_LOG_TABLE, number=3):
        chunked.chunked_load(
            delivery, warehouse, "march", batch_size=4, batches_per_wave=4
        )
    assert 0 < warehouse[chunked.BATCH_LOG_TABLE].read().count() < len(expected_log)

    assert_same_rows(
        chunked.chunked_load(
            delivery, warehouse, "march", batch_size=4, batches_per_wave=4
        ),
        expected_log,
    )
    assert_same_rows(
        warehouse["staging.a"].read().union(warehouse["staging.b"].read()),
        expected_staged,
    )


def test_chunked_load_of_small_files_resumes_between_table_commits_and_picks_up_new_file(
    spark, warehouse
):
    files = {f"{source}_{i}": ["x", str(i), "1,2"] for source in "ab" for i in range(3)}
    # The first commit creates staging.b. The second writes the first wave of batches, already committed to staging.a.
    with stopped_at_commit("staging.b", number=2):
        chunked.chunked_load(
            make_delivery(spark, files), warehouse, "march", batches_per_wave=4
        )
    assert (
        warehouse["staging.a"].read().count(),
        warehouse[chunked.BATCH_LOG_TABLE].read().count(),
    ) == (3, 0)

    extended_delivery = make_delivery(spark, {**files, "a_": ["x,y", "9,new"]})
    with pytest.raises(ValueError, match="begun with batches"):
        chunked.chunked_load(extended_delivery, warehouse, "march", batch_size=7)
    log_df = chunked.chunked_load(extended_delivery, warehouse, "march").select(
        "file_name", "n_rows", "n_malformed"
    )
    assert_same_rows(log_df, [("a_", 1, 0), *((name, 1, 1) for name in files)])
    assert_same_rows(
        warehouse["staging.a"].read().select("x", "y"),
        [("9", "new"), *((x, None) for x in "012")],
    )

    with pytest.raises(ValueError, match="has changed"):
        chunked.chunked_load(
            make_delivery(spark, {"a_0": ["x", "0"]}), warehouse, "march"
        )


def test_new_load_truncates_staging_tables_of_missing_sources(spark, warehouse):
    chunked.chunked_load(
        make_delivery(spark, {"a_1": ["x", "1"], "b_1": ["x", "2"]}), warehouse, "march"
    )
    assert chunked.chunked_load(
        make_delivery(spark, {"a_2": ["y"]}), warehouse, "april"
    ).isEmpty()
    assert (
        warehouse["staging.a"].read().isEmpty()
        and warehouse["staging.b"].read().isEmpty()
    )


def test_multiline_records_are_preserved_across_input_splits(
    spark, tmp_path, warehouse, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    values = [
        "a\nb",
        "\n\n",
        'say "hi",\r\nthen\rgo',
        "NA",
        "100%0A",
        f"{HEADER},CODE_GENDER\n" * 99,
        " padded ",
    ]
    records = [
        f'{key},0,"{value.replace('"', '""')}"' for key, value in enumerate(values)
    ]
    lines = [
        f"{HEADER},CODE_GENDER",
        *records,
        records[0],
        '7,0,""',
        '8,x,"a\nb"',
        '9,0,"never closed',
    ]
    (tmp_path / "application_train.csv").write_bytes("\r\n".join(lines).encode())
    table = warehouse["clean.applicants"]
    multiline.load_multiline_records(str(tmp_path), table, SPEC)

    assert_same_rows(
        table.read().select("sk_id_curr", "code_gender"),
        [*enumerate(values), (0, "a\nb"), (7, None)],
    )
    expected_rejects = [
        ('8,x,"a\nb"', "bad_number"),
        ('9,0,"never closed', "bad_quoting"),
    ]
    assert_same_rows(
        table.rejects.read().select("line_text", "reason"), expected_rejects
    )


def test_history_records_are_counted_in_exactly_one_category(spark, warehouse):
    card_lines = [
        "loan_id,sk_id_curr,month_offset,balance",
        "1,1,0,5",
        "1,1,0,5.0",
        "2,1,0,5",
        "2,1,0,6",
        "2,1,0,6",
    ]
    files = {
        "credit_card_balance_1": [*card_lines, "3,1,,5", "3,1,,5", "4,1"],
        "bureau_balance_1": [
            "credit_id,month_offset,days_past_due",
            "1,0,5",
            "1,0,6",
            "1,0,",
            "1,0,NA",
        ],
        "bureau_1": ["credit_id"],
    }
    reconciliation_df = clean_layer.clean_history_tables(
        make_delivery(spark, files), warehouse
    )

    expected = [
        ("credit_card_balance", 8, 1, 2, 2, 2, 1),
        ("bureau_balance", 4, 0, 0, 1, 0, 3),
        ("bureau", *[0] * 6),
    ]
    assert_same_rows(reconciliation_df, expected)
    assert_same_rows(
        warehouse["clean.credit_card_balance"].read().select("loan_id", "_line_no"),
        [(1, 2)],
    )


def make_staged_df(spark, rows):
    schema = "row_id bigint, extracted_at int, sk_id_curr string, target string, code_gender string"
    return make_df(spark, schema, rows).selectExpr(
        "*", "string(NULL) AS amt_income_total"
    )


def test_rejected_rows_are_written_unchanged_to_rejects_table(spark, warehouse):
    rows = [
        (1, 0, "7", "0", "F"),
        (2, 0, " 7.0", "0", "F"),
        (3, 0, "8", "NA", "F"),
        (4, 0, "8", "1", "NA"),
    ]
    table = warehouse["clean.applicants"]
    clean_layer.write_clean_table(make_staged_df(spark, rows), SPEC, ["row_id"], table)

    assert_same_rows(table.read(), [(8, 1, None, None, 4)])
    expected_rejects = [
        ("7", "0", "repeated_key"),
        (" 7.0", "0", "repeated_key"),
        ("8", "NA", "missing_required"),
    ]
    assert_same_rows(
        table.rejects.read().select("sk_id_curr", "target", "reason"), expected_rejects
    )


@pytest.mark.parametrize("broadcast_limit", [-1, DEFAULT_BROADCAST_LIMIT])
def test_assigns_reject_reasons_to_duplicates_conflicts_and_invalid_rows(
    spark, warehouse, set_conf, broadcast_limit
):
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    raw_values = [
        ("1", "5"),
        ("1.0", "5"),
        ("1", "5"),
        ("1", "6"),
        ("1", "x"),
        ("2", None),
        ("2", "5"),
        (None, None),
    ]
    rows = [(row_id, *values) for row_id, values in enumerate(raw_values)]
    staged_df = make_df(
        spark, "row_id bigint, credit_id string, sk_id_curr string", rows + rows[-2:]
    )
    table = warehouse["clean.bureau"]
    clean_layer.write_clean_table(staged_df, CREDITS_SPEC, ["row_id"], table)

    assert_same_rows(table.read(), [(2, 5, 6)])
    expected_rejects = [
        (0, "1", "5", "exact_copy", None, 2),
        (0, "1", "5", "repeated_key", ["credit_id"], 1),
        (3, "1", "6", "repeated_key", ["credit_id"], 1),
        (4, "1", "x", "bad_number", ["sk_id_curr"], 1),
        (5, "2", None, "missing_required", ["sk_id_curr"], 1),
        *[(6, "2", "5", "exact_copy", None, 1)] * 2,
        (7, None, None, "missing_required", ["credit_id", "sk_id_curr"], 1),
    ]
    assert_same_rows(table.rejects.read(), expected_rejects)

    clean_layer.write_clean_table(staged_df.limit(0), CREDITS_SPEC, ["row_id"], table)
    assert table.read().isEmpty() and table.rejects.read().isEmpty()


def test_all_reject_reasons_share_one_scan_of_typed_rows(spark, warehouse):
    rows = [
        *((n, str(n), "5") for n in range(1000)),
        (1000, "1", "5"),
        (1001, "2", "6"),
        (1002, "3", "x"),
    ]
    staged_df = make_df(
        spark, "row_id bigint, credit_id string, sk_id_curr string", rows
    )
    with measured(spark) as metrics:
        clean_layer.write_clean_table(
            staged_df, CREDITS_SPEC, ["row_id"], warehouse["clean.bureau"]
        )
    # One scan each for the keys, the validation results and the clean rows.
    assert round(metrics.rows_read / len(rows)) == 3


def test_large_invalid_rows_do_not_prevent_broadcasting_other_validation_results(
    spark, set_conf
):
    set_conf(BROADCAST_LIMIT_SETTING, 50_000)
    staged_df = make_staged_df(
        spark,
        [(1, 0, "7", "0", "F"), (2, 0, "7", "1", "F"), (3, 0, "8", "0", "F" * 100_000)],
    )
    validation_results = cleaning.clean_table(
        with_raw_rows(staged_df), SPEC, ["row_id"]
    ).verdicts
    with measured(spark) as metrics:
        rejects = (
            cleaning.get_rejected_rows(staged_df, validation_results, ["row_id"])
            .select("row_id", "reason")
            .collect()
        )
    assert_same_rows(
        rejects, [(1, "repeated_key"), (2, "repeated_key"), (3, "too_long")]
    )
    assert metrics.rows_shuffled == 0


def test_insert_staged_enforces_table_constraints_row_by_row(spark, warehouse):
    table = warehouse["clean.applicants"]
    table.create(SPEC.schema, Constraints.of(SPEC))
    table.append(make_df(spark, SPEC.schema, [(1, 0, None, None)]))
    new_rows = [
        row.split(",")
        for row in ("1,0,F", "7,x,F", "7,0," + "x" * 101, "7.0,1,M", "7,0,F", ",0,F")
    ]
    result_df = clean_layer.insert_staged(
        make_staged_df(spark, [(n, 0, *row) for n, row in enumerate(new_rows)]), table
    )

    expected = [
        "key_taken",
        "bad_number",
        "too_long",
        "inserted",
        "key_taken",
        "missing_required",
    ]
    assert_same_rows(result_df, zip(range(6), [1, 7, 7, 7, 7, None], expected))
    assert_same_rows(table.read(), [(1, 0, None, None), (7, 1, "M", None)])


def test_upsert_keeps_latest_valid_version_after_interrupted_merge(spark, warehouse):
    existing_rows = [(1, 0, "F", None), (2, 0, "F", None)]
    table = warehouse["clean.applicants"]
    table.append(make_df(spark, SPEC.schema, existing_rows))
    versions = [
        (1, 5, "1", "0", "M"),
        (2, 5, "1", "1", None),
        (3, 4, "1", "0", "M"),
        (4, 9, "1", "x", "M"),
    ]
    staged_df = make_staged_df(spark, [*versions, (5, 0, "3", "0", "M")])
    with stopped_at_commit(table.name):
        clean_layer.upsert_staged(staged_df, table, SPEC)
    assert_same_rows(table.read(), existing_rows)

    assert_same_rows(
        clean_layer.upsert_staged(staged_df, table, SPEC),
        [(1, "updated", 2), (3, "inserted", 5)],
    )
    assert_same_rows(
        table.read(), [(1, 1, None, None), (2, 0, "F", None), (3, 0, "M", None)]
    )
    assert_same_rows(
        table.rejects.read().select("row_id", "reason"), [(4, "bad_number")]
    )
