"""Test atomic warehouse writes and JDBC round trips."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from riskloom.schemas import APPLICATION_TRAIN
from riskloom.sources import storage
from riskloom.sources import warehouse as warehouse_module
from riskloom.sources.constraints import Constraints, ConstraintViolation
from riskloom.sources.jdbc import Database
from riskloom.sources.warehouse import WriteStep, Warehouse
from tests.building import make_df, stopped_at_commit
from tests.comparing import assert_same_rows

ID_NAME_SCHEMA = "id bigint, name string"
SPEC = APPLICATION_TRAIN.only(["sk_id_curr", "target", "code_gender"])


def test_failed_replace_all_leaves_all_tables_unchanged(spark, warehouse):
    original_df = make_df(spark, ID_NAME_SCHEMA, [(1, "old")])
    warehouse.replace_all({"clean.a": original_df, "clean.b": original_df})
    failing_df = spark.range(100).selectExpr(
        "id", "if(id < 99, 'new', raise_error('lost on the way')) AS name"
    )
    with pytest.raises(Exception, match="lost on the way"):
        warehouse.replace_all(
            {
                "clean.a": make_df(spark, ID_NAME_SCHEMA, [(2, "new")]),
                "clean.b": failing_df,
            }
        )

    reopened_tables = Warehouse(spark, warehouse.root).tables()
    assert [table.name for table in reopened_tables] == ["clean.a", "clean.b"]
    for table in reopened_tables:
        assert_same_rows(table.read(), original_df)


def test_append_resolves_columns_by_name_and_preserves_existing_files(spark, warehouse):
    table = warehouse["clean.t"]
    table.append(make_df(spark, ID_NAME_SCHEMA, [(1, "a")]))
    snapshot_df = table.read()
    table.append(make_df(spark, "NAME string, id int", [("b", 2)]))
    table.append(make_df(spark, "id bigint", [(3,)]))
    with pytest.raises(ValueError, match="no column"):
        table.append(make_df(spark, "id bigint, other string", [(4, "x")]))

    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (3, None)])
    assert_same_rows(snapshot_df, [(1, "a")])
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())


def test_truncate_preserves_schema_and_create_preserves_rows(spark, warehouse):
    table = warehouse["clean.t"]
    table.append(make_df(spark, ID_NAME_SCHEMA, [(1, "a")]))
    table.create(StructType.fromDDL("other int"))
    assert_same_rows(table.read(), [(1, "a")])

    table.truncate()
    table.register()
    for df in (table.read(), spark.table(table.sql_name)):
        assert (df.dtypes, df.count()) == ([("id", "bigint"), ("name", "string")], 0)


def test_write_steps_are_idempotent_across_compactions(spark, warehouse):
    table = warehouse["clean.t"]
    for value, step in enumerate(
        [
            WriteStep("load", 0),
            WriteStep("load", 1),
            WriteStep("load", 1),
            WriteStep("load", 0),
            WriteStep("next"),
        ]
    ):
        table.append(make_df(spark, "value int", [(value,)]), step)
        table.compact()
    assert_same_rows(table.read(), [(0,), (1,), (4,)])


def test_upserts_keep_latest_row_per_key_before_and_after_merge(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "UPSERTS_PER_MERGE", 2)
    table, expected = warehouse["clean.t"], {}
    for updates in [
        {1: "a", 2: "a"},
        {2: "b", 3: "b"},
        {2: None, 4: "c"},
        {1: "d"},
        {3: "e"},
    ]:
        table.upsert(
            make_df(
                spark,
                "name string, id bigint",
                [(name, key) for key, name in updates.items()],
            ),
            ["id"],
        )
        table.register()
        expected |= updates
        for df in (table.read(), spark.table(table.sql_name)):
            assert_same_rows(df, [(name, key) for key, name in expected.items()])


def test_repeated_upserts_and_later_appends_preserve_existing_files(spark, warehouse):
    table = warehouse["clean.t"]
    table.append(spark.range(1000).selectExpr("id", "'base' AS name"))
    base_files = set(table.read().inputFiles())
    for i in range(20):
        table.upsert(make_df(spark, ID_NAME_SCHEMA, [(i % 15, str(i))]), ["id"])
    upserted_files = set(table.read().inputFiles())
    table.append(make_df(spark, ID_NAME_SCHEMA, [(3, "appended")]))

    assert base_files < upserted_files < set(table.read().inputFiles())
    assert len({file.rpartition("/")[0] for file in upserted_files}) == 1 + 2 + 4
    assert_same_rows(
        table.read().where("id IN (3, 9, 15)"),
        [(3, "18"), (3, "appended"), (9, "9"), (15, "base")],
    )


def test_constraints_are_enforced_after_move_and_truncate(spark, warehouse):
    def assert_constraints_enforced(table) -> None:
        table.append(make_df(spark, SPEC.schema, [(1, 0, "é" * 100)]))
        violations = {
            "target is null": (2, None, "F"),
            "key 1 is taken": (1, 1, "F"),
            "more than 100": (2, 0, "x" * 101),
        }
        for message, row in violations.items():
            with pytest.raises(ConstraintViolation, match=message):
                table.append(make_df(spark, SPEC.schema, [(9, 0, "F"), row]))
        assert_same_rows(table.read().select("sk_id_curr"), [(1,)])

    warehouse["staging.t"].create(SPEC.schema, Constraints.of(SPEC))
    assert_constraints_enforced(warehouse["staging.t"].move_to("clean"))
    reopened_table = Warehouse(spark, warehouse.root)["clean.t"]
    reopened_table.truncate()
    assert_constraints_enforced(reopened_table)

    reopened_table.upsert(make_df(spark, SPEC.schema, [(1, 1, "M")]), ["sk_id_curr"])
    with pytest.raises(ConstraintViolation):
        reopened_table.replace(make_df(spark, SPEC.schema, [(5, 0, "F")] * 2))
    assert_same_rows(reopened_table.read(), [(1, 1, "M")])


def test_duplicate_key_check_does_not_shuffle_stored_keys(spark, capsys):
    new_df = make_df(spark, "id bigint", [(5,), (-1,), (-1,), (-2,)])
    stored_df = spark.range(100_000)
    duplicates_df = Constraints(["id"]).taken_keys(new_df, stored_df)
    duplicates_df.explain()
    assert " Exchange " not in capsys.readouterr().out
    assert_same_rows(duplicates_df, [(5,), (-1,)])


def test_duplicate_key_check_handles_input_too_large_to_broadcast(spark, no_broadcasts):
    duplicates_df = Constraints(["id"]).taken_keys(
        spark.range(998, 2000), spark.range(1000)
    )
    assert_same_rows(duplicates_df, [(998,), (999,)])


def test_interrupted_move_preserves_source_table_and_can_be_retried(spark, warehouse):
    table = warehouse["public.t"]
    table.append(make_df(spark, ID_NAME_SCHEMA, [(1, "a")]))
    table.register()
    with stopped_at_commit("public.t"):
        table.move_to("staging")
    assert_same_rows(table.read(), [(1, "a")])

    moved_table = table.move_to("staging")
    warehouse.create_layers()
    assert_same_rows(spark.table(moved_table.sql_name), [(1, "a")])
    assert not table.exists() and not spark.catalog.tableExists(table.sql_name)


def test_move_does_not_overwrite_existing_table(spark, warehouse):
    warehouse.replace_all({"public.t": spark.range(1), "staging.t": spark.range(2)})
    with pytest.raises(FileExistsError):
        warehouse["public.t"].move_to("staging")


@pytest.mark.parametrize("name", ["t", "clean.../t", "clean.a.b", ".t"])
def test_rejects_malformed_table_names_and_path_traversal(warehouse, name):
    with pytest.raises(ValueError):
        warehouse[name]


def test_materialize_writes_to_shared_folder(spark):
    shared_path = storage.uri_path(spark, storage.get_shared_folder(spark))
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(shared_path in file for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert storage.get_shared_folder(cluster_session) == "hdfs:///shared"


@pytest.mark.parametrize("batch_size, max_connections", [(1, 3), (1000, 1)])
def test_jdbc_round_trip_preserves_rows(spark, batch_size, max_connections):
    in_memory_db = Database.from_session(spark, or_in_memory=True)
    database = replace(
        in_memory_db, batch_size=batch_size, max_connections=max_connections
    )
    rows = [
        (1, 0, " it's ", "-99999999999.999"),
        (2, 1, "😀" * 100, "0.001"),
        (3, 0, "", None),
        (9, 0, None, 5),
    ]
    df = make_df(
        spark, "id bigint, label smallint, note string, amount decimal(14,3)", rows
    )

    assert database.append(df.where("id < 3"), "applicants") == 2
    assert (
        database.append(df.where("id >= 3").select(*reversed(df.columns)), "applicants")
        == 2
    )
    assert_same_rows(database.read(spark, "applicants", "id", 2, 5), df)


def test_jdbc_refresh_is_idempotent_and_preserves_rows_on_failure(spark):
    database = Database.from_session(spark, or_in_memory=True)
    new_rows = [(2, 1, "😀" * 100), (3, 0, None), (4, 0, " f ")]
    for rows in ([(1, 0, "old")], new_rows, new_rows):
        assert database.refresh(
            make_df(spark, SPEC.schema, rows), "applicants", SPEC
        ) == len(rows)
    for invalid_rows in ([(7, 0, "F")] * 2, [(None, 0, "F")], [(7, None, "F")]):
        with pytest.raises(Exception, match="duplicate key|NULL value"):
            database.refresh(
                make_df(spark, SPEC.schema, invalid_rows), "applicants", SPEC
            )
    assert_same_rows(database.read(spark, "applicants", "sk_id_curr", 0, 9), new_rows)


def test_database_requires_jdbc_url_and_hides_password_in_repr(spark, set_conf):
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_session(spark)
    # The URL and password are dummy test values.
    set_conf("spark.riskloom.jdbc.url", "jdbc:postgresql://db.invalid/lending")
    set_conf("spark.riskloom.jdbc.password", "made-up")
    database = Database.from_session(spark)
    assert database.options == {"password": "made-up"} and "made-up" not in repr(
        database
    )
