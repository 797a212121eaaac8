"""Run a credit-risk data job on Spark."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.explanation import explain
from riskloom.models.training import TrainedModel
from riskloom.operators import file_profiles
from riskloom.operators.profiling import row_counts
from riskloom.plans import (
    chunked,
    clean_layer,
    decisions,
    definitions,
    end_to_end,
    loads,
    multiline,
    staging,
)
from riskloom.plans.feature_layer import MODELING_TABLE, clean_tables
from riskloom.plans.training import model_home, train_and_compare
from riskloom.queries import (
    features,
    loading,
    profiles,
    quality,
    scoring,
    streams,
    training,
)
from riskloom.schemas import APPLICATION_TEST, APPLICATION_TRAIN, HISTORY_SPECS, SOURCES
from riskloom.session import build_session
from riskloom.sources.deliveries import Delivery
from riskloom.sources.jdbc import Database
from riskloom.sources.warehouse import Table, Warehouse
from riskloom.streaming.payments import load_payment_files

# Built-in queries: every public function that takes (spark, data_dir) and returns a DataFrame.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (loading, quality, profiles, features, scoring, training, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation == "DataFrame"
}


def _count_table_rows(*tables: Table) -> DataFrame:
    return row_counts({table.name: table.read() for table in tables})


def _load_delivery(spark: SparkSession, args: Namespace) -> Delivery:
    return Delivery.from_folder(
        spark, args.folder, args.sources if "sources" in args else [args.source]
    )


def _get_table(spark: SparkSession, args: Namespace) -> Table:
    return Warehouse(spark, args.warehouse)[args.table]


def profile_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each column's inferred type, missing rate and maximum length before loading."""
    delivery = Delivery.in_place(spark, args.folder, args.sources)
    return file_profiles.profile_sources(delivery).orderBy("source_name", "ordinal")


def check_headers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare each file's header with its table's schema."""
    return file_profiles.detect_header_drift(_load_delivery(spark, args), SOURCES)


def derive_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer table schemas from the files' values and create the tables."""
    delivery = Delivery.in_place(spark, args.folder, args.sources)
    return definitions.create_derived_tables(delivery, Warehouse(spark, args.warehouse))


def smoke_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the first 100 records of each file into a scratch table as a smoke test."""
    return loads.smoke_load(
        Delivery.from_openings(spark, args.folder, [args.source]), SOURCES[args.source]
    )


def full_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite a typed table with the valid records from its source files."""
    table = _get_table(spark, args)
    loads.full_refresh(_load_delivery(spark, args), table, SOURCES[args.source])
    return _count_table_rows(table, table.rejects)


def refresh_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace a table of the database that spark.riskloom.jdbc.url names by the clean records of its files."""
    warehouse = Warehouse(spark, args.warehouse)
    loads.database_refresh(
        args.folder, Database.from_session(spark), warehouse, SOURCES[args.source]
    )
    export_table = warehouse[f"export.{args.source}"]
    return _count_table_rows(export_table, export_table.rejects)


def load_multiline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite a typed table from CSV files whose quoted fields contain line breaks."""
    table = _get_table(spark, args)
    multiline.load_multiline_records(args.folder, table, SOURCES[args.source])
    return _count_table_rows(table, table.rejects)


def load_columns(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append selected columns from the files to a typed table."""
    table = _get_table(spark, args)
    loads.load_columns(
        _load_delivery(spark, args), table, args.columns, spec=SOURCES[args.source]
    )
    return _count_table_rows(table, table.rejects)


def append_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append each file to a typed table atomically, and list the rejected files."""
    return loads.append_files(
        _load_delivery(spark, args), _get_table(spark, args), SOURCES[args.source]
    )


def stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the files into staging tables with all columns as strings."""
    return staging.stage_all_tables(
        _load_delivery(spark, args), Warehouse(spark, args.warehouse), args.sources
    )


def chunked_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage the files in batches; rerun the command to resume after an interruption."""
    return chunked.chunked_load(
        _load_delivery(spark, args),
        Warehouse(spark, args.warehouse),
        args.load_id,
        args.batch_size,
    )


def clean_histories(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the typed history tables and reconcile record counts."""
    delivery = Delivery.from_folder(spark, args.folder, HISTORY_SPECS)
    return clean_layer.clean_history_tables(delivery, Warehouse(spark, args.warehouse))


def build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build all layers from raw files to the modelling table; rerun the command to resume after an interruption."""
    return _count_table_rows(
        end_to_end.build_modeling_table_from_files(
            args.folder, Warehouse(spark, args.warehouse)
        )
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit, save and compare the three models from the clean layer, and score new applicants with the best."""
    warehouse = Warehouse(spark, args.warehouse)
    holdout = train_and_compare(clean_tables(warehouse), warehouse)
    return holdout.select("model", "auc", "average_precision", "is_best").distinct()


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the new applicants in the modelling table with a saved model."""
    warehouse = Warehouse(spark, args.warehouse)
    model = TrainedModel.load(spark, model_home(warehouse, args.model))
    applicants = warehouse[MODELING_TABLE].read()
    test_df = applicants.where("dataset = 'test'")
    train_df = applicants.where("dataset = 'train'")
    return explain(model, test_df, train_df) if args.explain else model.predict(test_df)


def train_to_decisions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit boosted trees on the clean layer, select the minimum-cost threshold and approve or refuse new applicants."""
    warehouse = Warehouse(spark, args.warehouse)
    decisions_df = decisions.train_and_decide(
        clean_tables(warehouse), warehouse, args.fp_cost, args.fn_cost
    )
    return decisions_df.where("dataset = 'test'").drop(
        "dataset", "target", "contributions", "base_value"
    )


def decide(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate decisions and reasons for new applicants in the modelling table using the saved model and threshold."""
    warehouse = Warehouse(spark, args.warehouse)
    policy = decisions.Policy.load(
        spark, model_home(warehouse, decisions.DECISION_MODEL_NAME)
    )
    return policy.decide(
        warehouse[MODELING_TABLE].read().where("dataset = 'test'")
    ).drop("contributions", "base_value")


def score_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the applicants in a folder of raw files with a saved model."""
    return decisions.score_delivery(
        args.folder, args.model_home, Warehouse(spark, args.warehouse)
    )


def watch_payments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream incoming payment files into a typed table with exactly-once semantics."""
    table = _get_table(spark, args)
    load_payment_files(args.folder, table, args.every).awaitTermination()
    return _count_table_rows(table)


def move(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move a table to another layer."""
    return _count_table_rows(_get_table(spark, args).move_to(args.layer))


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a table's small writes into a single folder."""
    table = _get_table(spark, args)
    table.compact()
    return _count_table_rows(table)


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append a table to the one of the same name in the database that spark.riskloom.jdbc.url names."""
    table = _get_table(spark, args)
    Database.from_session(spark).append(table.read(), table.short_name)
    return _count_table_rows(table)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query over the warehouse tables, referenced as layer.table."""
    for table in Warehouse(spark, args.warehouse).tables():
        table.register()
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query over a folder of Parquet tables."""
    return QUERIES[args.name](spark, args.data_dir)


ARGUMENTS = {
    "folder": {"help": "folder of CSV files whose names start with their source"},
    "warehouse": {"help": "root folder of the warehouse"},
    "table": {"help": "table as layer.name"},
    "layer": {"help": "layer to move to"},
    "load_id": {"help": "name of this load; a new one empties the staging tables"},
    "model": {"help": "logistic, forest or boosted"},
    "model_home": {
        "help": "folder of a saved model, such as warehouse/models/logistic"
    },
    "source": {
        "choices": list(SOURCES),
        "metavar": "source",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "the query"},
    "name": {"choices": list(QUERIES), "metavar": "name", "help": "one of %(choices)s"},
    "data_dir": {"help": "folder in which table t is t.parquet"},
    "--source": {
        "choices": [APPLICATION_TRAIN.name, APPLICATION_TEST.name],
        "default": APPLICATION_TRAIN.name,
    },
    "--sources": {
        "choices": list(SOURCES),
        "nargs": "+",
        "default": list(SOURCES),
        "metavar": "SOURCE",
    },
    "--columns": {
        "nargs": "+",
        "default": loads.FIRST_BATCH_COLUMNS,
        "metavar": "COLUMN",
    },
    "--batch-size": {"type": int, "default": chunked.BATCH_SIZE},
    "--fp-cost": {
        "type": int,
        "default": 1,
        "help": "cost of refusing a good applicant",
    },
    "--fn-cost": {"type": int, "default": 5, "help": "cost of approving a defaulter"},
    "--every": {"help": 'keep watching at this interval, such as "30 seconds"'},
    "--explain": {"action": "store_true", "help": "add each input's contribution"},
}

COMMANDS = {
    profile_files: "folder --sources",
    check_headers: "folder --sources",
    derive_tables: "folder warehouse --sources",
    smoke_load: "folder --source",
    full_refresh: "folder warehouse table --source",
    refresh_database: "folder warehouse --source",
    load_multiline: "folder warehouse table source",
    load_columns: "folder warehouse table --source --columns",
    append_files: "folder warehouse table --source",
    stage: "folder warehouse --sources",
    chunked_load: "folder warehouse load_id --sources --batch-size",
    clean_histories: "folder warehouse",
    build: "folder warehouse",
    train: "warehouse",
    predict: "warehouse model --explain",
    train_to_decisions: "warehouse --fp-cost --fn-cost",
    decide: "warehouse",
    score_delivery: "folder warehouse model_home",
    watch_payments: "folder warehouse table --every",
    move: "warehouse table layer",
    compact: "warehouse table",
    export: "warehouse table",
    sql: "warehouse statement",
    query: "name data_dir",
}


def build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    common.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="N",
        help="rows to show (default: %(default)s)",
    )

    parser = ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arguments in COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, parents=[common], help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    result = args.job(spark, args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0
