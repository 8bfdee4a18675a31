"""CLI entry point. Run ``python -m tillwatch`` or ``spark-submit tillwatch/__main__.py``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwatch.catalog import all_queries
from tillwatch.columns import DATASET_TABLES
from tillwatch.errors import LoadError, MissingInputError, UnusableDataError
from tillwatch.features.baseline import CategoryBaseline
from tillwatch.models.fitting import TREES
from tillwatch.models.packaged import FraudModel
from tillwatch.models.releases import load_latest_released_model
from tillwatch.operators.reshape import create_literal_df
from tillwatch.plans import modelling
from tillwatch.plans.file_scoring import score_csv_batch
from tillwatch.plans.ingest import (
    append_new_files,
    reconcile,
    replace_raw_table,
    replace_tables,
)
from tillwatch.plans.transfer import append_tables, export_tables, import_tables
from tillwatch.plans.workflow import STAGES, Workflow
from tillwatch.session import build_session
from tillwatch.sources.database import Database
from tillwatch.sources.files import Location
from tillwatch.sources.inbox import Inbox, NamedFiles
from tillwatch.sources.tables import run_sql
from tillwatch.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 60

# Summary table for each workflow stage.
STAGE_REPORTS = {
    "load": "load_progress",
    "profile": "fraud_profile",
    "features": "category_baseline",
    "train": "leaderboard",
    "evaluate": "holdout_report",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        result_df = args.action(build_session(args.master, dict(args.conf)), args)
        if args.out:
            result_df.write.parquet(args.out)
        else:
            result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    except (
        MissingInputError,
        UnusableDataError,
        LoadError,
        AnalysisException,
    ) as error:
        print(f"tillwatch: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        if error.__cause__:
            print(error.__cause__, file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    dataset_paths = {
        key: Location(spark, vars(args)[key])
        for key in DATASET_TABLES
        if vars(args)[key]
    }
    if args.inbox and dataset_paths:
        raise UnusableDataError("Give either --inbox or --train and --test.")
    inbox = Inbox(Location(spark, args.inbox)) if args.inbox else None
    workflow = Workflow(
        Warehouse(spark, args.warehouse),
        NamedFiles(dataset_paths) if dataset_paths else inbox,
        **_get_tree_params(args),
        feature_format=args.feature_format,
        block_rows=args.block_rows,
        train_rows=args.train_rows,
        holdout_rows=args.holdout_rows,
        own_holdout_means=args.own_holdout_means,
    )
    if not args.stage:
        return workflow.run()
    workflow.run_stage(args.stage)
    return workflow.warehouse.read(STAGE_REPORTS[args.stage])


def _append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    append_new_files(warehouse, Inbox(Location(spark, args.inbox)))
    return reconcile(warehouse.snapshot())


def _load_raw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    with Warehouse(spark, args.warehouse).change() as change:
        counts = replace_raw_table(change, args.table, args.files)
    return create_literal_df(
        spark, [tuple(counts.values())], "n_rows bigint, n_misfits bigint"
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    counts = export_tables(
        Warehouse(spark, args.warehouse).snapshot(), Database.configured(spark)
    )
    return create_literal_df(spark, counts.items(), "table string, n_rows bigint")


def _append_to_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    database = Database.configured(spark)
    staging = Warehouse(spark, args.staging)
    with staging.change() as change:
        replace_tables(change, Inbox(Location(spark, args.inbox)).deliveries())
    counts = [
        (table, *row_counts)
        for table, row_counts in append_tables(staging.snapshot(), database).items()
    ]
    return create_literal_df(
        spark, counts, "table string, rows_before bigint, rows_after bigint"
    )


def _publish_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    output_dir = Location(spark, args.to)
    baseline = CategoryBaseline.fit(snapshot.read("fraud_train"))
    modelling.publish_features(
        snapshot.read(DATASET_TABLES[args.dataset]), baseline, output_dir
    )
    return output_dir.listing().select("path", "length")


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    features_dir = Location(spark, args.features)
    with warehouse.change() as change:
        modelling.select_model_from_folder(
            change, features_dir, **_get_tree_params(args)
        )
    return warehouse.read("leaderboard")


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    model_store = Warehouse(spark, args.model)
    if args.features:
        scores_df = modelling.score_feature_folder(
            model_store.snapshot(), Location(spark, args.features)
        )
        return warehouse.save("folder_scores", scores_df)
    if (model_store.root / "model_releases.parquet").exists():
        model = load_latest_released_model(spark, args.model)
    else:
        model = FraudModel.load(model_store.snapshot())
    batch = NamedFiles({"delivered": Location(spark, args.files)}).delivery()
    if not batch.blocks.count():
        raise MissingInputError(f"There are no CSV files at {args.files}.")
    with warehouse.change() as change:
        score_csv_batch(change, batch, model)
    return warehouse.read("file_scores")


def _get_tree_params(args: argparse.Namespace) -> dict[str, int | None]:
    return {"trees": args.trees, "max_depth": args.max_depth, "max_bins": args.max_bins}


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    with Warehouse(spark, args.warehouse).change() as change:
        counts = import_tables(change, Database.configured(spark), args.key)
    return create_literal_df(spark, counts.items(), "table string, n_rows bigint")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = all_queries()[args.name]
    if not args.warehouse:
        return query(spark, args.data)
    if "warehouse" not in inspect.signature(query).parameters:
        raise UnusableDataError(
            f"{args.name} takes no warehouse. Use --out to keep its result."
        )
    return query(spark, args.data, warehouse=Warehouse(spark, args.warehouse))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    tables = {name: snapshot.read(name) for name in snapshot.table_names()}
    return run_sql(spark, args.statement, tables)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Card-fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the ready-made queries")

    def add_command(name: str, action, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("--master", help="a Spark master such as local[8]")
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
        subparser.add_argument(
            "--out", help="a new folder for the result, instead of printing it"
        )
        return subparser

    def add_tree_options(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--trees", type=int, default=TREES, help="trees per model"
        )
        subparser.add_argument(
            "--max-depth", type=int, help="the depth limit of every tree"
        )
        subparser.add_argument(
            "--max-bins", type=int, help="ranges to cut each feature into"
        )

    run_parser = add_command(
        "run", _run, "load, profile, derive features, train and evaluate; resumable"
    )
    run_parser.add_argument(
        "--warehouse", required=True, help="the folder for tables and the model"
    )
    run_parser.add_argument(
        "--inbox", help="a folder with CSV files under train/ and test/"
    )
    run_parser.add_argument(
        "--train", help="instead of an inbox: the training CSV file or folder"
    )
    run_parser.add_argument(
        "--test", help="instead of an inbox: the holdout CSV file or folder"
    )
    run_parser.add_argument(
        "--stage", choices=STAGES, help="run only this stage, even if it has finished"
    )
    add_tree_options(run_parser)
    run_parser.add_argument(
        "--feature-format", choices=["csv", "parquet"], default="csv"
    )
    run_parser.add_argument(
        "--block-rows", type=int, help="take training means within blocks of rows"
    )
    run_parser.add_argument(
        "--train-rows", type=int, help="train on only so many first rows"
    )
    run_parser.add_argument(
        "--holdout-rows", type=int, help="evaluate on only so many first rows"
    )
    run_parser.add_argument(
        "--own-holdout-means", action="store_true", help="use the holdout's means"
    )

    append_parser = add_command(
        "append", _append, "add an inbox's new files to the tables and reconcile them"
    )
    append_parser.add_argument("--warehouse", required=True)
    append_parser.add_argument("--inbox", required=True)

    load_raw_parser = add_command(
        "load-raw", _load_raw, "make any CSV files a typed table, refusing no line"
    )
    load_raw_parser.add_argument("--files", required=True, help="a CSV file or folder")
    load_raw_parser.add_argument("--table", required=True)
    load_raw_parser.add_argument("--warehouse", required=True)

    features_parser = add_command(
        "features", _publish_features, "write a table's features to a CSV folder"
    )
    features_parser.add_argument("--warehouse", required=True)
    features_parser.add_argument("--dataset", choices=DATASET_TABLES, default="train")
    features_parser.add_argument("--to", required=True, help="a new or empty folder")

    train_parser = add_command(
        "train", _train, "fit both models on a feature folder and save the better one"
    )
    train_parser.add_argument(
        "--features", required=True, help="CSV files of numbers, with row_id"
    )
    train_parser.add_argument(
        "--warehouse", required=True, help="where to save the model"
    )
    add_tree_options(train_parser)

    score_parser = add_command("score", _score, "score files with the model in service")
    score_parser.add_argument(
        "--model", required=True, help="a warehouse, or a folder of released models"
    )
    score_parser.add_argument(
        "--warehouse", required=True, help="where to write the scores"
    )
    input_group = score_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--files", help="a CSV file or folder of transactions")
    input_group.add_argument("--features", help="a folder of feature files")

    export_parser = add_command(
        "export", _export, "copy the transaction tables into the session's database"
    )
    export_parser.add_argument("--warehouse", required=True)

    export_files_parser = add_command(
        "export-files", _append_to_database, "add an inbox to the database's tables"
    )
    export_files_parser.add_argument("--inbox", required=True)
    export_files_parser.add_argument(
        "--staging", required=True, help="a warehouse for this delivery's rows"
    )

    import_parser = add_command(
        "import", _import, "take the transaction tables from the session's database"
    )
    import_parser.add_argument("--warehouse", required=True)
    import_parser.add_argument(
        "--key", default="row_id", help="an integer column to divide the reading by"
    )

    query_parser = add_command(
        "query", _query, "run a ready-made query on a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    query_parser.add_argument(
        "--warehouse", help="where to keep the tables that the query writes"
    )

    sql_parser = add_command("sql", _sql, "run SQL over the tables of a warehouse")
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--warehouse", required=True)
    return parser
