"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbsight.classes import CLASS_HEIGHTS_M, CLASS_IDS, EXPORT_CLASS_IDS
from kerbsight.jobs import evaluate, export, extract, reports
from kerbsight.jobs.catalog import RunCatalog
from kerbsight.jobs.revisions import CleanTable
from kerbsight.operators.dataset.configs import configured_classes
from kerbsight.operators.dataset.splits import SEED, VAL_FRACTION, saved_sides
from kerbsight.operators.evaluation.suppression import Postprocessing
from kerbsight.plans.catalog import TOPICS, all_queries, queries_for_topic
from kerbsight.session import build_session
from kerbsight.sinks.dataset import DatasetFolder
from kerbsight.sinks.tables import write_table
from kerbsight.sources import folders
from kerbsight.sources.clean import read_class_heights, read_clean
from kerbsight.sources.detections import read_detections
from kerbsight.sources.tables import read_table, read_table_at, table_location
from kerbsight.storage import join_path
from kerbsight.streaming.evaluation import LiveEvaluation
from kerbsight.streaming.experiments import ExperimentLeaders
from kerbsight.streaming.frames import CleanTableStream, OverdueFrames
from kerbsight.streaming.predictions import HourlyPredictions
from kerbsight.streaming.revisions import LabelFileStates
from kerbsight.streaming.runner import read_stream

_RAW_TABLES = ("image_files", "label_files", "calib_files")

# Job name -> (job class, streaming input tables, static input tables).
STREAMING_JOBS = {
    "clean_objects": (CleanTableStream, _RAW_TABLES, ()),
    "overdue_frames": (OverdueFrames, _RAW_TABLES, ()),
    "label_revisions": (LabelFileStates, ("label_revisions",), ()),
    "prediction_windows": (HourlyPredictions, ("predictions",), ()),
    "evaluation": (LiveEvaluation, ("predictions",), ("label_files",)),
    "best_runs": (ExperimentLeaders, ("run_files",), ("experiment_runs",)),
}

_PATH_ARG_HELP = {
    "images": "image folders, a .list of image files, or a .parquet table of them",
    "labels": "label folders, a .list of label files, or a .parquet table of them",
    "calibration": "calibration folders, a .list of calibration files, or a .parquet table of them",
    "configs": "a folder of dataset configs, or a .parquet table of them",
    "results": "a folder with one subfolder per training run, or a .parquet table of run files",
    "projects": "a folder with one subfolder per project, or a .parquet table of validation folders",
    "predictions": "the Parquet prediction log",
    "revisions": "a Parquet table of label revisions",
    "validator-results": "a Parquet table of validator results",
    "splits": "a Parquet table of saved splits",
    "config": "the config file of an exported dataset",
    "clean": "a stored clean table",
    "extraction": "the output folder of an extraction",
    "dataset": "the dataset's root folder",
    "data": "a folder that holds the input tables as <table>.parquet",
    "output": "the folder to write to",
}


def _load_raw_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> extract.RawInputs:
    return extract.RawInputs.at(spark, args.images, args.labels, args.calibration)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the clean table from raw image, label and calibration files."""
    heights = (
        read_class_heights(spark, args.heights) if args.heights else CLASS_HEIGHTS_M
    )
    extract.extract(
        _load_raw_inputs(spark, args),
        args.output,
        args.strict,
        args.single_file,
        heights,
    )


def _recalibrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Estimate class heights from the training split and run extraction with them."""
    splits_df = saved_sides(read_table_at(spark, args.splits, "saved_splits"))
    _, heights_df = extract.recalibrate(
        _load_raw_inputs(spark, args), splits_df, args.classes, args.output
    )
    heights_df.show()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a clean table as a training dataset."""
    clean_df = read_clean(spark, args.clean)
    images_df = folders.read_images(spark, args.images)
    export.build_dataset(
        clean_df, images_df, args.dataset, args.classes, args.val_fraction, args.seed
    )


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract and export the classes in a dataset config, resuming an interrupted run."""
    class_ids = configured_classes(
        folders.read_dataset_configs(spark, args.configs), args.config_name
    )
    if not class_ids:
        raise SystemExit(
            f"{args.configs} has no config {args.config_name} that names classes"
        )
    export.raw_to_dataset(_load_raw_inputs(spark, args), args.output, class_ids)


def _merge_revisions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of label revisions into a stored clean table."""
    CleanTable(spark, args.extraction).merge(
        read_table_at(spark, args.revisions, "label_revisions"),
        folders.read_text_files(spark, args.labels),
        folders.read_text_files(spark, args.calibration),
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update an exported dataset with the merged revisions."""
    revised_df = CleanTable(spark, args.extraction).revised_frames()
    images_df = folders.read_images(spark, args.images)
    export.refresh_dataset(revised_df, images_df, args.dataset).groupBy(
        "action"
    ).count().show()


def _list_stale_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a text listing of files that are no longer part of a dataset to a new folder."""
    DatasetFolder(spark, args.dataset).stale_files().write.text(args.output)


def _build_postprocessing(args: argparse.Namespace) -> Postprocessing:
    return Postprocessing(
        args.min_score, args.iou_pct, not args.class_agnostic, args.max_detections
    )


def _build_run_models(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    pairs = [entry.split("=", 1) for entry in args.weights or ()]
    return spark.createDataFrame(pairs, "run STRING, model STRING") if pairs else None


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate each run in a prediction log against raw labels and write its report."""
    predictions_df = read_table_at(spark, args.predictions, "predictions")
    labels_df = folders.read_text_files(spark, args.labels)
    evaluate.evaluate_runs(
        predictions_df,
        labels_df,
        args.output,
        _build_postprocessing(args),
        args.classes,
        _build_run_models(spark, args),
    ).show()


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate each run in a prediction log on an exported dataset's validation split and write its report."""
    predictions_df = read_table_at(spark, args.predictions, "predictions")
    evaluate.validate_on_export(
        args.config,
        predictions_df,
        args.output,
        _build_run_models(spark, args),
        _build_postprocessing(args),
    ).show()


def _score_saved(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate saved detections without postprocessing and write a report for each file."""
    if args.projects:
        detections_df = folders.read_validation_folders(spark, args.projects)
    else:
        detections_df = (
            spark.read.parquet(args.boxes)
            if args.boxes
            else read_detections(spark, args.detections)
        )
    labels_df = folders.read_text_files(spark, args.labels)
    evaluate.score_saved_predictions(
        detections_df, labels_df, args.output, class_ids=args.classes
    ).show()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each project's validation report from its latest validator result."""
    results_df = read_table_at(spark, args.validator_results, "validator_results")
    reports.write_validation_reports(
        results_df, folders.read_validation_folders(spark, args.projects), args.output
    )


def _ingest_predictions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load saved predictions.json files into one table of boxes."""
    validation_folders_df = folders.read_validation_folders(spark, args.projects)
    reports.ingest_prediction_files(
        validation_folders_df, args.output, args.id_digits, args.class_offset
    )


def _ingest_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a results folder into the run_files table used by the experiment queries."""
    write_table(
        folders.read_run_files(spark, args.results),
        table_location(args.data, "run_files"),
    )


def _catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new run files into the catalog of training runs."""
    catalog = RunCatalog(spark, args.output)
    catalog.update(folders.read_run_files(spark, args.results), args.batches)
    catalog.read().groupBy("state").count().show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query, show its first rows, and write the full result under --output if set."""
    query = all_queries()[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.data, args.output)
        if accepts_output
        else query(spark, args.data)
    )
    (
        write_table(result_df, join_path(args.output, "result"))
        if args.output
        else result_df
    ).show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table as files arrive in the table folders under --data."""
    job_cls, streaming_tables, static_tables = STREAMING_JOBS[args.name]
    inputs = [
        read_stream(
            spark, table_location(args.data, table), table, args.files_per_batch
        )
        for table in streaming_tables
    ]
    inputs += [read_table(spark, args.data, table) for table in static_tables]
    query = job_cls(spark, args.output).start(*inputs, interval=args.interval)
    if args.interval:
        spark.streams.awaitAnyTermination()
    else:
        query.awaitTermination()


def _parse_class_map(text: str) -> dict[str, int]:
    return {
        name: int(class_id)
        for name, class_id in (entry.split("=") for entry in text.split(","))
    }


def _add_classes_option(
    parser: argparse.ArgumentParser, default: dict[str, int]
) -> None:
    default_text = ",".join(f"{name}={class_id}" for name, class_id in default.items())
    parser.add_argument(
        "--classes",
        type=_parse_class_map,
        default=default,
        help=f"default: {default_text}",
    )


def _add_scoring_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--weights",
        nargs="+",
        metavar="RUN=PATH",
        help="the weights to name in each run's report",
    )
    parser.add_argument("--min-score", type=float, default=Postprocessing.min_score)
    parser.add_argument(
        "--iou-pct",
        type=int,
        default=Postprocessing.iou_pct,
        help="the suppression threshold",
    )
    parser.add_argument(
        "--class-agnostic", action="store_true", help="suppress across classes"
    )
    parser.add_argument(
        "--max-detections", type=int, default=Postprocessing.max_detections
    )


class _SingleOrListAction(argparse.Action):
    """Store a single path as a string, since only a single path can refer to a table or a file list."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, values if len(values) > 1 else values[0])


def _format_query_list() -> str:
    lines = []
    for topic in TOPICS:
        lines += [
            f"{topic}:",
            *(
                f"  {name:27}{query.__doc__}"
                for name, query in queries_for_topic(topic).items()
            ),
            "",
        ]
    return "\n".join(lines)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbsight", description="Object-detection data work on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not started through spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    raw_path_args = ("images", "labels", "calibration")

    def add_command(
        name: str, handler: Callable, *path_args: str, **parser_kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **parser_kwargs
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            multi_path_kwargs = (
                {"nargs": "+", "action": _SingleOrListAction}
                if path_arg in raw_path_args
                else {}
            )
            subparser.add_argument(
                f"--{path_arg}",
                required=True,
                help=_PATH_ARG_HELP[path_arg],
                **multi_path_kwargs,
            )
        return subparser

    subparser = add_command("extract", _extract, *raw_path_args, "output")
    subparser.add_argument(
        "--strict",
        action="store_true",
        help="stop at a faulty file instead of quarantining it",
    )
    subparser.add_argument(
        "--single-file",
        action="store_true",
        help="write the clean table as one Parquet file",
    )
    subparser.add_argument(
        "--heights",
        help="a table of the classes to keep and their heights, as recalibrate stores it",
    )

    subparser = add_command(
        "recalibrate", _recalibrate, *raw_path_args, "splits", "output"
    )
    subparser.add_argument(
        "--classes", nargs="+", required=True, help="the names of the classes to keep"
    )

    subparser = add_command("export", _export, "clean", "images", "dataset")
    _add_classes_option(subparser, EXPORT_CLASS_IDS)
    subparser.add_argument("--val-fraction", type=float, default=VAL_FRACTION)
    subparser.add_argument("--seed", type=int, default=SEED)

    add_command("prepare", _prepare, *raw_path_args, "configs", "output").add_argument(
        "--config-name", default="main.yaml"
    )
    add_command(
        "merge-revisions",
        _merge_revisions,
        "extraction",
        "revisions",
        "labels",
        "calibration",
    )
    add_command("refresh", _refresh, "extraction", "images", "dataset")
    add_command("stale-files", _list_stale_files, "dataset", "output")

    subparser = add_command("evaluate", _evaluate, "predictions", "labels", "output")
    _add_scoring_options(subparser)
    _add_classes_option(subparser, CLASS_IDS)
    _add_scoring_options(
        add_command("validate", _validate, "config", "predictions", "output")
    )

    subparser = add_command("score-saved", _score_saved, "labels", "output")
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--projects", help=_PATH_ARG_HELP["projects"])
    source_group.add_argument("--boxes", help="the table that ingest-predictions wrote")
    source_group.add_argument(
        "--detections", help="the detections folder that evaluate wrote"
    )
    _add_classes_option(subparser, CLASS_IDS)

    add_command("report", _report, "validator-results", "projects", "output")
    subparser = add_command(
        "ingest-predictions", _ingest_predictions, "projects", "output"
    )
    subparser.add_argument(
        "--id-digits", type=int, default=8, help="pad integer image ids to this length"
    )
    subparser.add_argument(
        "--class-offset", type=int, default=0, help="the category id of the first class"
    )

    add_command("ingest-runs", _ingest_runs, "results", "data")
    add_command("catalog", _catalog, "results", "output").add_argument(
        "--batches", type=int, default=1
    )

    subparser = add_command(
        "query",
        _query,
        "data",
        epilog=_format_query_list(),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    subparser.add_argument("name", choices=all_queries(), metavar="name")
    subparser.add_argument("--output", help=_PATH_ARG_HELP["output"])

    subparser = add_command("stream", _stream, "data", "output")
    subparser.add_argument("name", choices=STREAMING_JOBS)
    subparser.add_argument(
        "--interval",
        help="keep running, such as every '1 minute'; otherwise end when up to date",
    )
    subparser.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("kerbsight").setLevel(logging.INFO)
    args.run(build_session(master=args.master), args)
