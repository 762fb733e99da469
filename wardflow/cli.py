"""Run the hospital data pipelines and query the warehouse."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from wardflow.functions.dates import parse_day
from wardflow.named_queries import named_queries
from wardflow.plans.audit import quality, runs
from wardflow.plans.evaluation.metrics import build_confusion_rows
from wardflow.plans.export.bootstrap import bootstrap
from wardflow.plans.export.load import load_export, get_load_status, get_load_summary
from wardflow.plans.operations import alerts, overview
from wardflow.plans.operations.activity import Activity
from wardflow.plans.operations.daily_report import DailyReports
from wardflow.plans.patients import browse
from wardflow.plans.radiographs.attach import attach_images, match_images_to_patients
from wardflow.plans.radiographs.browse import radiographs_page
from wardflow.plans.radiographs.classifications import find_classification
from wardflow.plans.radiographs.ingest import ingest_folder, read_stored_images
from wardflow.plans.training import diagnosis, jobs
from wardflow.plans.training.dataset import check_layout
from wardflow.plans.training.fitting import WEIGHT_MODES, TrainingSettings, read_log
from wardflow.plans.triage.assessment import rule_catalogue
from wardflow.plans.triage.intake import register_walk_ins
from wardflow.schemas import TEXT, TRIAGE_REQUEST, build_struct
from wardflow.session import build_session
from wardflow.sources.folders import read_folder, read_paths, ensure_min_partitions
from wardflow.storage.folder import Folder
from wardflow.storage.tables import create_literal_df
from wardflow.storage.warehouse import Warehouse
from wardflow.streaming.images import watch_image_folder
from wardflow.streaming.inbox import watch_inbox_folder

DEFAULT_LOOKBACK = timedelta(hours=24)

Options = argparse.Namespace
Handler = Callable[[Warehouse, Options], DataFrame | None]
Argument = tuple[str, dict]

_COMMANDS: dict[str, tuple[Handler, Sequence[Argument]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result as JSON Lines or write it as Parquet."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardflow").setLevel(logging.INFO)

    result_df = options.handler(Warehouse(build_session(), options.warehouse), options)
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
        return
    for row in result_df.toLocalIterator():
        print(json.dumps(row.asDict(recursive=True), ensure_ascii=False, default=str))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardflow", description=__doc__)
    parser.add_argument(
        "--warehouse",
        default="warehouse",
        help="folder of the stored data; on a cluster, a full URI",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet, instead of printing it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, kwargs in arguments:
            subparser.add_argument(flag, **kwargs)
    return parser


def _command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _arg(flag: str, **kwargs: object) -> Argument:
    return flag, kwargs


def _activity(warehouse: Warehouse) -> Activity:
    return Activity.of(
        warehouse.runs.read(), warehouse.quality.read(), warehouse.patients.read()
    )


def _get_recent_activity(warehouse: Warehouse, options: Options) -> Activity:
    return _activity(warehouse).since(
        options.since or warehouse.clock() - DEFAULT_LOOKBACK
    )


def _read_dataset(warehouse: Warehouse, options: Options) -> DataFrame:
    check_layout(warehouse, read_paths(warehouse.spark, options.dataset))
    return ensure_min_partitions(read_folder(warehouse.spark, options.dataset))


_MULTILINE_ARG = _arg(
    "--multiline", action="store_true", help="quoted CSV fields may hold line breaks"
)
_INTERVAL_ARG = _arg(
    "--every",
    help="keep watching at this interval, e.g. '30 seconds'; by default stop once caught up",
)
_SINCE_ARG = _arg(
    "--since", type=datetime.fromisoformat, help="an ISO time; by default 24 hours ago"
)
_DATE_ARG = _arg(
    "--date", type=parse_day, help="one day as yyyy-MM-dd; by default all days"
)
_THRESHOLD_ARG = _arg(
    "--threshold",
    type=float,
    default=quality.RATE_THRESHOLD,
    help="alert above this rejection rate",
)
_PAGINATION_ARGS = _arg("--limit", type=int, default=50), _arg(
    "--offset", type=int, default=0
)


@_command("bootstrap", _arg("raw_folder"), _MULTILINE_ARG)
def _bootstrap(warehouse: Warehouse, options: Options) -> DataFrame:
    """Start up from a folder with patients.csv, admissions.csv and images."""
    return bootstrap(warehouse, options.raw_folder, multiline=options.multiline).summary


@_command(
    "load",
    _arg("patients_csv"),
    _arg("admissions_csv"),
    _arg("--trigger", default="manual"),
    _arg("--run-id"),
    _MULTILINE_ARG,
)
def _load(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load a CSV export into the patients table."""
    csv_paths = options.patients_csv, options.admissions_csv
    run = load_export(
        warehouse,
        *csv_paths,
        options.trigger,
        options.run_id,
        multiline=options.multiline
    )
    return get_load_summary(warehouse, run.run_id)


@_command(
    "status",
    _arg("--run-id", help="show how this run ended and what is stored, instead"),
)
def _status(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show the most recently started load."""
    return (
        get_load_status(warehouse, options.run_id)
        if options.run_id
        else runs.get_latest_run(warehouse.runs.read())
    )


@_command("watch-inbox", _arg("folder"), _INTERVAL_ARG)
def _watch_inbox(warehouse: Warehouse, options: Options) -> None:
    """Load each complete file pair once, from the root of <folder> or from <folder>/<drop number>/."""
    watch_inbox_folder(warehouse, options.folder, options.every).awaitTermination()


@_command("ingest-images", _arg("location"))
def _ingest_images(warehouse: Warehouse, options: Options) -> DataFrame:
    """Ingest radiographs from a folder or a single file and attach them to their patients."""
    matches = match_images_to_patients(
        warehouse, ingest_folder(warehouse, options.location)
    )
    attach_images(warehouse, matches)
    return matches.pictures


@_command("watch-images", _arg("folder"), _INTERVAL_ARG)
def _watch_images(warehouse: Warehouse, options: Options) -> None:
    """Ingest and attach radiographs as they land in a folder."""
    watch_image_folder(warehouse, options.folder, options.every).awaitTermination()


@_command(
    "triage",
    _arg("forms"),
    _arg("--format", choices=["json", "parquet"], default="json"),
)
def _triage(warehouse: Warehouse, options: Options) -> DataFrame:
    """Triage and register patients from walk-in forms."""
    forms_df = warehouse.spark.read.load(
        options.forms, options.format, TRIAGE_REQUEST, mode="FAILFAST"
    )
    return register_walk_ins(warehouse, forms_df)


@_command("triage-rules")
def _triage_rules(warehouse: Warehouse, _: Options) -> DataFrame:
    """List the active triage rules."""
    return rule_catalogue(warehouse.spark)


@_command(
    "train",
    _arg("dataset"),
    _arg("model"),
    _arg("--seed", type=int, default=TrainingSettings.seed),
    _arg("--max-epochs", type=int, default=TrainingSettings.max_epochs),
    _arg(
        "--weight-mode",
        choices=list(WEIGHT_MODES),
        default=TrainingSettings.weight_mode,
    ),
    _arg(
        "--shards",
        type=int,
        default=TrainingSettings.n_shards,
        help="parallel runs that are averaged in each epoch",
    ),
)
def _train(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train the radiograph classifier on a labelled dataset and save the model."""
    settings = TrainingSettings(
        options.seed, options.max_epochs, options.weight_mode, options.shards
    )
    jobs.train_model(
        warehouse, _read_dataset(warehouse, options), options.model, settings
    )
    return read_log(warehouse.spark, Folder(options.model))


@_command("reevaluate", _arg("dataset"), _arg("model"))
def _reevaluate(warehouse: Warehouse, options: Options) -> DataFrame:
    """Regenerate a saved model's evaluation report without retraining."""
    return build_confusion_rows(
        jobs.reevaluate_model(
            warehouse, _read_dataset(warehouse, options), options.model
        ),
        ["rule"],
    )


@_command("model-health", _arg("model"))
def _model_health(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show a saved model's metadata and whether its evaluation report indicates a degenerate model."""
    return diagnosis.check_trained_model_health(warehouse.spark, options.model)


@_command("diagnose", _arg("dataset"), _arg("model"))
def _diagnose(warehouse: Warehouse, options: Options) -> DataFrame:
    """Check a saved model against its dataset: class order, split sizes, input brightness and test metrics."""
    return diagnosis.diagnose_model(_read_dataset(warehouse, options), options.model)


@_command(
    "classify",
    _arg("model"),
    _arg("--prefix", default="", help="only keys that start with this"),
)
def _classify(warehouse: Warehouse, options: Options) -> DataFrame:
    """Classify the stored radiographs and write the results to the patient documents."""
    return jobs.classify_images(
        warehouse, read_stored_images(warehouse, options.prefix), options.model
    )


@_command(
    "classify-keys",
    _arg("model"),
    _arg("keys", nargs="*", help="by default, all that lack a classification"),
)
def _classify_keys(warehouse: Warehouse, options: Options) -> DataFrame:
    """Classify radiographs by object key and report keys that are missing, invalid or not linked to a patient."""
    keys_df = create_literal_df(
        warehouse.spark,
        [{"object_key": key} for key in options.keys],
        build_struct(object_key=TEXT),
    )
    return jobs.classify_keys(
        warehouse, options.model, keys_df if options.keys else None
    )


@_command("notices")
def _notices(warehouse: Warehouse, _: Options) -> DataFrame:
    """List the files, calls and keys that jobs skipped, with the reason for each."""
    return warehouse.notices.read().orderBy("noted_at", "job", "item")


@_command("compact")
def _compact(warehouse: Warehouse, _: Options) -> None:
    """Compact recent changes into the base tables so that reads are plain scans."""
    for table in warehouse.tables:
        table.compact()


@_command(
    "alerts", _SINCE_ARG, _THRESHOLD_ARG, _arg("--severity", choices=alerts.SEVERITIES)
)
def _alerts(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the active alerts, most urgent first."""
    ranked_df = alerts.rank_alerts(
        _get_recent_activity(warehouse, options), options.threshold, options.severity
    )
    return ranked_df.orderBy("position")


@_command("overview", _SINCE_ARG, _THRESHOLD_ARG)
def _overview(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show the operations overview."""
    return overview.build_overview(
        _get_recent_activity(warehouse, options),
        warehouse.patients.read(),
        options.threshold,
    )


@_command("report", _arg("folder"), _DATE_ARG, _THRESHOLD_ARG)
def _report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Write daily reports as Markdown and JSON."""
    reports = DailyReports(
        _activity(warehouse), warehouse.patients.read(), options.date, options.threshold
    )
    reports.write_markdown(options.folder)
    reports.write_json(options.folder)
    return reports.figures().orderBy("day")


@_command("timeline", _DATE_ARG)
def _timeline(warehouse: Warehouse, options: Options) -> DataFrame:
    """List runs, quality snapshots and triage events in chronological order."""
    activity = _activity(warehouse)
    return (
        (activity.on(options.date) if options.date else activity)
        .timeline()
        .orderBy("happened_at")
    )


@_command(
    "runs",
    _arg("--page", type=int, default=1),
    _arg("--show-tests", action="store_true"),
)
def _runs(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show a page of load runs, newest first."""
    return runs.get_runs_page(warehouse.runs.read(), options.page, options.show_tests)


@_command(
    "quality",
    _arg("--dimension", help="page through this dimension's history instead"),
    *_PAGINATION_ARGS
)
def _quality(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show the latest data quality summary."""
    if options.dimension:
        return quality.get_history_page(
            warehouse.quality.read(), options.dimension, options.limit, options.offset
        )
    return quality.get_latest_run_snapshots(warehouse.quality.read())


@_command("patient", _arg("external_id"))
def _patient(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show a patient's document."""
    return browse.find_patient(warehouse.patients.read(), options.external_id)


@_command("classification", _arg("object_key"))
def _classification(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show a radiograph's stored classification."""
    return find_classification(warehouse.patients.read(), options.object_key)


_PAGE_QUERIES = {
    "patients": browse.patients_page,
    "admissions": browse.admissions_page,
    "radiographs": radiographs_page,
}


@_command("list", _arg("what", choices=list(_PAGE_QUERIES)), *_PAGINATION_ARGS)
def _list(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show a page of patients, admissions or radiographs."""
    return _PAGE_QUERIES[options.what](
        warehouse.patients.read(), options.limit, options.offset
    )


@_command("queries")
def _queries(warehouse: Warehouse, _: Options) -> DataFrame:
    """List the named queries and their descriptions."""
    rows = [
        {"name": name, "purpose": query.__doc__}
        for name, query in named_queries().items()
    ]
    return create_literal_df(
        warehouse.spark, rows, build_struct(name=TEXT, purpose=TEXT)
    )


@_command(
    "query",
    _arg("name", choices=sorted(named_queries()), metavar="name"),
    _arg("tables"),
)
def _query(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    return named_queries()[options.name](warehouse.spark, options.tables)
