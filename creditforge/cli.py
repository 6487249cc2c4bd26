"""CLI for running jobs, training a random forest, exporting CSV and maintaining stored tables."""

from __future__ import annotations

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from creditforge.catalogue import QUERIES
from creditforge.plans.jobs import file_credit_risk_job
from creditforge.plans.scoring import train_and_save_forest
from creditforge.session import build_session
from creditforge.sources.bank import (
    Bank,
    CatalogBank,
    CsvBank,
    ParquetBank,
    export_csv,
    open_bank,
)
from creditforge.sources.tables import StoredTable
from creditforge.sources.workspace import temporary_scratch


def _parse_feature_set(text: str) -> tuple[str, list[str]]:
    name, separator, features = text.partition("=")
    if not (separator and name.isidentifier()):
        raise ArgumentTypeError(f"expected NAME=FEATURE,FEATURE,..., not {text!r}")
    return name, features.split(",")


# CLI options for optional job parameters. Each job exposes the options named in its signature;
# a parameter with a dataclass default expands to one option per field.
JOB_OPTIONS = {
    "target": {
        "help": "folder of the stored tables; give the same one again to resume or repeat"
    },
    "model_path": {"help": "folder of a saved forest; without it one is trained first"},
    "horizon": {"type": int, "help": "length of the window in periods of 30 days"},
    "months": {
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "compute and replace these months only",
    },
    "start": {
        "type": date.fromisoformat,
        "help": "loans granted from this day on are held out",
    },
    "n_loans": {"type": int, "help": "number of loans to list"},
    "float_type": {"choices": ("double", "float"), "help": "type of the money columns"},
    "n_folds": {"type": int, "help": "number of folds"},
    "n_trees": {"type": int, "help": "number of trees"},
    "max_depth": {"type": int, "help": "greatest depth of a tree"},
    "seed": {"type": int, "help": "seed of the split and the forest"},
    "features": {"nargs": "+", "metavar": "NAME", "help": "the features to learn from"},
    "feature_sets": {
        "nargs": "+",
        "type": _parse_feature_set,
        "help": "lists such as terms=amount,min6",
    },
    "loan_date": {"type": date.fromisoformat, "help": "day of the proposed loan"},
    "amount": {"type": int, "help": "amount of the proposed loan"},
    "duration": {"type": int, "help": "months of the proposed loan"},
    "payments": {"type": float, "help": "monthly payment of the proposed loan"},
    "files_per_batch": {"type": int, "help": "most files to take in one micro-batch"},
    "interval": {"help": "keep looking for new files this often, such as '5 minutes'"},
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with an error message and status 1 on invalid input."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("creditforge").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    try:
        with temporary_scratch(spark):
            options.command(spark, options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a job or report."""
    parameters = _job_parameters(options.job, options)
    _write_or_show(
        options.job(spark, _create_bank(spark, options), **parameters), options
    )


def _train_model(spark: SparkSession, options: Namespace) -> None:
    """Train the forest on all labelled loans, and save it for the scoring jobs."""
    parameters = _job_parameters(train_and_save_forest, options)
    train_and_save_forest(
        spark, _create_bank(spark, options), options.model_path, **parameters
    )


def _export_csv(spark: SparkSession, options: Namespace) -> None:
    """Write the eight raw tables as CSV files with headers."""
    export_csv(_create_bank(spark, options), options.output)


def _show_table(spark: SparkSession, options: Namespace) -> None:
    """Print a stored table, or copy it to plain files."""
    _write_or_show(StoredTable(spark, options.path).read(), options)


def _compact_table(spark: SparkSession, options: Namespace) -> None:
    """Compact a stored table into a single folder for faster reads."""
    StoredTable(spark, options.path).compact()


def _list_superseded_folders(spark: SparkSession, options: Namespace) -> None:
    """List the folders that a stored table no longer uses."""
    for folder in StoredTable(spark, options.path).superseded_folders():
        print(f"{options.path.rstrip('/')}/{folder}")


def _create_bank(spark: SparkSession, options: Namespace) -> Bank:
    default_to_csv = (
        options.multi_line or getattr(options, "job", None) is file_credit_risk_job
    )
    bank = open_bank(spark, options.source, CsvBank if default_to_csv else ParquetBank)
    if options.table:
        if not isinstance(bank, CatalogBank):
            raise ValueError("--table applies to a catalog only")
        bank = replace(bank, table_names=dict(options.table))
    if options.multi_line:
        if not isinstance(bank, CsvBank):
            raise ValueError("--multi-line applies to CSV files only")
        bank = replace(bank, multi_line=True)
    return replace(bank, clean_folder=options.clean)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.format(options.format).options(header=True, escape='"').save(
            options.output
        )
    else:
        df.show(options.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "creditforge", description="Credit-risk analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    session_opts = _session_options()
    source_opts = _source_options()
    result_opts = _result_options()

    def add_subparser(
        subparsers, name: str, func: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        description = inspect.getdoc(func).replace("``", "").replace(":func:", "")
        return subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            parents=parents,
            formatter_class=RawDescriptionHelpFormatter,
        )

    def add_command(
        name: str, command: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        command_parser = add_subparser(commands, name, command, *parents)
        command_parser.set_defaults(command=command)
        return command_parser

    jobs = add_command("run", _run_job).add_subparsers(required=True, metavar="JOB")
    for name, job in QUERIES.items():
        _add_job_options(
            add_subparser(jobs, name, job, source_opts, result_opts, session_opts), job
        )
    train_parser = add_command("train", _train_model, source_opts, session_opts)
    train_parser.add_argument(
        "--model-path", required=True, help="folder to save the forest in"
    )
    _add_job_options(train_parser, train_and_save_forest)
    export_parser = add_command("export-csv", _export_csv, source_opts, session_opts)
    export_parser.add_argument("--output", required=True, help="folder for the files")
    table_opts = ArgumentParser(add_help=False)
    table_opts.add_argument("path", help="folder of the stored table")
    add_command("show", _show_table, table_opts, result_opts, session_opts)
    add_command("compact", _compact_table, table_opts, session_opts)
    add_command("superseded", _list_superseded_folders, table_opts, session_opts)
    return parser


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    for parameter, default in _get_job_defaults(job).items():
        option_defaults = (
            asdict(default) if is_dataclass(default) else {parameter: default}
        )
        for name, value in option_defaults.items():
            option = parser.add_argument(
                f"--{name.replace('_', '-')}", **JOB_OPTIONS[name]
            )
            if value is not None:
                display_value = " ".join(value) if isinstance(value, tuple) else value
                option.default, option.help = (
                    value,
                    f"{option.help} (default: {display_value})",
                )
        if parameter == "features":
            exclude_kwargs = {
                **JOB_OPTIONS["features"],
                "help": "features to leave out",
            }
            parser.add_argument(
                "--without", **exclude_kwargs, default=[], choices=default
            )


def _job_parameters(job: Callable, options: Namespace) -> dict[str, Any]:
    def resolve_value(name: str, default: Any) -> Any:
        if is_dataclass(default):
            return replace(
                default, **{field: getattr(options, field) for field in asdict(default)}
            )
        if name == "features":
            return [
                feature
                for feature in options.features
                if feature not in options.without
            ]
        return getattr(options, name)

    return {
        name: resolve_value(name, default)
        for name, default in _get_job_defaults(job).items()
    }


def _get_job_defaults(job: Callable) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _session_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options.add_argument(
        "--conf", **_key_value_option_kwargs("KEY=VALUE"), help="a Spark setting"
    )
    return options


def _source_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    source_types = "a folder of Parquet tables, csv:FOLDER or catalog:DATABASE"
    options.add_argument(
        "--source", required=True, help=f"the raw tables: {source_types}"
    )
    options.add_argument(
        "--clean", help="read clean rows from the tables published in this folder"
    )
    options.add_argument(
        "--table",
        **_key_value_option_kwargs("TABLE=NAME"),
        help="a table's name in the catalog, if it differs",
    )
    options.add_argument(
        "--multi-line", action="store_true", help="CSV values hold line breaks"
    )
    return options


def _result_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--output", help="write the whole result to this new folder")
    options.add_argument(
        "--format", choices=("parquet", "orc", "csv", "json"), default="parquet"
    )
    options.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    return options


def _key_value_option_kwargs(metavar: str) -> dict:
    """Return ``add_argument`` kwargs for a repeatable ``NAME=VALUE`` option."""

    def parse(text: str) -> tuple[str, str]:
        name, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError(f"expected {metavar}, not {text!r}")
        return name, value

    return {"action": "append", "default": [], "type": parse, "metavar": metavar}
