"""Prepare retail sales and forecast demand. Run a job again on the same output folder to resume it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession

from shelfcast.plans import (
    end_to_end,
    forecasting,
    ingest,
    live,
    preparation,
    refresh,
    selections,
    weather,
)
from shelfcast.plans.preparation import Period
from shelfcast.plans.run import StaleOutputError
from shelfcast.queries.catalog import QUERIES
from shelfcast.schemas import EXTRACT_LAYOUTS
from shelfcast.session import build_session
from shelfcast.sources.csv_files import SchemaError
from shelfcast.sources.folders import Folder
from shelfcast.sources.outputs import publish


def run_query(
    spark: SparkSession, query: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a data folder and show its first rows, or write the full result to ``output``."""
    result_df = QUERIES[query](spark, data_dir)
    if output:
        publish(result_df, Folder(spark, output))
    else:
        result_df.show()


# CLI arguments are derived from each function's signature, so the two always stay in sync.
COMMANDS: dict[str, Callable] = {
    "ingest": ingest.ingest_files,
    "clean": preparation.clean_extract,
    "panel": preparation.build_panel,
    "refresh-panel": refresh.refresh_panel,
    "restate-panel": refresh.restate_panel,
    "panel-revisions": refresh.report_revisions,
    "station-weather": weather.export_station_weather,
    "state-weather": weather.build_state_tables,
    "point-weather": weather.export_point_weather,
    "prepare": preparation.prepare_history,
    "forecast": forecasting.forecast_upload,
    "update-forecast": forecasting.update_forecast,
    "inventory-study": forecasting.study_inventory_forest,
    "additive-study": forecasting.study_additive_model,
    "charts": forecasting.chart_views,
    "scenarios": forecasting.answer_scenarios,
    "what-if": forecasting.answer_from_forecast,
    "intervals": forecasting.forecast_ranges,
    "restock": forecasting.plan_restocking,
    "view": selections.view_upload,
    "accuracy": selections.score_selections,
    "series": selections.study_named_series,
    "run": end_to_end.extract_to_forecast,
    "forecast-panel": end_to_end.panel_to_forecast,
    "follow-sales": live.follow_sales,
    "follow-vendors": live.follow_vendors,
    "follow-streaks": live.follow_streaks,
    "follow-weather": live.follow_weather,
    "follow-errors": live.follow_errors,
    "query": run_query,
}

# Job parameters that take a config dataclass, mapped to the fields exposed as CLI options.
_SETTING_GROUPS = {
    "period": {field.name: field.type for field in fields(Period)},
    "model": {"trees": int, "max_depth": int, "seed": int},
}
_OPTION_TYPES = {
    **dict.fromkeys((date, date | None), {"type": date.fromisoformat}),
    **dict.fromkeys((int, int | None), {"type": int}),
    float: {"type": float},
    Sequence[int]: {"type": int, "nargs": "+"},
}
_CHOICES = {"query": list(QUERIES), "layout": list(EXTRACT_LAYOUTS)}

# Errors caused by the inputs or the output folder. Reported as a one-line message instead of a traceback.
_INPUT_ERRORS = (
    AnalysisException,
    OSError,
    SchemaError,
    SparkRuntimeException,
    StaleOutputError,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    cli_args = vars(parser.parse_args(argv))
    job = COMMANDS[cli_args["command"]]
    try:
        job_kwargs = {
            name: _resolve_argument(param, cli_args)
            for name, param in _get_job_parameters(job).items()
        }
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        job(SparkSession.getActiveSession() or build_session(), **job_kwargs)
    except _INPUT_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _resolve_argument(param: inspect.Parameter, cli_args: dict[str, object]) -> object:
    group = _SETTING_GROUPS.get(param.name)
    return (
        replace(param.default, **{key: cli_args[key] for key in group})
        if group
        else cli_args[param.name]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            command, help=description.splitlines()[0], description=description
        )
        for name, param in _get_job_parameters(job).items():
            if name in _SETTING_GROUPS:
                for key, option_type in _SETTING_GROUPS[name].items():
                    _add_option(
                        subparser, key, option_type, getattr(param.default, key)
                    )
            elif param.default is param.empty:
                subparser.add_argument(name, choices=_CHOICES.get(name), metavar=name)
            else:
                _add_option(subparser, name, param.annotation, param.default)
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        kwargs = _OPTION_TYPES.get(option_type, {})
        parser.add_argument(
            flag,
            choices=_CHOICES.get(name),
            default=default,
            help="default: %(default)s",
            **kwargs,
        )


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return {
        name: param
        for name, param in inspect.signature(job).parameters.items()
        if name != "spark"
    }
