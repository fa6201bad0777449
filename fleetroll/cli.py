"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetroll.config import PROFILES, ReportProfile
from fleetroll.ingest import files
from fleetroll.layouts import TABLES
from fleetroll.maintenance import (
    fee_history,
    fleet,
    list_items,
    register,
    status_history,
    uploads,
    vessel_report,
)
from fleetroll.models import imputation, propensity, segments, ship_types, sister_groups
from fleetroll.plans import (
    company_summary,
    list_export,
    manager_analytics,
    manager_summary,
    routes,
    sheet_import,
    single_detail,
    vessel_detail,
)
from fleetroll.quality.register import validate_register
from fleetroll.registry import all_queries
from fleetroll.reports import estimates, handouts, sheet_crosstab
from fleetroll.session import build_session
from fleetroll.sources.catalog import read_deliveries, read_pages, read_source
from fleetroll.sources.csv_files import write_csv
from fleetroll.sources.tables import compact, overwrite_table
from fleetroll.streaming import edits, imports, opportunity
from fleetroll.streaming.runtime import read_inbox


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    target: str | None = None,
    csv: bool = False,
) -> None:
    """Run a registered query on a data directory. Write the result to the target if given, otherwise preview it."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name}. The command list-queries shows those that exist."
        )
    result_df = queries[name](spark, data_dir)
    if target is None:
        result_df.show()
    elif csv:
        write_csv(result_df, target)
    else:
        overwrite_table(result_df, target)


def list_queries() -> None:
    """List the registered queries and their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:32}{_get_docstring_summary(query)}")


BATCH_JOBS = {
    "list-export": list_export.run,
    "sheet-import": sheet_import.run,
    "manager-analytics": manager_analytics.run,
    "vessel-detail": vessel_detail.run,
    "manager-summary": manager_summary.run,
    "single-detail": single_detail.run,
    "company-summary": company_summary.run,
    "sources-to-summary": routes.sources_to_summary,
    "workbooks-to-analytics": routes.workbooks_to_analytics,
    "lists-to-detail": routes.lists_to_detail,
    "load-fleet-files": files.load_fleet_files,
    "load-area-files": files.load_area_files,
    "load-register-workbooks": files.load_register_workbooks,
    "insert-new-managers": uploads.insert_new_managers,
    "append-fee-history": fee_history.append_fee_history,
    "refresh-vessel-report": vessel_report.refresh_vessel_report,
    "upsert-list-items": list_items.upsert_items,
    "merge-fleet-list": fleet.merge_fleet_list,
    "refresh-detail": fleet.refresh_detail,
    "refresh-register": register.refresh_register,
    "golden-records": register.store_golden_records,
    "status-history": status_history.load_changes,
    "validate-register": validate_register,
    "area-handouts": handouts.write_area_handouts,
    "publish-sheet": handouts.publish_sheet,
    "sheet-crosstab": sheet_crosstab.write_crosstab,
    "market-sketches": estimates.market_size,
    "classify-ship-types": ship_types.classify_ship_types,
    "impute-lengths": imputation.impute_lengths,
    "estimate-fees": imputation.estimate_fees,
    "score-propensity": propensity.score_propensity,
    "segment-managers": segments.segment_managers,
    "infer-sister-groups": sister_groups.infer_sister_groups,
    "compact": compact,
    "query": run_query,
    "list-queries": list_queries,
}

# The first parameter of each of these jobs is read as a streaming DataFrame.
STREAMING_JOBS = {
    "stream-sheet-rows": imports.import_sheet_rows,
    "stream-list-items": imports.import_list_items,
    "stream-fleet-status": edits.track_fleet_status,
    "stream-daily-changes": edits.count_daily_changes,
    "stream-change-pricing": edits.price_changes,
    "stream-offer-acceptance": edits.match_offers,
    "stream-opportunities": opportunity.track_opportunities,
}

JOBS = BATCH_JOBS | STREAMING_JOBS


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"{text} is not NAME=PATH with one of the names {', '.join(TABLES)}"
        )
    return name, path


_ARGPARSE_KWARGS_BY_TYPE = {
    DataFrame: {"metavar": "PATH"},
    Mapping[str, str]: {
        "nargs": "+",
        "metavar": "NAME=PATH",
        "type": _parse_named_path,
    },
    Sequence[str]: {"nargs": "+", "metavar": "COLUMN"},
    ReportProfile: {"choices": list(PROFILES)},
    int: {"type": int},
    bool: {"action": "store_true"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line. Exit with a non-zero status on any error."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fleetroll").setLevel(logging.INFO)

    command = options.pop("command")
    job_kwargs = {}
    for index, parameter in enumerate(_get_parameters(JOBS[command])):
        if parameter.annotation is SparkSession:
            job_kwargs[parameter.name] = build_session()
        elif index == 0 and command in STREAMING_JOBS:
            job_kwargs[parameter.name] = read_inbox(
                build_session(), options[parameter.name], TABLES[parameter.name].ddl
            )
        elif parameter.name in options:
            job_kwargs[parameter.name] = _resolve_argument(
                parameter, options[parameter.name]
            )
    JOBS[command](**job_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetroll", description="Ship-fleet enrolment analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
        )
        for parameter in _get_parameters(job):
            if parameter.annotation is not SparkSession:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
                )
    return parser


def _resolve_argument(parameter: inspect.Parameter, value: str | list[str]) -> object:
    if parameter.annotation is DataFrame:
        return _read_input(build_session(), parameter.name, value)
    if parameter.annotation is ReportProfile:
        return PROFILES[value]
    if parameter.annotation == Mapping[str, str]:
        return dict(value)
    return value


def _read_input(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a job's input table. Each DataFrame parameter is named after the table it expects."""
    if table == "landed_files":
        return read_deliveries(spark, path)
    return (
        read_pages(spark, path)
        if table == "list_pages"
        else read_source(spark, path, TABLES[table])
    )


def _get_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
