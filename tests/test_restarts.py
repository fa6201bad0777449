"""Tests that interrupted or repeated jobs produce the same tables as a single uninterrupted run."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from fleetroll.functions.dates import epoch_seconds
from fleetroll.maintenance import (
    fleet,
    list_items,
    register,
    status_history,
    vessel_report,
)
from fleetroll.operators.columns import MissingColumnsError
from fleetroll.plans import routes
from fleetroll.registry import sql_definitions
from fleetroll.sources.tables import UpsertTable, ParquetTable
from fleetroll.streaming import edits, imports, opportunity
from fleetroll.streaming.runtime import STATE_PARTITIONS_SETTING, replay_as_stream
from tests.support.by_hand import is_usable
from tests.support.compare import assert_same_rows
from tests.support.datasets import Dataset, frame, write_tables
from tests.support.outputs import (
    read_csv_folder,
    get_file_mtimes,
    stopped_before_finishing,
)

SQL_DEFINITIONS = sql_definitions()


def test_sales_report_resumes_at_summary_stage(spark, small, tmp_path):
    with stopped_before_finishing("/summary/"):
        routes.sources_to_summary(spark, small.paths, str(tmp_path), "june")
    mtimes_before = get_file_mtimes(tmp_path / "detail_csv") | get_file_mtimes(
        tmp_path / "detail"
    )
    summary = routes.sources_to_summary(spark, small.paths, str(tmp_path), "june")
    assert (
        get_file_mtimes(tmp_path / "detail_csv") | get_file_mtimes(tmp_path / "detail")
        == mtimes_before
    )
    assert_same_rows(summary, small.sql(SQL_DEFINITIONS["sources_to_summary"]))
    assert len(read_csv_folder(tmp_path / "summary_csv")[1]) == summary.count()


def test_workbook_pipeline_restart_appends_no_duplicates(spark, small, tmp_path):
    for stage in ("june/sheet", "june/analytics"):
        with stopped_before_finishing(stage):
            routes.workbooks_to_analytics(
                spark, small.paths["landed_files"], str(tmp_path), "june"
            )
    report = routes.workbooks_to_analytics(
        spark, small.paths["landed_files"], str(tmp_path), "june"
    )
    sheet, analytics = (
        ParquetTable(spark, str(tmp_path / name)).read()
        for name in ("sheet", "analytics")
    )
    assert (
        sheet.count()
        == sheet.distinct().count()
        == report.agg(F.sum("fleet_total")).first()[0]
    )
    assert (
        analytics.count()
        == report.count()
        == len(read_csv_folder(tmp_path / "analytics_csv")[1])
    )


def test_reprocessing_same_files_does_not_double_count(spark, small, tmp_path):
    june, july = (
        routes.workbooks_to_analytics(
            spark,
            small.paths["landed_files"],
            str(tmp_path),
            month,
            money="decimal(5,2)",
        )
        for month in ("june", "july")
    )
    assert_same_rows(july, june)
    assert [
        load.name
        for load in ParquetTable(spark, str(tmp_path / "oversized_figures")).loads()
    ] == ["june", "july"]


def test_single_vessel_upload_writes_only_that_vessel(spark, tmp_path):
    def create_sheet_row(row_id, day, imo_no, manager):
        key = {
            "technical_manager": manager,
            "tech_manager_domicile": "X",
            "lr_region": "Y",
        }
        return dict(
            key, row_id=row_id, uploaded_on=date(2024, 1, day), imo_no=str(imo_no)
        )

    rows = [
        *(create_sheet_row(n, 1, n, f"M{n % 10}") for n in range(50)),
        create_sheet_row(50, 2, 7, "M1"),
    ]
    report = vessel_report.refresh_vessel_report(
        frame(spark, "sheet_rows", rows), str(tmp_path)
    )
    assert_same_rows(
        report.where("vessels != 5").select("technical_manager", "vessels"),
        [("M1", 6), ("M7", 4)],
    )
    vessels_table, report_table = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("vessels", "report")
    )
    assert_same_rows(
        vessels_table.read(vessels_table.loads()[-1:]).select("imo_no"), [(7,)]
    )
    assert_same_rows(
        report_table.read(report_table.loads()[-1:])
        .select("technical_manager")
        .distinct(),
        [("M1",), ("M7",)],
    )


def test_stream_uses_configured_state_partitions_and_leaves_no_scratch_tables(
    small, tmp_path
):
    session = small.spark.newSession()
    session.conf.set(STATE_PARTITIONS_SETTING, "3")
    stream = replay_as_stream(
        Dataset(session, small.folder).frame("sheet_rows"), col("row_id")
    )
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "scratch"))
    imports.import_sheet_rows(stream, str(tmp_path))
    assert sorted(
        path.name for path in (tmp_path / "checkpoint/state/0").glob("[0-9]*")
    ) == ["0", "1", "2"]
    assert not (tmp_path / "scratch").exists()


def test_restart_reuses_list_exports(spark, small, tmp_path):
    with stopped_before_finishing("/detail/"):
        routes.lists_to_detail(spark, small.paths, str(tmp_path), "june")
    detail = routes.lists_to_detail(
        spark, {**small.paths, "list_pages": "gone.parquet"}, str(tmp_path), "june"
    )
    assert detail.count() == len(read_csv_folder(tmp_path / "detail_csv")[1]) > 0


def test_detail_pipeline_fails_when_lr_no_field_is_renamed(spark, tmp_path):
    page = {
        "site_id": 1,
        "list_name": "fleet",
        "export_id": 1,
        "body": '{"value": [{"id": 1, "fields": {"No": 5}}]}',
    }
    data = Dataset(spark, write_tables(tmp_path / "data", {"list_pages": [page]}))
    with pytest.raises(MissingColumnsError, match="LR_No"):
        routes.lists_to_detail(spark, data.paths, str(tmp_path / "out"), "june")


@pytest.mark.parametrize(
    ("job", "stop_at", "query"),
    [
        (
            vessel_report.refresh_vessel_report,
            "report/00000002",
            "analytics_incremental_refresh",
        ),
    ],
)
def test_upload_jobs_resume(open_dataset, tmp_path, job, stop_at, query):
    data = open_dataset("awkward")
    with stopped_before_finishing(stop_at):
        job(data.frame("sheet_rows"), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    for _ in range(2):
        assert_same_rows(
            job(data.frame("sheet_rows"), str(tmp_path)),
            data.sql(SQL_DEFINITIONS[query]),
        )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_late_sheet_row_reassigns_vessel_without_residual_totals(spark, tmp_path):
    def create_sheet_df(*rows):
        columns = ["row_id", "imo_no", "technical_manager", "approx_enrol_fee"]
        common_fields = {
            "uploaded_on": date(2024, 1, 15),
            "tech_manager_domicile": "X",
            "lr_region": "Y",
        }
        return frame(
            spark,
            "sheet_rows",
            [dict(zip(columns, row), **common_fields) for row in rows],
        )

    initial_rows = [(1, "1", "A", "1e30"), (2, "2", "A", "0.1"), (3, "3", "B", "5")]
    late_rows = [(4, "1", "C", "7"), (5, "3.0", "C", "TBC")]
    vessel_report.refresh_vessel_report(create_sheet_df(*initial_rows), str(tmp_path))
    with stopped_before_finishing("report/00000002"):
        vessel_report.refresh_vessel_report(
            create_sheet_df(*initial_rows, *late_rows), str(tmp_path)
        )
    report = vessel_report.refresh_vessel_report(
        create_sheet_df(*initial_rows, *late_rows, (6, "2", "A", "0.1")), str(tmp_path)
    )
    assert_same_rows(
        report.select("technical_manager", "vessels", "total_fee"),
        [("A", 1, 0.1), ("C", 2, 7.0)],
    )


def test_late_changes_split_merge_and_remove_validity_periods(spark, tmp_path):
    def apply_changes(*changes):
        rows = [
            dict(
                lr_no=1,
                change_id=change_id,
                changed_at=datetime(2024, 1, day),
                change_kind=kind,
                status=status,
            )
            for change_id, day, kind, status in changes
        ]
        history = status_history.load_changes(
            frame(spark, "fleet_changes", rows), str(tmp_path)
        )
        return [
            (row.status, row.valid_from.day)
            for row in history.orderBy("version_no").collect()
        ]

    assert apply_changes((1, 1, "upsert", "A"), (2, 9, "upsert", "A")) == [("A", 1)]
    assert apply_changes((3, 5, "upsert", "B"), (1, 1, "upsert", "A")) == [
        ("A", 1),
        ("B", 5),
        ("A", 9),
    ]
    assert apply_changes((4, 5, "upsert", "A")) == [("A", 1)]
    assert apply_changes(*((10 + day, day, "delete", None) for day in (1, 5, 9))) == []


def test_stale_upsert_in_later_run_does_not_undo_delete(spark, tmp_path):
    fleet_df = frame(spark, "fleet_list", [{"lr_no": 1}, {"lr_no": 2}])
    for change in [
        (2, 1, "delete", datetime(2024, 2, 1)),
        (1, 1, "upsert", datetime(2024, 1, 1)),
    ]:
        changes_df = frame(
            spark,
            "fleet_changes",
            [change],
            ["change_id", "lr_no", "change_kind", "changed_at"],
        )
        assert_same_rows(
            fleet.merge_fleet_list(fleet_df, changes_df, str(tmp_path)).select("lr_no"),
            [(2,)],
        )


def test_interrupted_detail_refresh_preserves_previous_version(spark, small, tmp_path):
    with stopped_before_finishing("detail/00000002"):
        fleet.refresh_detail(spark, small.paths, str(tmp_path))
    assert_same_rows(
        UpsertTable(spark, str(tmp_path / "detail"), ["imo_no"]).read(),
        small.sql(SQL_DEFINITIONS["vessel_detail"]),
    )
    for _ in range(2):
        refreshed_df = fleet.refresh_detail(spark, small.paths, str(tmp_path))
        assert_same_rows(
            refreshed_df, small.sql(SQL_DEFINITIONS["detail_incremental_refresh"])
        )


def test_register_refresh_is_idempotent_on_its_own_output(small, tmp_path):
    files = small.frame("landed_files")
    register_df = small.frame("ship_register")
    first_result = register.refresh_register(register_df, files, str(tmp_path)).select(
        *register_df.columns
    )
    assert_same_rows(
        register.refresh_register(first_result, files, str(tmp_path)).select(
            *first_result.columns
        ),
        first_result,
    )


def test_list_upserts_are_idempotent_and_order_independent(small, tmp_path):
    pages = small.frame("list_pages")
    initial_result = list_items.upsert_items(pages, str(tmp_path))
    replay_result = list_items.upsert_items(
        pages.orderBy("fetched_at").limit(4), str(tmp_path)
    )
    assert_same_rows(
        list_items.build_item_overview(replay_result),
        list_items.build_item_overview(initial_result),
    )


@pytest.mark.parametrize(
    ("job", "tables", "stop_at", "query"),
    [
        (imports.import_sheet_rows, ["sheet_rows"], "rows", "stream_sheet_import"),
        (edits.track_fleet_status, ["fleet_changes"], "status", "stream_fleet_status"),
        (edits.count_daily_changes, ["fleet_changes"], "days", "stream_daily_changes"),
        (edits.match_offers, ["fleet_changes"], "outcomes", "stream_offer_acceptance"),
        (
            opportunity.track_opportunities,
            ["office_detail"],
            "report",
            "stream_manager_opportunity",
        ),
        (
            edits.price_changes,
            [
                "fleet_changes",
                "ship_register",
                "ship_types",
                "model_list",
                "fee_tariff",
            ],
            "priced",
            "stream_change_pricing",
        ),
    ],
)
def test_streams_resume_with_out_of_order_rows(
    open_dataset, tmp_path, job, tables, stop_at, query
):
    data = open_dataset("awkward")
    source_df, *static_dfs = map(data.frame, tables)
    randomized_df = source_df.withColumn("lot", F.hash(monotonically_increasing_id()))
    stream = replay_as_stream(randomized_df, col("lot")).drop("lot")
    with stopped_before_finishing(f"{stop_at}/00000002"):
        job(stream, *static_dfs, str(tmp_path))
    assert_same_rows(
        job(stream, *static_dfs, str(tmp_path)).read(), data.sql(SQL_DEFINITIONS[query])
    )


def test_list_stream_resumes_after_failure_between_table_writes(
    spark, open_dataset, tmp_path
):
    data = open_dataset("awkward")
    stream = replay_as_stream(data.frame("list_pages"), epoch_seconds("fetched_at"))
    with stopped_before_finishing("items/00000002"):
        imports.import_list_items(stream, str(tmp_path))
    items_table = imports.import_list_items(stream, str(tmp_path))
    assert len(items_table.loads()) == 3
    assert_same_rows(items_table.read(), data.query("stream_list_items"))
    unusable_page_ids = [
        (page["page_id"],) for page in data.rows("list_pages") if not is_usable(page)
    ]
    assert_same_rows(
        ParquetTable(spark, str(tmp_path / "unusable_pages")).read().select("page_id"),
        unusable_page_ids,
    )
