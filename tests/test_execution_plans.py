"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import pytest
from pyspark.sql.functions import col, lit, md5

from fleetroll.operators.groups import assign_sister_roles
from fleetroll.plans.manager_summary import manager_summary
from fleetroll.plans.vessel_detail import (
    FLEET_COLUMNS,
    DetailSources,
    vessel_detail,
    vessel_facts,
)
from fleetroll.reports import sales
from fleetroll.sources.deliveries import open_csv
from fleetroll.sources.list_pages import page_items, parse_pages, usable_pages
from fleetroll.workspace import materialize

# Thresholds scaled down so that a few thousand rows behave as billions would.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_final_plan(df):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def test_skewed_sister_group_uses_skew_join(spark, settings):
    settings(LARGE_DATA_CONF)
    register_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS glimo", "xxhash64(id) AS dob"
    )
    plan = get_final_plan(assign_sister_roles(register_df, "glimo", "dob"))
    assert "skew=true" in plan and "Window" not in plan


def test_hot_key_in_fleet_list_uses_skew_join(spark, small, settings):
    settings(LARGE_DATA_CONF)
    (hot_key,) = (
        small.sql("SELECT min(imo_no) FROM case_summary").to_pylist()[0].values()
    )
    string_columns = {name: md5(col("id").cast("string")) for name in FLEET_COLUMNS[1:]}
    fleet_df = spark.range(5_000, numPartitions=8).withColumns(
        {"lr_no": lit(hot_key).cast("bigint"), **string_columns}
    )
    plan = get_final_plan(
        vessel_detail(
            DetailSources.read(spark, small.paths, fleet_list=materialize(fleet_df))
        )
    )
    assert "skew=true" in plan
    assert not any(
        operator in plan
        for operator in ("Broadcast", "Cartesian", "Python", "SinglePartition")
    )


def test_vessel_detail_has_bounded_shuffle_and_scan_counts(spark, sample, settings):
    # Only the manually maintained lookup tables are below this broadcast threshold.
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    sources = DetailSources.read(spark, sample.paths)
    dfs = vessel_facts(sources, None, None), vessel_detail(sources)
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert plans.count(" Exchange ") <= 9 and plans.count("ship_register.parquet") == 3


def test_manager_summary_has_one_scan_and_no_joins(small):
    plan = get_final_plan(manager_summary(small.frame("office_detail")))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_top_prospects_are_limited_before_the_shuffle(small):
    plan = get_final_plan(sales.top_prospects(small.frame("office_detail")))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
    assert "ship_name" not in plan


@pytest.mark.parametrize(("step", "parses"), [(usable_pages, 1), (page_items, 2)])
def test_filters_do_not_repeat_json_parsing(small, step, parses):
    assert (
        get_final_plan(step(parse_pages(small.frame("list_pages")))).count("from_json")
        == parses
    )


def test_csv_parsing_avoids_python_udfs(small):
    plan = get_final_plan(
        open_csv(small.frame("landed_files").where("feed = 'fleet'"), "UTF-8")
    )
    assert (
        "EqualTo(feed,fleet)" in plan and "Python" not in plan and "Arrow" not in plan
    )
