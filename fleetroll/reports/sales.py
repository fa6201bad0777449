"""Sales lead and open fee reports based on a vessel detail table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
)

from fleetroll.config import MANAGER_KEY
from fleetroll.functions.labels import cohort
from fleetroll.functions.numbers import split_at_cap, safe_ratio, total
from fleetroll.functions.predicates import (
    is_enrolled,
    is_japan_built,
    is_offer,
    is_own_class,
)
from fleetroll.operators.aggregates import group_count, group_sum, drop_null_keys
from fleetroll.operators.joins import inner_join_all
from fleetroll.operators.ordered import RangePartitionedWindow


def manager_cohorts(detail: DataFrame) -> DataFrame:
    """Classify each manager as a client, class-only customer or prospect, grouping by name across all areas."""
    enrolled_count = count_if(is_enrolled())
    own_class_count = count_if(is_own_class())
    return (
        _drop_null_managers(detail)
        .groupBy("manager_name")
        .agg(
            cohort(enrolled_count, own_class_count).alias("cohort"),
            enrolled_count.alias("csi"),
            count_if(is_offer()).alias("cse"),
            own_class_count.alias("lr_rows"),
            count_distinct("imo_no").alias("vessels"),
            count_distinct("manager_country").alias("countries"),
            _sum_fees(is_offer()).alias("open_fee"),
        )
    )


def exact_class_gap(detail: DataFrame) -> DataFrame:
    """Compare the exact count of unenrolled own-class ships with the summary's lower-bound estimate."""
    in_gap = is_own_class() & is_offer()
    own_class_count = count_if(is_own_class())
    enrolled_count = count_if(is_enrolled())
    _, reported_gap = split_at_cap(own_class_count, enrolled_count)
    return (
        drop_null_keys(detail, MANAGER_KEY)
        .groupBy(*MANAGER_KEY)
        .agg(
            own_class_count.alias("lr_rows"),
            enrolled_count.alias("csi"),
            reported_gap.alias("reported_gap"),
            count_if(in_gap).alias("true_gap"),
            _sum_fees(in_gap).alias("gap_fee"),
            count_if(in_gap & is_japan_built()).alias("gap_japan_built"),
            safe_ratio(_sum_fees(in_gap), count_if(in_gap)).alias("gap_cpe"),
        )
        .where(col("lr_rows") > 0)
    )


def client_call_list(detail: DataFrame) -> DataFrame:
    """Rank each existing client's own-class ships with an open offer by descending fee."""
    ships = (
        drop_null_keys(detail, ["manager_name", "imo_no"])
        .where(is_own_class() & is_offer())
        .groupBy("manager_name", "imo_no")
        .agg(
            F.min("ship_name").alias("ship_name"),
            F.max("enrol_fee").alias("enrol_fee"),
            bool_or(is_japan_built()).alias("japan_built"),
        )
    )
    with_sort_keys = ships.withColumns(
        {"unpriced": isnull("enrol_fee"), "by_fee": _descending_sort_key("enrol_fee")}
    )
    window = RangePartitionedWindow.of(
        with_sort_keys, ["manager_name"], ["unpriced", "by_fee", "imo_no"]
    )
    open_fees = group_sum(
        window.rows, ["manager_name"], "enrol_fee", "manager_open_fee"
    )
    clients = group_count(
        detail.where(is_enrolled()), ["manager_name"], "enrolled_rows"
    )
    call_list = inner_join_all(
        [clients, open_fees, window.numbered("call_order").rows], ["manager_name"]
    )
    return call_list.select(
        *ships.columns,
        col("call_order").cast("int"),
        "manager_open_fee",
        "enrolled_rows",
    )


def top_prospects(detail: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each area's ``top_n`` managers by open fees, excluding any with an enrolled or own-class ship anywhere."""
    manager_totals = (
        _drop_null_managers(detail)
        .groupBy("manager_name", "area")
        .agg(
            count("*").alias("ship_rows"),
            _sum_fees().alias("open_fee"),
            count_if(is_japan_built()).alias("japan_built_rows"),
            bool_or(is_enrolled() | is_own_class()).alias("is_customer"),
        )
    )
    flagged = manager_totals.withColumn(
        "is_customer", bool_or("is_customer").over(Window.partitionBy("manager_name"))
    )
    window = Window.partitionBy("area").orderBy(
        desc("open_fee"), desc("ship_rows"), "manager_name"
    )
    # Spark applies the rank limit in each task before the shuffle, so an entire area is never shuffled to one task.
    ranked = flagged.where("NOT is_customer AND area IS NOT NULL").withColumn(
        "area_rank", row_number().over(window)
    )
    top_ranked = ranked.where(col("area_rank") <= top_n)
    return top_ranked.select(
        "area", "area_rank", "manager_name", "ship_rows", "open_fee", "japan_built_rows"
    )


def area_rollup(detail: DataFrame) -> DataFrame:
    """Roll up sales metrics by country, by area and overall, with exact distinct counts at each level."""
    has_offer = is_offer()
    metrics = {
        "csi": count_if(~has_offer),
        "cse": count_if(has_offer),
        "lr_rows": count_if(is_own_class()),
        "open_fee": _sum_fees(has_offer),
        "enrolled_fee": _sum_fees(~has_offer),
    }
    # Pre-aggregate per vessel and per manager so that only those rows are replicated for the three rollup levels.
    vessels = detail.select("area", "manager_country", "imo_no").distinct()
    managers = detail.groupBy("area", "manager_country", "manager_name").agg(
        *(metrics[name].alias(name) for name in metrics)
    )
    stack_args = (
        "'country', area, manager_country, 'area', area, NULL, 'total', NULL, NULL"
    )
    rollup_keys = ["rollup_level", "area", "manager_country"]
    stacked = vessels.unionByName(managers, allowMissingColumns=True).select(
        expr(f"stack(3, {stack_args})").alias(*rollup_keys),
        "imo_no",
        "manager_name",
        *metrics,
    )
    # A row of nulls affects no aggregate, and guarantees a grand total row when the input is empty.
    total_placeholder = detail.sparkSession.range(1, numPartitions=1).select(
        lit("total").alias("rollup_level")
    )
    totals = [total(col(name)).alias(name) for name in metrics]
    grouped = stacked.unionByName(total_placeholder, allowMissingColumns=True).groupBy(
        *rollup_keys, "imo_no", "manager_name"
    )
    distinct_counts = count("imo_no").alias("vessels"), count("manager_name").alias(
        "managers"
    )
    return (
        grouped.agg(*totals)
        .groupBy(*rollup_keys)
        .agg(*totals[:3], *distinct_counts, *totals[3:])
    )


def fee_concentration(detail: DataFrame, cutoff_percent: int = 80) -> DataFrame:
    """Rank managers by open fees. Key accounts are those needed to reach ``cutoff_percent`` of the total."""
    offers = detail.where(is_offer() & (col("enrol_fee") > 0))
    managers = group_sum(offers, ["manager_name"], "enrol_fee", "open_fee")
    window = RangePartitionedWindow.of(
        managers.withColumn("by_fee", _descending_sort_key("open_fee")),
        [],
        ["by_fee", "manager_name"],
    )
    ranked = window.running_sums(
        {"fee_rank": lit(1), "running_fee": col("open_fee")}
    ).rows
    total_fees = window.rows.agg(F.sum("open_fee")).scalar()
    preceding_fees = (col("running_fee") - col("open_fee")).cast("decimal(20,0)")
    return ranked.drop("by_fee").withColumns(
        {
            "running_share": col("running_fee") / total_fees,
            "key_account": preceding_fees * 100
            < total_fees.cast("decimal(20,0)") * cutoff_percent,
        }
    )


def _drop_null_managers(detail: DataFrame) -> DataFrame:
    return drop_null_keys(detail, ["manager_name"])


def _sum_fees(condition: Column | None = None) -> Column:
    return total(col("enrol_fee"), condition)


def _descending_sort_key(column: str) -> Column:
    """Return a key that reverses an integer column's sort order. Unlike negation, bitwise NOT cannot overflow."""
    return bitwise_not(column)
