"""Test model output completeness on every dataset and holdout quality on the sample dataset."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from fleetroll.models import imputation, propensity, segments, ship_types, sister_groups
from fleetroll.models.anomalies import score_anomalies
from fleetroll.models.training import assign_holdout
from fleetroll.sources.tables import ParquetTable
from tests.support.by_hand import group_rows, number
from tests.support.compare import assert_same_rows
from tests.support.datasets import frame

MIN_EVALUATION_ROWS = 2_000


def positive(value):
    return value is not None and 0 < value < math.inf


@pytest.fixture
def vessels(dataset):
    return {
        imo_no: rows
        for (imo_no,), rows in group_rows(
            dataset.rows("ship_register"), "imo_no"
        ).items()
    }


def get_min_group_id(rows):
    return min({row["glimo"] for row in rows} - {None}, default=None)


def held_out_rows(rows, label_col, get_group):
    """Validate the train/holdout split and return the holdout rows, or [] if too few rows are labelled to evaluate."""
    labelled_rows = [row for row in rows if row[label_col] is not None]
    holdout_rows = [row for row in rows if row["held_out"]]
    assert all(row[label_col] is not None for row in holdout_rows)
    group_splits = {
        (get_group(row), row["held_out"])
        for row in labelled_rows
        if get_group(row) is not None
    }
    assert len(group_splits) == len(dict(group_splits))
    if len(labelled_rows) < MIN_EVALUATION_ROWS:
        return []
    assert 0.1 <= len(holdout_rows) / len(labelled_rows) <= 0.3
    return holdout_rows


def check_amount_predictions(rows, target, get_group, worst_ratio):
    label_col = f"known_{target}"
    pred_col = f"predicted_{target}"
    if all(row[label_col] is None for row in rows):
        assert all(row[pred_col] is None and not row["held_out"] for row in rows)
        return
    assert all(
        positive(row[pred_col])
        and row[f"filled_{target}"] == (row[label_col] or row[pred_col])
        for row in rows
    )
    if holdout_rows := held_out_rows(rows, label_col, get_group):
        baseline = statistics.median(
            row[label_col] for row in rows if row[label_col] and not row["held_out"]
        )
        error = sum(abs(row[label_col] - row[pred_col]) for row in holdout_rows)
        assert error <= worst_ratio * sum(
            abs(row[label_col] - baseline) for row in holdout_rows
        )


def test_lbp_imputation(dataset, vessels):
    result = dataset.query("lbp_imputation")
    expected = [
        (imo_no, max(filter(positive, (row["lbp"] for row in rows)), default=None))
        for imo_no, rows in vessels.items()
        if any(positive(row["gt"]) for row in rows)
    ]
    assert_same_rows(result.select(["imo_no", "known_lbp"]), expected)
    check_amount_predictions(
        result.to_pylist(),
        "lbp",
        lambda row: get_min_group_id(vessels[row["imo_no"]]),
        worst_ratio=0.2,
    )


def test_sheet_fee_estimate(dataset):
    sheet = {row["row_id"]: row for row in dataset.rows("sheet_rows")}
    fees = {
        row_id: number((row["approx_enrol_fee"] or "").strip())
        for row_id, row in sheet.items()
    }
    result = dataset.query("sheet_fee_estimate")
    expected = [
        (row_id, fee if positive(fee) else None) for row_id, fee in fees.items()
    ]
    assert_same_rows(result.select(["row_id", "known_fee"]), expected)
    check_amount_predictions(
        result.to_pylist(),
        "fee",
        lambda row: sheet[row["row_id"]]["imo_no"],
        worst_ratio=0.6,
    )


def test_ship_type_classifier(dataset, vessels):
    lookup = [row for row in dataset.rows("ship_types") if None not in row.values()]
    expected = []
    for imo_no, rows in vessels.items():
        if any(
            all(positive(row[size]) for size in ("lbp", "gt", "dwt")) for row in rows
        ):
            details = {row["type_detail"] for row in rows}
            types = {
                entry["ship_type"].strip(" ")
                for entry in lookup
                if entry["type_detail"] in details
            }
            expected.append((imo_no, types.pop() if len(types) == 1 else None))
    result = dataset.query("ship_type_classifier")
    assert_same_rows(result.select(["imo_no", "known_type"]), expected)

    rows = result.to_pylist()
    train_labels = {row["known_type"] for row in rows if not row["held_out"]} - {
        None
    } or {None}
    assert all(
        row["predicted_type"] in train_labels and 0 <= (row["confidence"] or 0) <= 1
        for row in rows
    )
    if holdout_rows := held_out_rows(
        rows, "known_type", lambda row: get_min_group_id(vessels[row["imo_no"]])
    ):
        majority_class_count = max(
            Counter(row["known_type"] for row in holdout_rows).values()
        )
        assert (
            sum(row["predicted_type"] == row["known_type"] for row in holdout_rows)
            >= 3 * majority_class_count
        )


def test_enrolment_propensity(dataset, vessels):
    enrolled = {
        row["lr_no"]
        for row in dataset.rows("fleet_list")
        if row["status"] != "Contract sent"
    }
    result = dataset.query("enrolment_propensity")
    assert_same_rows(
        result.select(["imo_no", "enrolled"]),
        [(imo_no, imo_no in enrolled) for imo_no in vessels],
    )

    rows = result.to_pylist()
    assert all(0 <= row["score"] <= 1 for row in rows)
    if holdout_rows := held_out_rows(
        rows, "enrolled", lambda row: get_min_group_id(vessels[row["imo_no"]])
    ):
        positives, negatives = (
            sorted(row["score"] for row in holdout_rows if row["enrolled"] == label)
            for label in (True, False)
        )
        assert (
            statistics.mean(bisect_left(negatives, score) for score in positives)
            / len(negatives)
            >= 0.62
        )
        assert statistics.mean(positives + negatives) == pytest.approx(
            len(positives) / len(holdout_rows), abs=0.05
        )


def test_sister_group_inference(dataset, vessels):
    result = dataset.query("sister_group_inference")
    assert_same_rows(
        result.select(["imo_no", "known_glimo"]),
        [(imo_no, get_min_group_id(rows)) for imo_no, rows in vessels.items()],
    )

    rows = result.to_pylist()
    train_rows = [
        row for row in rows if row["known_glimo"] is not None and not row["held_out"]
    ]
    train_groups = {row["known_glimo"] for row in train_rows}
    assert all(row["suggested_glimo"] is None for row in train_rows)
    for row in rows:
        abstains = row["suggested_glimo"] is None and row["confidence"] is None
        assert abstains or (
            row["suggested_glimo"] in train_groups and 0 <= row["confidence"] <= 1
        )
    if holdout_rows := held_out_rows(rows, "known_glimo", lambda row: None):
        correct_count = sum(
            row["suggested_glimo"] == row["known_glimo"] for row in holdout_rows
        )
        assert correct_count >= 0.9 * sum(
            row["suggested_glimo"] is not None for row in holdout_rows
        )
        assert correct_count >= 0.85 * sum(
            row["known_glimo"] in train_groups for row in holdout_rows
        )


def test_manager_segments(dataset):
    expected = []
    for (name,), ships in group_rows(
        dataset.rows("office_detail"), "manager_name"
    ).items():
        flags = [
            (
                ship["class1"] == "LR",
                ship["status"] != "Contract sent",
                ship["cob"] == "Japan",
            )
            for ship in ships
        ]
        expected.append(
            (name, math.log10(len(ships)), *map(statistics.fmean, zip(*flags)))
        )
    result = dataset.query("manager_segments")
    assert_same_rows(
        result.select(range(5)), [row for row in expected if row[0] is not None]
    )

    def compute_inertia(rows):
        return len(rows) * sum(
            statistics.pvariance([row[col] for row in rows])
            for col in result.column_names[1:5]
        )

    rows = result.to_pylist()
    segments = group_rows(rows, "segment")
    assert {segment for (segment,) in segments} <= set(range(6))
    if len(rows) >= 200:
        assert len(segments) == 6 and sum(
            map(compute_inertia, segments.values())
        ) <= 0.5 * compute_inertia(rows)


def test_models_handle_single_training_example(spark, tmp_path):
    ships = [
        dict(imo_no=1, type_detail="Tug", lbp=30.0, gt=400, dwt=100, glimo=1),
        dict(imo_no=2, gt=9),
    ]
    register_df = frame(spark, "ship_register", ships)
    output_dir = str(tmp_path)
    types_df = frame(
        spark, "ship_types", [{"type_detail": "Tug", "ship_type": "Other"}]
    )
    assert_same_rows(
        imputation.impute_lengths(register_df, output_dir).select("filled_lbp"),
        [(30.0,), (30.0,)],
    )
    assert (
        ParquetTable(spark, f"{output_dir}/quality").read().first().held_out_rows == 0
    )
    assert_same_rows(
        ship_types.classify_ship_types(register_df, types_df, output_dir),
        [(1, "Other", False, "Other", 1.0)],
    )
    scored_df = propensity.score_propensity(
        register_df, frame(spark, "fleet_list", []), output_dir
    )
    assert_same_rows(scored_df.select("score"), [(0.0,), (0.0,)])
    assert (
        sister_groups.infer_sister_groups(register_df, output_dir)
        .where("suggested_glimo IS NULL")
        .count()
        == 2
    )
    segments_df = segments.segment_managers(
        frame(spark, "office_detail", [{"manager_name": "A"}]), output_dir
    )
    assert_same_rows(segments_df.select("segment", "centre_distance"), [(0, 0.0)])


def test_fee_model_learns_rare_category_in_high_cardinality_feature(spark, tmp_path):
    examples = (
        [(f"common {i % 400}", "100") for i in range(12_000)]
        + [("rare", "5000")] * 10
        + [("rare", None)]
    )
    rows = [(row_id, *example) for row_id, example in enumerate(examples)]
    sheet_df = frame(
        spark,
        "sheet_rows",
        rows,
        ["row_id", "ship_type_profile_main", "approx_enrol_fee"],
    )
    imputed_row = (
        imputation.estimate_fees(sheet_df, str(tmp_path))
        .where("known_fee IS NULL")
        .first()
    )
    assert imputed_row.predicted_fee == pytest.approx(5000, rel=0.1)


def test_large_groups_do_not_skew_holdout_split(spark):
    input_df = spark.range(30_000).selectExpr(
        "id", "1 AS known", "if(id < 12000, id % 12, id) AS series"
    )
    holdout_dfs = [
        assign_holdout(df, "known", "series", "id").where("held_out")
        for df in (input_df, input_df.repartition(3))
    ]
    assert (
        3_000 < holdout_dfs[0].count() < 4_200
        and holdout_dfs[0].where("id < 12000").isEmpty()
    )
    assert_same_rows(*holdout_dfs)


def test_register_anomaly_scores(dataset):
    rows = sorted(
        dataset.query("register_anomaly_scores").to_pylist(),
        key=lambda row: row["review_rank"],
    )
    assert sum(row["register_rows"] for row in rows) == len(
        dataset.rows("ship_register")
    )
    assert [row["review_rank"] for row in rows] == list(range(1, len(rows) + 1))
    scores = [row["anomaly_score"] for row in rows]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))


def test_injected_anomalies_rank_near_top(spark, sample):
    register = sample.rows("ship_register")
    large_groups = [
        rows
        for (group,), rows in group_rows(register, "glimo").items()
        if group and len(rows) > 4
    ]
    valid_rows = [
        rows[0]
        for rows in large_groups
        if rows[0]["lbp"] and rows[0]["gt"] and rows[0]["dob"]
    ]
    anomalies = {
        "length": {**valid_rows[0], "imo_no": -1, "lbp": valid_rows[0]["lbp"] * 3.28},
        "tonnage": {**valid_rows[1], "imo_no": -2, "gt": valid_rows[1]["gt"] * 10},
        "build_date": {
            **valid_rows[2],
            "imo_no": -3,
            "dob": valid_rows[2]["dob"] - 10_000,
        },
    }
    ranked_df = score_anomalies(
        frame(spark, "ship_register", [*register, *anomalies.values()])
    )
    injected_rows = (
        ranked_df.where("imo_no < 0").orderBy("imo_no", ascending=False).collect()
    )
    for measure, row in zip(anomalies, injected_rows, strict=True):
        assert row.main_reason.startswith(measure) and row.review_rank < 0.02 * len(
            register
        )


def test_approx_market_size(dataset):
    register = dataset.rows("ship_register")
    groups = {
        (False, *country): rows
        for country, rows in group_rows(register, "manager_country").items()
    }
    groups[True, None] = register
    for actual in dataset.query("approx_market_size").to_pylist():
        rows = groups.pop((actual["is_total"], actual["manager_country"]))
        assert actual["register_rows"] == len(rows)
        for metric, column in {
            "vessels": "imo_no",
            "managers": "manager_name",
            "sister_groups": "glimo",
        }.items():
            assert actual[metric] == pytest.approx(
                len({row[column] for row in rows} - {None}), rel=0.03
            )
    assert not groups


def test_approx_tonnage_quantiles(dataset):
    rows_by_type = group_rows(
        (row for row in dataset.rows("ship_register") if positive(row["gt"])),
        "type_detail",
    )
    for actual in dataset.query("approx_tonnage_quantiles").to_pylist():
        tonnages = sorted(
            row["gt"] for row in rows_by_type.pop((actual["type_detail"],))
        )
        assert (actual["ship_rows"], actual["min_gt"], actual["max_gt"]) == (
            len(tonnages),
            tonnages[0],
            tonnages[-1],
        )
        for pct in (10, 50, 90, 99):
            min_rank = bisect_left(tonnages, actual[f"gt_p{pct}"]) + 1
            max_rank = bisect_right(tonnages, actual[f"gt_p{pct}"])
            tolerance = 1 + len(tonnages) / 500
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= len(tonnages) * pct / 100
                <= max_rank + tolerance
            )
    assert not rows_by_type
