"""Test the dashboard refresh end to end, from a raw CSV directory to published files."""

import json
import math
import shutil
from functools import partial

import pandas as pd
import pytest

from parcelscope.cli import main
from parcelscope.jobs.dashboard import refresh_dashboard
from parcelscope.jobs.hypotheses import export_and_evaluate_hypotheses
from parcelscope.jobs.outputs import (
    MANIFEST,
    REPORT_COLUMNS,
    read_measures,
    verify_outputs,
)
from parcelscope.marts.sampling import sample_cohort
from parcelscope.models.comparison import LEARNERS
from parcelscope.models.features import FEATURES
from parcelscope.models.forest import ForestModel
from parcelscope.plans import dashboard
from parcelscope.plans.catalog import get_named_queries, load_sql_definitions
from parcelscope.sources.csv_files import export_raw_tables
from parcelscope.sources.publishing import publish, list_archived_exports
from parcelscope.sources.schemas import CORE_TABLES
from parcelscope.sources.tables import read_tables
from tests.building import write_tables
from tests.comparing import assert_matches_sql, assert_rows
from tests.exact import run_reference_sql


@pytest.fixture(scope="module")
def raw_dir(spark, small_dir, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("raw"))
    export_raw_tables(read_tables(spark, small_dir), export_dir)
    return export_dir


@pytest.fixture(scope="module")
def published(raw_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("dashboard")
    (output_dir / "model_metrics.csv").write_text("left by an earlier run")
    (output_dir / "index.html").write_text("not an output")
    main(["refresh", raw_dir, str(output_dir)])
    return output_dir


def test_outputs_are_single_files_with_expected_headers(published):
    visible_files = {
        path.name for path in published.iterdir() if not path.name.startswith(".")
    }
    assert visible_files == {*REPORT_COLUMNS, MANIFEST, "index.html"}
    for filename, header in REPORT_COLUMNS.items():
        assert (published / filename).read_text().splitlines()[0] == header
    assert pd.read_csv(published / "monthly_orders_revenue.csv")[
        "purchase_month"
    ].is_monotonic_increasing


def test_descriptive_reports_match_reference_sql(spark, published, small_dir):
    report_names = set(
        run_reference_sql("descriptive_reports_export", small_dir)["report"]
    )
    measures_df = read_measures(
        spark, str(published), [f"{name}.csv" for name in report_names]
    )
    assert_matches_sql(
        measures_df, load_sql_definitions()["descriptive_reports_export"], small_dir
    )


def test_model_reports_and_manifest_are_consistent(published, raw_dir):
    manifest = json.loads((published / MANIFEST).read_text())
    metrics = pd.read_csv(published / "model_metrics.csv", index_col="model")
    confusion = pd.read_csv(
        published / "confusion_matrix_summary.csv", index_col="model"
    )
    assert manifest == {
        "raw_dir": raw_dir,
        "sample_orders": None,
        "test_rows": confusion.sum(axis=1).unique().item(),
        "models": ["Logistic Regression", "Random Forest"],
        "dashboard_exports": list(REPORT_COLUMNS),
    }
    correct_counts = confusion["true_negative"] + confusion["true_positive"]
    assert (
        metrics["accuracy"].to_dict()
        == (correct_counts / manifest["test_rows"]).round(4).to_dict()
    )
    assert (
        pd.read_csv(published / "threshold_metrics.csv")
        .groupby("model")["recall"]
        .is_monotonic_decreasing.all()
    )
    importance = pd.read_csv(published / "feature_importance.csv")
    assert (
        sorted(importance["feature"]) == sorted(FEATURES)
        and importance["importance"].is_monotonic_decreasing
    )


def test_model_measures_are_keyed_by_model_and_threshold(spark, published):
    keys = {
        row.row_key
        for row in read_measures(
            spark, str(published), ["threshold_metrics.csv"]
        ).collect()
    }
    assert keys == {
        f"{model}|0.{tenths}" for model in LEARNERS for tenths in range(2, 7)
    }


def test_verify_outputs_raises_descriptive_errors(spark, published, tmp_path):
    with pytest.raises(ValueError, match="Expected the models"):
        verify_outputs(spark, str(published), ["Logistic Regression"])
    with pytest.raises(FileNotFoundError, match="executive_summary.csv"):
        verify_outputs(spark, str(tmp_path), LEARNERS)
    corrupt_dir = shutil.copytree(
        published, tmp_path / "copy", ignore=shutil.ignore_patterns(".*")
    )
    (corrupt_dir / "feature_importance.csv").write_text("feature\n")
    with pytest.raises(
        ValueError, match="feature_importance.csv lacks the columns importance"
    ):
        verify_outputs(spark, str(corrupt_dir), LEARNERS)


def test_sampled_run_uses_only_earliest_orders(spark, raw_dir, tmp_path):
    learners = {"Small Forest": partial(ForestModel.fit, trees=3)}
    refresh_dashboard(
        spark, raw_dir, str(tmp_path / "new"), sample_orders=200, learners=learners
    )
    outputs = {
        row.output: row
        for row in verify_outputs(spark, str(tmp_path / "new"), learners).collect()
    }
    assert len(outputs) == 12
    assert (
        outputs["executive_summary"].orders
        == outputs["data_quality_summary"].orders
        == 200
    )
    assert outputs["feature_importance"][1:] == ("feature,importance", None, 14)
    assert json.loads((tmp_path / "new" / MANIFEST).read_text())["sample_orders"] == 200


def test_smoke_run_publishes_twelve_outputs_for_earliest_orders(
    spark, medium_dir, tmp_path
):
    sample = sample_cohort(read_tables(spark, medium_dir), 2_500)
    sampled_rows = {
        role: sample[role].select(spec.columns).collect()
        for role, spec in CORE_TABLES.items()
    }
    measures = run_reference_sql(
        "descriptive_reports_export", write_tables(tmp_path, sampled_rows)
    )
    row_counts = measures.groupby("report")["row_key"].nunique().to_dict()
    row_counts |= {
        "model_metrics": 2,
        "confusion_matrix_summary": 2,
        "feature_importance": 14,
    }
    row_counts |= {
        "threshold_metrics": 10,
        "calibration_by_model": 10,
        "model_run_metadata": 1,
    }
    order_counts = (
        measures.query("measure == 'orders'")
        .groupby("report")["value"]
        .sum()
        .astype(int)
        .to_dict()
    )
    manifest_keys = "raw_dir,sample_orders,test_rows,models,dashboard_exports"
    expected = [
        (
            name,
            REPORT_COLUMNS.get(f"{name}.csv", manifest_keys),
            order_counts.get(name),
            row_count,
        )
        for name, row_count in row_counts.items()
    ]
    assert len(expected) == 12 and order_counts["executive_summary"] == 2_500
    assert_rows(dashboard.dashboard_smoke_run(spark, medium_dir), expected)


def test_refresh_query_metrics_are_consistent_with_confusion_matrix(spark, small_dir):
    measures = (
        dashboard.dashboard_refresh(spark, small_dir).toPandas().groupby("report")
    )
    reports = {
        name: group.pivot(index="row_key", columns="measure", values="value")
        for name, group in measures
    }
    assert {f"{name}.csv" for name in reports} == set(REPORT_COLUMNS)
    counts = reports["confusion_matrix_summary"]
    test_rows = math.ceil(len(run_reference_sql("model_frame", small_dir)) / 5)
    tp = counts["true_positive"]
    fp = counts["false_positive"]
    fn = counts["false_negative"]
    expected = {
        "accuracy": (tp + counts["true_negative"]) / test_rows,
        "precision": tp / (tp + fp),
        "recall": tp / (tp + fn),
        "f1": 2 * tp / (2 * tp + fp + fn),
    }
    assert counts.sum(axis=1).to_dict() == dict.fromkeys(LEARNERS, test_rows)
    assert (
        reports["model_metrics"][list(expected)].to_dict()
        == pd.DataFrame(expected).fillna(0).round(4).to_dict()
    )
    assert (
        reports["threshold_metrics"]["recall"]
        .groupby(lambda key: key.split("|")[0])
        .is_monotonic_decreasing.all()
    )


def test_nothing_is_published_when_training_fails(spark, raw_dir, tmp_path):
    with pytest.raises(ValueError, match="training rows lack"):
        refresh_dashboard(spark, raw_dir, str(tmp_path / "new"), sample_orders=1)
    assert not (tmp_path / "new").exists()


def test_existing_files_are_preserved_when_one_report_fails(spark, tmp_path):
    (tmp_path / "good.csv").write_text("earlier")
    with pytest.raises(ZeroDivisionError):
        publish(
            spark,
            str(tmp_path),
            {
                "good.csv": lambda: spark.range(3),
                "bad.csv": lambda: spark.range(1 // 0),
            },
        )
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("good.csv", "earlier")
    ]


def test_empty_report_is_published_with_header(spark, tmp_path):
    publish(spark, str(tmp_path), {"empty.csv": lambda: spark.range(0)})
    assert (tmp_path / "empty.csv").read_text() == "id\n"


def test_mart_export_replaces_and_archives_previous_export(
    spark, small_dir, six_orders_dir, tmp_path
):
    for data_dir in (small_dir, six_orders_dir):
        export_and_evaluate_hypotheses(read_tables(spark, data_dir), str(tmp_path))
    assert_matches_sql(
        spark.table("order_level_mart"),
        load_sql_definitions()["hypothesis_mart"],
        six_orders_dir,
    )
    [archive_dir] = list_archived_exports(spark, str(tmp_path))
    assert (
        spark.read.csv(f"{archive_dir}/part-*", header=True).count()
        == read_tables(spark, small_dir).orders.count()
    )


def test_manifest_can_be_built_without_training(spark, six_orders_dir):
    expected = (six_orders_dir, None, 1, list(LEARNERS), list(REPORT_COLUMNS))
    assert_rows(dashboard.run_manifest(spark, six_orders_dir), [expected])


def test_cli_runs_sql_and_named_queries(spark, raw_dir, small_dir, tmp_path, capsys):
    main(["sql", raw_dir, "SELECT count(*) AS placed FROM order_experience_mart"])
    assert str(read_tables(spark, small_dir).orders.count()) in capsys.readouterr().out
    main(["query", "payment_summary", small_dir, "--output", str(tmp_path / "result")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        load_sql_definitions()["payment_summary"],
        small_dir,
    )
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
