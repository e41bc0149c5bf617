"""Tests that each model beats a simple baseline on a time-based holdout without label leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from handover import model
from handover.models import outcomes, queries
from handover.models.clusters import cluster_practices
from handover.models.effects import EffectsModel
from handover.models.forecast import forecast_volumes
from handover.models.queries import SPLIT_DATE
from handover.models.triage import suggest_failure_reasons
from handover.sources.tables import Tables
from tests.builders import (
    LATE_FIELDS,
    PENDING_FIELDS,
    make_dataframe,
    transfers,
    values,
)

SHARE_COLUMNS = ["share_3_days", "share_8_days", "share_late", "share_pending"]


@pytest.fixture(scope="module")
def settled(large_data):
    return pd.read_parquet(f"{large_data}/transfers.parquet").set_index("source_row")


def to_pandas_by_source_row(df):
    return df.toArrow().to_pandas().set_index("source_row").sort_index()


def split(df, split_date=SPLIT_DATE):
    return df[df.file_date < split_date], df[df.file_date >= split_date].sort_index()


def predict_group_means(train_df, test_df, keys):
    """Return the training mean of `target` for each test row's group, or else the global mean."""
    means = train_df.groupby(keys).target.mean().rename("guess")
    return test_df.join(means, on=keys).guess.fillna(train_df.target.mean())


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_failure_risk_beats_pathway_and_sender_rate_baselines(
    spark, large_data, settled
):
    train_df, test_df = split(
        settled.assign(target=settled.status == model.TECHNICAL_FAILURE)
    )
    scored_df = to_pandas_by_source_row(
        queries.technical_failure_risk_model(spark, large_data)
    )
    assert (
        scored_df.failed.equals(test_df.target) and scored_df.risk.between(0, 1).all()
    )
    for keys in (list(model.PATHWAY_COLUMNS), [model.SENDER_ASID]):
        baseline_auc = compute_roc_auc(
            test_df.target, predict_group_means(train_df, test_df, keys)
        )
        assert compute_roc_auc(test_df.target, scored_df.risk) > baseline_auc


def test_integration_time_beats_practice_mean_baseline(spark, large_data, settled):
    received_df = settled[
        settled.status.isin(model.RECEIVED_STATUSES) & (settled.sla_duration >= 0)
    ]
    train_df, test_df = split(
        received_df.assign(target=np.log1p(received_df.sla_duration))
    )
    scored_df = to_pandas_by_source_row(
        queries.integration_time_model(spark, large_data)
    )
    assert scored_df.index.equals(test_df.index)
    mae = (
        (np.log1p(scored_df.predicted_seconds) - test_df.target)
        .abs()
        .mean(skipna=False)
    )
    assert (
        mae
        < (
            predict_group_means(train_df, test_df, [model.REQUESTER_ODS_CODE])
            - test_df.target
        )
        .abs()
        .mean()
    )


def test_breach_risk_beats_practice_rate_baseline(spark, large_data, settled):
    early_df = pd.read_parquet(f"{large_data}/early_transfers.parquet").set_index(
        "source_row"
    )
    pending_df = early_df[
        (early_df.cutoff_days == 3) & (early_df.failure_reason == model.NOT_INTEGRATED)
    ]
    is_breached = settled.failure_reason.isin(
        [model.INTEGRATED_LATE, model.NOT_INTEGRATED]
    )
    labels_by_conversation = (
        is_breached.groupby(settled.conversation_id)
        .max()
        .drop("", errors="ignore")
        .astype(float)
    )
    labelled_df = pending_df.assign(
        target=pending_df.conversation_id.map(labels_by_conversation)
    )
    train_df, test_df = split(labelled_df, date(2024, 3, 25))

    scored_df = to_pandas_by_source_row(
        queries.pending_transfer_breach_model(spark, large_data)
    )
    assert scored_df.breached.astype(float).equals(test_df.target)
    assert scored_df.breach_risk.between(0, 1).all()
    eval_df = test_df.dropna(subset="target")
    baseline_auc = compute_roc_auc(
        eval_df.target,
        predict_group_means(train_df, eval_df, [model.REQUESTER_ODS_CODE]),
    )
    assert (
        compute_roc_auc(eval_df.target, scored_df.breach_risk[eval_df.index])
        > baseline_auc
    )


def test_triage_beats_most_frequent_reason_baseline(spark, large_data, settled):
    labelled_df = settled[
        (settled.status == model.TECHNICAL_FAILURE) & settled.failure_reason.notna()
    ]
    has_codes = labelled_df[list(model.ERROR_CODE_COLUMNS)].map(
        lambda codes: str(np.any(pd.notna(codes)))
    )
    train_df, test_df = split(labelled_df.assign(lists=has_codes.sum(axis=1)))
    most_frequent_reasons = train_df.groupby("lists").failure_reason.agg(
        lambda reasons: reasons.mode()[0]
    )

    scored_df = to_pandas_by_source_row(
        queries.unclassified_failure_triage(spark, large_data)
    )
    unclassified_index = settled.index[settled.status == model.UNCLASSIFIED_FAILURE]
    assert list(scored_df.index) == sorted([*test_df.index, *unclassified_index])
    assert scored_df.suggested_reason.isin(train_df.failure_reason).all()
    accuracy = (
        scored_df.suggested_reason[test_df.index] == test_df.failure_reason
    ).mean()
    assert (
        accuracy
        > (test_df.lists.map(most_frequent_reasons) == test_df.failure_reason).mean()
    )
    assert scored_df.confidence[test_df.index].mean() == pytest.approx(
        accuracy, abs=0.03
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_data, settled):
    counts = settled.groupby(
        ["sending_supplier", settled.date_requested.dt.floor("h")]
    ).size()
    forecast_df = (
        queries.hourly_volume_forecast(spark, large_data).toArrow().to_pandas()
    )
    start = pd.Timestamp("2024-03-04")
    week = pd.Timedelta(weeks=1)

    def get_counts(hours):
        return counts.reindex(
            list(zip(forecast_df.sending_supplier, hours)), fill_value=0
        ).to_numpy()

    assert len(forecast_df) == 336 * settled.sending_supplier.nunique()
    assert (forecast_df.actual_count == get_counts(forecast_df.hour_start)).all()
    last_week_counts = get_counts(
        start - week + (forecast_df.hour_start - start) % week
    )
    total_abs_error = (
        (forecast_df.forecast_count - forecast_df.actual_count).abs().sum(skipna=False)
    )
    assert total_abs_error < (last_week_counts - forecast_df.actual_count).abs().sum()


@pytest.mark.parametrize(
    "predict, outcome, changed, prediction",
    [
        (outcomes.predict_failure_risk, "status", model.TECHNICAL_FAILURE, "risk"),
        (outcomes.predict_integration_time, "sla_duration", 1, "predicted_seconds"),
        (suggest_failure_reasons, "failure_reason", "Never seen", "confidence"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_data, predict, outcome, changed, prediction
):
    transfers_df = Tables(spark, awkward_data).transfers
    modified_outcome = F.when(F.col("file_date") >= SPLIT_DATE, changed).otherwise(
        F.col(outcome)
    )
    before = to_pandas_by_source_row(predict(transfers_df, SPLIT_DATE))[prediction]
    after = to_pandas_by_source_row(
        predict(
            transfers_df.withColumn(outcome, modified_outcome).repartition(5),
            SPLIT_DATE,
        )
    )[prediction]
    assert len(before) and np.isfinite(before).all() and (before >= 0).all()
    assert after[before.index].equals(before)


def test_future_requests_do_not_leak_into_forecast(spark, awkward_data):
    transfers_df = Tables(spark, awkward_data).transfers
    start = date(2024, 4, 1)
    history_df = transfers_df.where(F.col("date_requested").cast("date") < start)
    columns = "sending_supplier", "hour_start", "forecast_count"
    forecast_rows = values(forecast_volumes(transfers_df, start), *columns)
    assert forecast_rows == values(forecast_volumes(history_df, start), *columns)
    assert sum(row[-1] for row in forecast_rows) > 0


def test_forecast_is_robust_to_one_off_spike(spark):
    mondays = [datetime(2024, 1, 1, 9) + timedelta(weeks=week) for week in range(9)]
    regular_rows = [{"date_requested": monday} for monday in mondays for _ in range(30)]
    spike_rows = [{"date_requested": datetime(2024, 2, 17, 3)}] * 1000
    forecast_df = forecast_volumes(
        transfers(spark, *regular_rows, *spike_rows), date(2024, 3, 4), weeks=1
    )
    peak_hours = values(
        forecast_df.where("forecast_count > 1"), "hour_start", "forecast_count"
    )
    assert peak_hours == [(datetime(2024, 3, 4, 9), pytest.approx(30, abs=2))]


def test_incremental_fit_updates_previous_estimates(spark):
    def make_outcomes(**rate_by_practice):
        rows = [
            {"practice": practice, "failed": i < 100 * rate}
            for practice, rate in rate_by_practice.items()
            for i in range(100)
        ]
        return make_dataframe(spark, rows, "practice string, failed boolean")

    initial_model = EffectsModel(rate=True).fit(
        make_outcomes(a=0.1, b=0.5, c=0.3), "failed", [["practice"]]
    )
    updated_model = initial_model.fit(
        make_outcomes(a=0.8, b=0.5), "failed", [["practice"]]
    )
    practices_df = make_outcomes(a=0, b=0, c=0, unseen=0).select("practice").distinct()
    assert dict(updated_model.predict(practices_df).collect()) == pytest.approx(
        {"a": 0.8, "b": 0.5, "c": 0.3, "unseen": 0.3}, abs=0.02
    )


def test_models_handle_empty_training_set(spark):
    april_fields = {
        "file_date": date(2024, 4, 1),
        "date_requested": datetime(2024, 4, 1),
    }
    transfers_df = transfers(
        spark, april_fields, april_fields | {"status": model.UNCLASSIFIED_FAILURE}
    )
    pending_row = (
        april_fields | PENDING_FIELDS | {"cutoff_days": 3, "conversation_id": ""}
    )
    early_df = transfers(spark, pending_row, schema=model.EARLY_TRANSFERS_SCHEMA)

    assert values(outcomes.predict_failure_risk(transfers_df, SPLIT_DATE), "risk") == [
        (0.0,),
        (0.0,),
    ]
    assert values(
        outcomes.predict_integration_time(transfers_df, SPLIT_DATE), "predicted_seconds"
    ) == [(0.0,)]
    assert values(outcomes.breach_risk(transfers_df, early_df, SPLIT_DATE)) == [
        (0, "", None, 0.0)
    ]
    assert values(suggest_failure_reasons(transfers_df, SPLIT_DATE)) == [
        (1, None, None, None)
    ]


def test_clusters_converge_and_beat_speed_quartile_baseline(spark, large_data):
    clusters_df = (
        queries.practice_behaviour_clusters(spark, large_data).toArrow().to_pandas()
    )
    clusters_df = clusters_df.sort_values(["share_3_days", "practice_code"])
    points = clusters_df[SHARE_COLUMNS].to_numpy()
    assignments = clusters_df.cluster_no.to_numpy()
    centroids = clusters_df.groupby("cluster_no")[SHARE_COLUMNS].mean()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert clusters_df.squared_distance.to_numpy() == pytest.approx(
        distances[range(len(assignments)), assignments]
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.99
    baseline_inertia = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )
    assert clusters_df.squared_distance.sum() < baseline_inertia


@pytest.mark.parametrize(
    "late_counts", [[3], [0] * 9 + [10], [1] * 20 + [2, 3, 9], [0] * 9 + [1, 2, 9, 10]]
)
def test_identical_points_share_cluster_and_no_cluster_is_empty(spark, late_counts):
    rows = [
        {"requesting_practice_ods_code": f"P{practice}"}
        | (LATE_FIELDS if i < late_count else {})
        for practice, late_count in enumerate(late_counts)
        for i in range(10)
    ]
    low_volume_rows = [{"requesting_practice_ods_code": "small"}] * 9
    assignments = values(
        cluster_practices(transfers(spark, *rows, *low_volume_rows)),
        "share_late",
        "cluster_no",
    )
    assert [share for share, _ in assignments] == [
        late_count / 10 for late_count in late_counts
    ]
    assert len(set(assignments)) == len(set(late_counts))
    assert {cluster for _, cluster in assignments} == set(
        range(min(4, len(set(late_counts))))
    )
