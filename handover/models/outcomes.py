"""Predict the outcomes of individual transfers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover import model
from handover.functions.outcomes import is_technical_failure, missed_target
from handover.model import (
    PATHWAY_COLUMNS,
    REQUESTER_ODS_CODE,
    REQUESTER_ASID,
    SENDER_ASID,
)
from handover.models.effects import EffectsModel
from handover.operators.joins import null_safe_join
from handover.operators.rows import (
    filter_with_conversation_id,
    received,
    filter_valid_durations,
)
from handover.storage.scratch import materialize

_RISK_MODEL = EffectsModel(rate=True, correlation=0.002)


def predict_failure_risk(transfers: DataFrame, split: date) -> DataFrame:
    """For each request filed from `split` on, its `risk` of technical failure and if it `failed`.

    The risk depends on the supplier pathway, both systems and the hour of the day.
    """
    failed = F.coalesce(is_technical_failure(), F.lit(False))
    features_df = transfers.withColumns(
        {"failed": failed, "hour": F.hour("date_requested")}
    )
    train_df, test_df = _train_test_split(features_df, split)
    factors = [PATHWAY_COLUMNS, [SENDER_ASID], [REQUESTER_ASID], ["hour"]]
    fitted_model = _RISK_MODEL.fit(train_df, "failed", factors)
    return fitted_model.predict(test_df, "risk").select("source_row", "failed", "risk")


def predict_integration_time(transfers: DataFrame, split: date) -> DataFrame:
    """Return `predicted_seconds` to integration for records filed on or after `split`.

    Only records with a valid duration are used. Durations span orders of magnitude, so the target
    is log-transformed. The factors are the requesting practice, day of week and supplier pathway.
    """
    features_df = filter_valid_durations(transfers).withColumns(
        {"log_seconds": F.log1p("sla_duration"), "weekday": F.weekday("date_requested")}
    )
    train_df, test_df = _train_test_split(features_df, split)
    fitted_model = EffectsModel().fit(
        train_df, "log_seconds", [[REQUESTER_ODS_CODE], ["weekday"], PATHWAY_COLUMNS]
    )
    predicted_seconds = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(
        "predicted_seconds"
    )
    return fitted_model.predict(test_df).select(
        "source_row", "sla_duration", predicted_seconds
    )


def breach_risk(
    transfers: DataFrame, early_transfers: DataFrame, split: date
) -> DataFrame:
    """Predict the 8-day SLA breach risk of records pending after 3 days, filed on or after `split`.

    The `breached` label comes from the settled data and is null if the conversation is missing
    there. The 3-day dataset has little history, so the model is first fitted on all settled records
    before `split` that must have been pending after 3 days, then refined on the pending records
    with a known outcome.
    """
    pending = early_transfers.filter(
        (F.col("cutoff_days") == 3) & (F.col("failure_reason") == model.NOT_INTEGRATED)
    )
    breached = F.coalesce(missed_target(), F.lit(False))
    pending_ids = materialize(
        filter_with_conversation_id(pending).select("conversation_id").distinct()
    )
    conversations = transfers.join(pending_ids, "conversation_id", "left_semi").groupBy(
        "conversation_id"
    )
    labels = conversations.agg(F.max(breached).alias("breached"))
    columns = [
        "source_row",
        "conversation_id",
        "file_date",
        REQUESTER_ODS_CODE,
        *PATHWAY_COLUMNS,
        "breached",
    ]
    labelled_df = null_safe_join(pending, labels, ["conversation_id"], "left")
    train_df, test_df = _train_test_split(
        materialize(labelled_df.select(columns)), split
    )

    settled_train_df, _ = _train_test_split(received(transfers), split)
    was_pending = breached | (F.col("sla_duration") > model.THREE_DAYS_SECONDS)
    history_df = settled_train_df.filter(was_pending).withColumn("breached", breached)
    labelled_train_df = train_df.filter(F.isnotnull("breached"))
    fitted_model = _RISK_MODEL.fit(history_df, "breached", [[REQUESTER_ODS_CODE]])
    fitted_model = fitted_model.fit(
        labelled_train_df, "breached", [PATHWAY_COLUMNS, [REQUESTER_ODS_CODE]]
    )
    scored_df = fitted_model.predict(test_df, "breach_risk")
    return scored_df.select("source_row", "conversation_id", "breached", "breach_risk")


def _train_test_split(df: DataFrame, split: date) -> tuple[DataFrame, DataFrame]:
    is_before_split = F.col("file_date") < split
    return df.filter(is_before_split), df.filter(~is_before_split)
