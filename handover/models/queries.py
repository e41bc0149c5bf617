"""Entry points that train models on a data directory's earlier transfers and score later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from handover.models import outcomes
from handover.models.clusters import cluster_practices
from handover.models.forecast import forecast_volumes
from handover.models.triage import suggest_failure_reasons
from handover.sources.tables import Tables

SPLIT_DATE = date(2024, 3, 1)


def technical_failure_risk_model(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DATE
) -> DataFrame:
    """The chance that each new request ends in technical failure."""
    return outcomes.predict_failure_risk(Tables(spark, data_dir).transfers, split)


def pending_transfer_breach_model(
    spark: SparkSession, data_dir: str, split: date = date(2024, 3, 25)
) -> DataFrame:
    """Predict the probability that each record pending after 3 days breaches the 8-day SLA."""
    tables = Tables(spark, data_dir)
    return outcomes.breach_risk(tables.transfers, tables.early_transfers, split)


def integration_time_model(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Predict the time to integration for each received record."""
    return outcomes.predict_integration_time(Tables(spark, data_dir).transfers, split)


def unclassified_failure_triage(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DATE
) -> DataFrame:
    """The technical failure reason that each unclassified failure most resembles."""
    return suggest_failure_reasons(Tables(spark, data_dir).transfers, split)


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 4)
) -> DataFrame:
    """Two weeks of hourly volume for each sending supplier, beside what really came."""
    return forecast_volumes(Tables(spark, data_dir).transfers, start)


def practice_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group practices into four clusters by how quickly they integrate records."""
    return cluster_practices(Tables(spark, data_dir).transfers)
