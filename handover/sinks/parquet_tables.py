"""Full overwrites of Parquet tables, staged so that readers never see partial writes."""

from pyspark.sql import DataFrame

from handover.model import SOURCE_ORDER_COLUMNS
from handover.storage.folder import Folder


def publish_table(
    df: DataFrame, root: str, table_name: str, *partition_by: str
) -> DataFrame:
    """Write `df` to `<root>/<table_name>`, replacing any existing table, and read it back."""
    spark = df.sparkSession
    folder = Folder(spark, root)
    with folder.staging() as staging_dir:
        df.write.partitionBy(*partition_by).parquet(
            folder.uri(f"{staging_dir}/{table_name}")
        )
        folder.install({table_name: f"{staging_dir}/{table_name}"})
    return (
        spark.read.schema(df.schema).parquet(folder.uri(table_name)).select(*df.columns)
    )


def publish_by_day(df: DataFrame, root: str, table_name: str) -> DataFrame:
    """Publish a table partitioned by `file_date` to enable partition pruning.

    Range partitioning on source order keeps small days together and splits large ones across tasks.
    """
    return publish_table(
        df.repartitionByRange(*SOURCE_ORDER_COLUMNS), root, table_name, "file_date"
    )
