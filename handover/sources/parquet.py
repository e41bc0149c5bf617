"""Parquet reads that validate every file against a declared schema.

Given a schema, Spark fills missing columns with nulls. A column renamed upstream would silently
produce an incorrect report, so each file's column names and types are validated first.
"""

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    LongType,
    StructField,
    StructType,
)

from handover.storage.folder import concurrently

# Spark reads Parquet's unsigned 64-bit integers as this type.
_UINT64_TYPE = DecimalType(20, 0)
_MAX_LONG = 2**63 - 1
_MAX_UNICODE_CHAR = "\U0010ffff"
_VECTORIZED_READER_CONFIGS = (
    "spark.sql.parquet.enableVectorizedReader",
    "spark.sql.parquet.enableNestedColumnVectorizedReader",
)


class SchemaMismatchError(ValueError):
    """Raised when input columns or types differ from the declared schema."""


def check_schema(actual: StructType, declared: StructType, source: str) -> None:
    """Raise `SchemaMismatchError` listing any mismatches. Ignores column order and signedness."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    actual_types |= dict.fromkeys(
        _get_unsigned_columns(actual), LongType().simpleString()
    )
    expected_types = {field.name: field.dataType.simpleString() for field in declared}
    mismatches = [
        f"{name} is unexpected" for name in actual_types if name not in expected_types
    ]
    for name, data_type in expected_types.items():
        if name not in actual_types:
            mismatches.append(f"{name} is missing")
        elif actual_types[name] != data_type:
            mismatches.append(f"{name} is {actual_types[name]}, not {data_type}")
    if mismatches:
        raise SchemaMismatchError(f"{source}: {'; '.join(mismatches)}")


def read_parquet(
    spark: SparkSession, uris: Sequence[str], declared: StructType
) -> DataFrame:
    """Read files or directories. On a mismatch, raise `SchemaMismatchError` naming the file."""
    df = spark.read.parquet(*uris)
    files = df.inputFiles()
    if len(files) > 1:
        schemas = _read_distinct_schemas(
            spark, uris, _select_representative_files(spark, uris, files)
        )
    else:
        schemas = {uris[0]: df.schema}
    for source, schema in schemas.items():
        check_schema(schema, declared, source)
    unsigned_cols = sorted(
        {name for schema in schemas.values() for name in _get_unsigned_columns(schema)}
    )
    if unsigned_cols:
        df = spark.read.schema(
            widen_schema_for_unsigned(declared, unsigned_cols)
        ).parquet(*uris)
    return cast_to_signed(df, unsigned_cols).select(declared.names)


def widen_schema_for_unsigned(
    declared: StructType, columns: Sequence[str]
) -> StructType:
    """Widen the given 64-bit columns to decimal so both signed and unsigned data can be read."""
    widened_fields = {name: StructField(name, _UINT64_TYPE) for name in columns}
    return StructType([widened_fields.get(field.name, field) for field in declared])


def cast_to_signed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns scanned with `widen_schema_for_unsigned` back to long. Overflow fails the read."""
    for name in columns:
        value = F.col(name)
        error_message = F.format_string(
            f"%s: {name} is beyond 63 bits", "_metadata.file_path"
        )
        overflow_check = F.when(value > _MAX_LONG, F.raise_error(error_message))
        df = df.withColumn(name, overflow_check.otherwise(value.cast("long")))
    return df


def _select_representative_files(
    spark: SparkSession, uris: Sequence[str], files: Sequence[str]
) -> list[str]:
    """Select footers to validate: each single-file path, plus one file for all multi-file paths.

    Falls back to all files if the multi-file paths can't be confirmed to share a schema.
    """
    files_by_path = defaultdict(list)
    for file in files:
        files_by_path[
            uris[0] if len(uris) == 1 else unquote(file.rpartition("/")[0])
        ].append(file)
    single_files = [parts[0] for parts in files_by_path.values() if len(parts) == 1]
    folders = [path for path, parts in files_by_path.items() if len(parts) > 1]
    if folders and _all_schemas_match(spark, folders):
        return [*single_files, files_by_path[folders[0]][0]]
    return list(files)


def _all_schemas_match(spark: SparkSession, folders: Sequence[str]) -> bool:
    """Return whether a distributed, footer-only check confirms that all files share a schema.

    Schema merging fails on a type change but hides missing columns. To detect those, each file is
    also scanned with a pushed-down filter that skips all rows, and with column defaults that the
    vectorized reader doesn't support. That scan fails if and only if the file lacks a column.
    """

    def build_probe(schema: StructType, filter_col: str) -> DataFrame:
        fields = [
            field if field.name == filter_col else _with_sentinel_default(field)
            for field in schema
        ]
        reader = spark.read.schema(StructType(fields)).option(
            "ignoreCorruptFiles", False
        )
        return (
            reader.parquet(*folders)
            .filter(F.col(filter_col) == _MAX_UNICODE_CHAR)
            .select(F.hash("*"))
        )

    if any(
        spark.conf.get(name).lower() != "true" for name in _VECTORIZED_READER_CONFIGS
    ):
        return False
    try:
        merged_df = spark.read.parquet(*folders, mergeSchema=True)
        if not (
            string_cols := [
                name for name, dtype in merged_df.dtypes if dtype == "string"
            ]
        ):
            return False
        # A probe can't check its own filter column, so use two that cover each other.
        first_probe, last_probe = (
            build_probe(merged_df.schema, name)
            for name in (string_cols[0], string_cols[-1])
        )
        return not first_probe.union(last_probe).distinct().count()
    except (PySparkException, Py4JJavaError):
        return False


def _with_sentinel_default(field: StructField) -> StructField:
    is_array = isinstance(field.dataType, ArrayType)
    data_type = ArrayType(BinaryType()) if is_array else BinaryType()
    default = "array(X'00')" if is_array else "X'00'"
    return StructField(field.name, data_type, metadata={"EXISTS_DEFAULT": default})


def _read_distinct_schemas(
    spark: SparkSession, uris: Sequence[str], files: Sequence[str]
) -> dict[str, StructType]:
    """Return one representative file and its Spark schema for each distinct footer schema."""
    apache = spark._jvm.org.apache
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = apache.hadoop.fs.Path
    read_footer = apache.parquet.hadoop.ParquetFileReader.readFooter
    skip_row_groups = (
        apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    )

    def read_footer_schema(file: str) -> str:
        footer = read_footer(conf, hadoop_path(file), skip_row_groups)
        return footer.getFileMetaData().getSchema().toString()

    files = list(map(unquote, files))
    file_by_schema = dict(
        zip(concurrently(read_footer_schema, files), files, strict=True)
    )
    # Set basePath so that any partition columns are included in the schema.
    options = {"basePath": uris[0]} if len(uris) == 1 else {}
    return {
        file: spark.read.options(**options).parquet(file).schema
        for file in file_by_schema.values()
    }


def _get_unsigned_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == _UINT64_TYPE]
