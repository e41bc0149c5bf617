"""Map error codes to human-readable descriptions."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.functions.codes import (
    LABEL_SEPARATOR,
    code_label,
    code_set,
    description_or_unknown,
)
from handover.model import ERROR_LABEL_COLUMNS, ERROR_DESCRIPTIONS

MAX_CODES = 2000


@dataclass(frozen=True)
class CodeBook:
    """Error code lookup, embedded in the query plan as a map literal to avoid a join.

    Use `DEFAULT_CODE_BOOK`, or `from_table` to load custom descriptions.
    """

    descriptions: Mapping[int, str]

    @classmethod
    def from_table(
        cls, error_codes: DataFrame, max_codes: int = MAX_CODES
    ) -> "CodeBook":
        """Load a table of unique `code`s and their `description`s.

        Raises `ValueError` if the table has more than `max_codes` rows.
        """
        entries = error_codes.select("code", "description").take(max_codes + 1)
        if len(entries) > max_codes:
            raise ValueError(f"the table of error codes has more than {max_codes} rows")
        return cls(dict(entries))

    def describe(self, df: DataFrame, code_col: str = "code") -> DataFrame:
        """Add `description` and `is_known` columns. A null code gets a null description."""
        description = F.try_element_at(self._map(), F.col(code_col))
        return df.withColumns(
            {
                "description": F.when(
                    F.isnotnull(code_col), description_or_unknown(description)
                ),
                "is_known": description.isNotNull(),
            }
        )

    def label(
        self, df: DataFrame, label_cols: Mapping[str, str] = ERROR_LABEL_COLUMNS
    ) -> DataFrame:
        """Format code arrays as labels like `6 - Not at surgery, 25 - Timeout` and rename them.

        Null elements, duplicates and element order are ignored. An array with no codes yields an
        empty string, and a null array yields null.
        """
        normalized_df = df.withColumns(
            {column: code_set(F.col(column)) for column in label_cols}
        )
        return self.label_sets(normalized_df, label_cols)

    def label_sets(
        self, df: DataFrame, label_cols: Mapping[str, str] = ERROR_LABEL_COLUMNS
    ) -> DataFrame:
        """Same as `label`, for arrays already normalized by `code_set`."""
        description_map = self._map()

        def format_label(code: Column) -> Column:
            return code_label(code, F.try_element_at(description_map, code))

        labelled_df = df.withColumns(
            {
                column: F.array_join(F.transform(column, format_label), LABEL_SEPARATOR)
                for column in label_cols
            }
        )
        return labelled_df.withColumnsRenamed(dict(label_cols))

    def flag_unlisted(self, df: DataFrame, codes: Column, output_col: str) -> DataFrame:
        """Add a boolean column that is true if a `code_set` array contains an unknown code."""
        unknown_codes = F.array_except(output_col, F.map_keys(self._map()))
        has_unknown_codes = (F.array_size(output_col) > 0) & (
            F.array_size(unknown_codes) > 0
        )
        return df.withColumn(output_col, codes).withColumn(
            output_col, has_unknown_codes
        )

    def _map(self) -> Column:
        entries = map(F.lit, chain.from_iterable(self.descriptions.items()))
        return F.create_map(*entries).cast("map<bigint,string>")


DEFAULT_CODE_BOOK = CodeBook(ERROR_DESCRIPTIONS)
