"""Profile, preview and validate labelled data before training."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from moodmill.functions.labels import binary_label
from moodmill.functions.text import truncate_text
from moodmill.operators.partitioning import top_k
from moodmill.operators.splitting import SET_NAMES

PREVIEW_ROWS = 20
PREVIEW_WIDTH = 20
OK = "ok"


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and non-null count of every column, in a single scan per table."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        counts = [
            struct(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                count(column).alias("non_null_count"),
            )
            for column in table.columns
        ]
        return table.agg(array(*counts).alias("columns")).select(inline("columns"))

    return reduce(
        DataFrame.unionByName,
        (profile_table(name, table) for name, table in tables.items()),
    )


def preview(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, width: int = PREVIEW_WIDTH
) -> DataFrame:
    """Return the first rows of each dataset split by ``row_id``, with long texts truncated.

    The ids are ranked in a separate pass, so the text scan can skip files beyond the largest selected id.
    """

    def get_first_rows(candidates: DataFrame) -> DataFrame:
        return top_k(candidates, ["set_name"], ["row_id"], num_rows, "_place")

    max_row_id = get_first_rows(df).agg(F.max("row_id")).first()[0]
    return get_first_rows(df.filter(col("row_id") <= lit(max_row_id))).select(
        "row_id",
        "set_name",
        truncate_text(col("raw_text"), width).alias("short_text"),
        "sentiment",
    )


def find_text(df: DataFrame, text_col: str, text: str) -> DataFrame:
    """Return the rows where ``text_col`` exactly matches ``text``. The filter is pushed down to the scan."""
    return df.filter(col(text_col) == text)


def with_validation_status(df: DataFrame) -> DataFrame:
    """Add the parsed ``label`` and a ``verdict``: the row's first validation failure, or ``ok``."""
    status = (
        when(~coalesce("set_name", lit("")).isin(*SET_NAMES), "bad_set")
        .when(col("label").isNull(), "bad_label")
        .when(coalesce("raw_text", lit("")) == "", "no_text")
        .otherwise(OK)
    )
    return df.withColumn("label", binary_label(col("sentiment"))).withColumn(
        "verdict", status
    )


def with_valid_label(df: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Parse ``label_col`` into a 0/1 ``label`` and drop rows where it is invalid."""
    return df.withColumn("label", binary_label(col(label_col))).filter(
        col("label").isNotNull()
    )
