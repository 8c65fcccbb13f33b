"""Decode the broker's numeric codes using the code book lookup table.

The table has one row per protocol status or field id. It does not grow with the data, so Spark
broadcasts it automatically in these joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from barloom.functions.text import trimmed

STATUS_CODE_BOOK = "status"


def decode_status(
    df: DataFrame, code_book: DataFrame, status_col: str = "status_code"
) -> DataFrame:
    """Add ``known``, ``code_name`` and ``code_text``. Joins on the absolute status, as the code book is unsigned."""
    status_lookup = code_book.filter(col("book") == STATUS_CODE_BOOK)
    joined = df.join(
        status_lookup, F.abs(col(status_col).cast("long")) == col("code_no"), "left"
    )
    return joined.select(
        *df.columns, col("code_no").isNotNull().alias("known"), "code_name", "code_text"
    )


def explode_tick_fields(ticks: DataFrame, code_book: DataFrame) -> DataFrame:
    """Deduplicate ticks and explode them into one row per field, looking up names by tick type and field id."""
    field_names = code_book.selectExpr(
        "book AS real_type", "code_no AS fid", "code_name AS field_name"
    )
    return (
        ticks.dropDuplicates(["tick_id"])
        .select(
            "tick_id",
            "stock_code",
            "real_type",
            posexplode("tick_fields").alias("position", "entry"),
        )
        .withColumns(
            {
                "entry_no": col("position") + 1,
                "fid": col("entry.fid"),
                "val": trimmed("entry.val"),
            }
        )
        .join(field_names, ["real_type", "fid"], "left")
        .select(
            "tick_id", "entry_no", "stock_code", "real_type", "fid", "field_name", "val"
        )
    )
