"""Corpus table loading and column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from barloom.sources.folders import Folder

_WORTH_SPREADING = 1 << 20
_ROW_GROUP_BYTES = 128 << 20

# Matches a word delimited by ASCII whitespace, including punctuation.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a word of digits, letters and non-ASCII characters. Separators are listed individually because Java's
# regex engine checks a character list with one lookup but checks ranges sequentially.
NORMALISED_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. A single file that fits in one row group is repartitioned to avoid running as one task."""
    folder = Folder(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(folder.path)
    if folder.is_file() and _WORTH_SPREADING <= folder.size() <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return coalesce("text", lit(""))


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def split_on_whitespace(text: Column) -> Column:
    return extract_matches(text, WHITESPACE_WORD_PATTERN)


def extract_normalised_words(text: Column) -> Column:
    """Extract words without ASCII punctuation. Only A-Z is lowercased, so locale and Unicode version have no effect."""
    return extract_matches(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        NORMALISED_WORD_PATTERN,
    )


def count_normalised_words(text: Column) -> Column:
    return regexp_count(text, lit(NORMALISED_WORD_PATTERN)).cast("long")


def extract_nonblank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def one_based_indices(count: Column) -> Column:
    """Return the integers 1 to ``count``, or an empty array if it is below 1, where ``sequence`` would count down."""
    return when(count > 0, sequence(lit(1), count)).otherwise(array())


def total(numbers: Column, data_type: str = "long") -> Column:
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def append_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing any existing columns with the same names.

    The struct is unpacked by a generator, so it is evaluated once per row even if downstream filters use its fields.
    """
    field_names = docs.select(struct_col).schema[0].dataType.names
    return docs.drop(*field_names).select("*", inline(array(struct_col)))


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id`` and a binary (0 or 1) label, ordered by a hash of the id.

    Rows with a null id or label are dropped. A document with conflicting labels is labelled 1.
    """
    labelled = labels.filter(col("doc_id").isNotNull() & col(label_col).isNotNull())
    deduped = labelled.groupBy("doc_id").agg(
        F.max((col(label_col).cast("int") > 0).cast("int")).alias(label_col)
    )
    return deduped.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
