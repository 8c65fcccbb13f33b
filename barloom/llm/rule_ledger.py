"""Evaluate quality rules once and store the results as a ledger of per-document metrics and failure bitmasks.

Scanning the texts is the expensive step. Once the ledger is stored, applying a policy takes one bitwise test per row,
and measuring the impact of each rule takes one aggregation over the bitmasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    create_map,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from barloom.llm.corpus import (
    append_struct_fields,
    let,
    one_based_indices,
    split_on_whitespace,
    total,
    text_or_empty,
    extract_nonblank_lines,
)
from barloom.sources.folders import Folder
from barloom.sources.loads import get_latest_load, publishing

REPEAT_WINDOW = 8

# Failure condition of each rule, as SQL over the metrics. Append only: a rule's position is its bit in stored ledgers.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines > 1 AND 10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "shouting": "2 * n_capitals > n_letters",
    "few_letters": "2 * n_letters < word_chars",
    "small_vocabulary": "n_distinct_words < sqrt(n_words)",
}


def mask_of(*rules: str) -> int:
    """Return the failure bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails none of the ``fatal`` rules and at most ``tolerated`` of the ``warnings``."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        n_warnings = bit_count(failure_bits.bitwiseAND(mask_of(*self.warnings)))
        return (failure_bits.bitwiseAND(mask_of(*self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


MINIMAL_POLICY = Policy(1, fatal=("too_short", "repeated_passages"))
# Word length and letter ratio vary by script and subject, so failing either one alone is only a warning.
STANDARD_POLICY = Policy(
    2,
    fatal=(
        *MINIMAL_POLICY.fatal,
        "many_symbols",
        "duplicate_lines",
        "shouting",
        "small_vocabulary",
    ),
    warnings=("odd_word_length", "few_letters"),
    tolerated=1,
)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, quality metrics over the full text, and ``failure_bits`` for each input row.

    A null or empty text gets 0 for every metric and fails only ``too_short``. Duplicate rows and null IDs are
    preserved, and other columns are ignored.
    """
    text = text_or_empty()

    def build_metrics_struct(
        words: Column, lines: Column, word_chars: Column
    ) -> Column:
        counts = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_repeat_words": _count_repeated_words(words),
            "word_chars": word_chars,
            "n_letters": word_chars - regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def compute_metrics(words: Column) -> Column:
        inputs = struct(
            extract_nonblank_lines(text).alias("lines"),
            length(array_join(words, "")).alias("chars"),
        )
        return let(
            inputs,
            lambda fields: build_metrics_struct(
                words, fields["lines"], fields["chars"]
            ),
        )

    metrics = append_struct_fields(
        docs.select("doc_id", "text"), let(split_on_whitespace(text), compute_metrics)
    ).drop("text")
    failure_bits = sum(
        expr(condition).cast("long") * mask_of(rule)
        for rule, condition in RULES.items()
    )
    return metrics.withColumn("failure_bits", failure_bits)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length ``REPEAT_WINDOW`` that occur more than once in the text."""
    starts = one_based_indices(size(words) - REPEAT_WINDOW + 1)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return item["window"].isin(
                get(sorted_ngrams, index - 1)["window"],
                get(sorted_ngrams, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        return total(
            transform(
                duplicate_starts,
                lambda start, index: least(
                    get(duplicate_starts, index + 1) - start, lit(REPEAT_WINDOW)
                ),
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, index: struct(ngram.alias("window"), index.alias("start")),
        )
        # Most texts have no duplicate n-grams, and a hash set detects that faster than a sort.
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(
                let(sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    return let(
        transform(
            starts, lambda start: array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        ),
        count_from_ngrams,
    )


def write_ledger(ledger: DataFrame, output_dir: str) -> None:
    """Publish the ledger as the latest version, retaining earlier versions."""
    with publishing(_ledger_folder(ledger.sparkSession, output_dir)) as load:
        ledger.write.parquet(load.path)


def read_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(get_latest_load(_ledger_folder(spark, output_dir)).path)


def _ledger_folder(spark: SparkSession, output_dir: str) -> Folder:
    return Folder(spark, output_dir) / "ledgers" / "quality_rules"


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules`` (the rule names decoded from ``failure_bits``)."""
    failure_bits = col("failure_bits")
    failed_rules = array_compact(
        array(
            *(when(failure_bits.bitwiseAND(mask_of(rule)) != 0, rule) for rule in RULES)
        )
    )
    policy_columns = {
        "kept": policy.keeps(failure_bits),
        "policy_version": lit(policy.version),
        "failed_rules": failed_rules,
    }
    return ledger.withColumns(policy_columns)


def compute_ablations(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """For each rule with failures, count the failing documents and the documents and words recovered by disabling it.

    ``always_with_bits`` is the bitmask of other rules that all of those documents also fail, making the rule redundant.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_masks = create_map(
        *(lit(value) for rule in RULES for value in (rule, mask_of(rule)))
    )
    failure_bits = col("failure_bits")
    other_failure_bits = failure_bits.bitwiseAND(bitwise_not("mask"))
    is_recovered = policy.keeps(other_failure_bits) & ~policy.keeps(failure_bits)
    return (
        bitmask_counts.select("*", explode(rule_masks).alias("rule", "mask"))
        .filter(failure_bits != other_failure_bits)
        .groupBy("rule")
        .agg(
            F.sum("docs").alias("failed_docs"),
            F.sum(when(is_recovered, col("docs")).otherwise(0)).alias("regained_docs"),
            F.sum(when(is_recovered, col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            bit_and(other_failure_bits).alias("always_with_bits"),
        )
    )
