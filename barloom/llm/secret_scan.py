"""Detect and redact credentials using known regex patterns and statistical randomness tests.

All logic is built from row-level column expressions, so a scan needs no shuffle and runs entirely in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    ceil,
    col,
    concat,
    element_at,
    flatten,
    forall,
    greatest,
    inline,
    length,
    lit,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from barloom.llm import randomness
from barloom.llm.corpus import (
    append_struct_fields,
    let,
    extract_matches,
    one_based_indices,
    total,
    text_or_empty,
)


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose leftmost, non-overlapping matches are secrets if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
_TOKEN_PATTERN = SecretPattern(
    "token", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
)

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SUM_BLOCK_SIZE = 256


def with_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    discovery_rate: float = 0.05,
) -> DataFrame:
    """Add a ``secrets`` column of (``kind``, ``start``, ``end``) spans, as 0-based, end-exclusive code point offsets.

    Matches of ``patterns`` are always reported. Every token of 20 or more characters also goes through the
    randomness tests for its detected encoding, and ``discovery_rate`` bounds the false discovery rate within each
    text. A flagged token that no pattern match covers has the kind ``random_<encoding>``.
    Spans are sorted by start offset, with ties broken by the order of ``patterns``.

    Each row's full text is scanned independently; null or empty text yields no spans. An existing ``secrets``
    column is replaced.
    """
    text = text_or_empty()
    pattern_spans = [
        _to_spans(_locate_matches(text, pattern), pattern.kind, rank)
        for rank, pattern in enumerate(patterns)
    ]
    sorted_spans = sort_array(
        concat(
            *pattern_spans,
            _find_random_token_spans(text, discovery_rate, len(patterns))
        )
    )

    def drop_covered_tokens(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            preceding = F.slice(
                spans,
                greatest(index - len(patterns), lit(0)) + 1,
                F.least(index, lit(len(patterns))),
            )
            return (span["rank"] < len(patterns)) | forall(
                preceding, lambda other: other["end"] < span["end"]
            )

        return transform(
            F.filter(spans, should_keep),
            lambda span: struct(span["kind"], span["start"], span["end"]),
        )

    return append_struct_fields(
        docs,
        struct(
            let(sorted_spans, drop_covered_tokens).cast(_SPANS_SCHEMA).alias("secrets")
        ),
    )


def _to_span(match: Column, kind: Column, rank: int) -> Column:
    start = match["end"] - length(match["text"])
    end = match["end"]
    return struct(
        start.alias("start"),
        lit(rank).alias("rank"),
        end.alias("end"),
        kind.alias("kind"),
    )


def _to_spans(matches: Column, kind: str, rank: int) -> Column:
    return transform(matches, lambda match: _to_span(match, lit(kind), rank))


def _locate_matches(text: Column, secret_pattern: SecretPattern) -> Column:
    """Return the ``text`` and ``end`` offset of each qualifying match.

    End offsets are the cumulative lengths of the matches and the gaps between them.
    """

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, secret_pattern.pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        located = zip_with(
            matches,
            let(offset_deltas, _running_sums),
            lambda match, end: struct(match.alias("text"), end.alias("end")),
        )
        if secret_pattern.least:
            values = extract_matches(text, secret_pattern.pattern, secret_pattern.group)
            located = zip_with(
                located,
                values,
                lambda match, value: when(length(value) >= secret_pattern.least, match),
            )
        return when(size(matches) > 0, array_compact(located)).otherwise(array())

    return let(extract_matches(text, secret_pattern.pattern), add_end_offsets)


def _running_sums(numbers: Column) -> Column:
    """Compute cumulative sums with a two-level, blocked prefix sum.

    A single fold copies its whole accumulator array at every step, which is too slow for long arrays.
    """

    def prefix_sums(items: Column, initial: Column) -> Column:
        initial_acc = array(initial).cast("array<bigint>")
        return aggregate(
            items,
            initial_acc,
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            prefix_sums(transform(blocks, lambda block: total(block)), lit(0)),
            1,
            size(blocks),
        )
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(
                    prefix_sums(block, offset), 2, _SUM_BLOCK_SIZE
                ),
            )
        )

    n_blocks = ceil(size(numbers) / _SUM_BLOCK_SIZE).cast("int")
    return let(
        transform(
            one_based_indices(n_blocks),
            lambda n: F.slice(numbers, (n - 1) * _SUM_BLOCK_SIZE + 1, _SUM_BLOCK_SIZE),
        ),
        accumulate_blocks,
    )


def _find_random_token_spans(text: Column, discovery_rate: float, rank: int) -> Column:
    def score_token(match: Column) -> Column:
        token = rtrim(match["text"], lit("="))

        def score_for_encoding(encoding: Column) -> Column:
            scores = randomness.run_randomness_tests(token, encoding)
            p_value = let(
                scores,
                lambda test_scores: randomness.ordinary_p_value(
                    test_scores, length(token)
                ),
            )
            # Treat lowercase, uppercase or capitalised alphabetic tokens as words, however random they look.
            p_value = when(token.rlike("^(?:[A-Z]?[a-z]+|[A-Z]+)$"), 1.0).otherwise(
                p_value
            )
            span = _to_span(match, concat(lit("random_"), encoding), rank)
            return struct(span.alias("span"), p_value.alias("p_value"))

        return let(randomness.detect_encoding(token), score_for_encoding)

    def select_significant_spans(tokens: Column) -> Column:
        cutoff = randomness.fdr_cutoff(tokens["p_value"], discovery_rate)
        return let(
            cutoff,
            lambda max_p_value: F.filter(
                tokens, lambda token: token["p_value"] <= max_p_value
            )["span"],
        )

    return let(
        transform(_locate_matches(text, _TOKEN_PATTERN), score_token),
        select_significant_spans,
    )


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each run of overlapping or adjacent secrets with ``mask``, and update ``n_chars`` if present.

    All rows and columns are preserved. Rows without secrets are returned unchanged, including their nulls.
    """
    scanned_df = with_secrets(docs.select(struct("*").alias("row"), "text"))

    def replace_text(text: Column) -> Column:
        row = col("row").withField("text", text)
        if "n_chars" in docs.columns:
            row = row.withField(
                "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
            )
        return row

    redacted_row = let(_mask_spans(col("text"), col("secrets"), mask), replace_text)
    return scanned_df.select(
        inline(array(when(size("secrets") > 0, redacted_row).otherwise(col("row"))))
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    # With starts and ends sorted independently, the text between the n-th end and the next start is outside all spans.
    gap_starts = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    gap_ends = array_append(sort_array(spans["start"]), length(text).cast("long"))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )
    gaps = F.filter(
        gaps,
        lambda gap, index: (gap["length"] > 0) | (index == 0) | (index == size(spans)),
    )

    def extract_gap_text(characters: Column) -> Column:
        return transform(
            gaps,
            lambda gap: array_join(
                F.slice(characters, gap["start"] + 1, gap["length"]), ""
            ),
        )

    return array_join(let(split(text, ""), extract_gap_text), mask)
