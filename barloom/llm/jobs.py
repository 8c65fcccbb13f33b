"""Jobs that apply each corpus operator to the full tables in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
)

from barloom.llm import (
    contamination,
    licences,
    mixing,
    near_duplicates,
    pseudonyms,
    rule_ledger,
    secret_scan,
    site_quality,
    token_counts,
    toxicity,
)
from barloom.llm.corpus import read_table
from barloom.llm.licence_templates import MENTIONS
from barloom.llm.minhash import Similarity
from barloom.session import resolve_output_dir

KEY_ENV_VAR = "BARLOOM_PSEUDONYM_KEY"
# Assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

# Matches HTML scripts, styles, comments and tags.
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"


def _is_held_out() -> Column:
    """Flag the 25% holdout split, whose labels are excluded from training and reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout split."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = toxicity.THRESHOLD,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each document for toxicity and report its most toxic word.

    The model is saved to ``output_dir`` if given. Pass ``model_dir`` to load a saved model, which needs no labels.
    """
    model = (
        toxicity.ToxicityModel.load(spark, model_dir)
        if model_dir
        else toxicity_model(spark, data_dir)
    )
    if output_dir:
        model.save(spark, output_dir)
    scored_df = toxicity.with_toxicity(read_table(spark, data_dir, "documents"), model)
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "worst_word",
    )


def _format_spans(spans: Column) -> Column:
    formatted_spans = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted_spans, ",")


def _filter_by_kind(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _count_by_kind(spans: str, kinds: Sequence[str]) -> list[Column]:
    return [
        size(_filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]


def secret_findings(
    spark: SparkSession, data_dir: str, discovery_rate: float = 0.05
) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of those matching known patterns."""
    findings_df = secret_scan.with_secrets(
        read_table(spark, data_dir, "documents"), discovery_rate=discovery_rate
    )
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    digest = sha2(_format_spans(_filter_by_kind("secrets", *kinds)), 256).alias(
        "base_sha256"
    )
    return findings_df.select(
        "doc_id",
        *_count_by_kind("secrets", kinds),
        digest,
        _format_spans(col("secrets")).alias("spans"),
    )


def quality_posteriors(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's quality using its site-level prior.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = site_quality.compute_quality_scores(
        docs, labels.filter(~_is_held_out()), col("source"), col("lang")
    )
    result_cols = [
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).alias("kept"),
    ]
    return scored_df.select(
        "doc_id", *result_cols, "text_score", "host_prior", "path_prior"
    )


def page_quality_posteriors(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each web page using its host and path priors and a classifier trained on the labelled documents."""
    pages, docs, labels = (
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    page_text_df = pages.select(
        col("page_id").alias("doc_id"),
        "url",
        regexp_replace("html", _MARKUP, "\n").alias("text"),
    )
    host = site_quality.url_host(col("url"))
    path = site_quality.url_section(col("url"))
    scored_df = site_quality.compute_quality_scores(
        page_text_df, labels.filter(~_is_held_out()), host, path, labelled=docs
    )
    return scored_df.withColumnRenamed("doc_id", "page_id").withColumn(
        "kept", col("score") >= threshold
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Group near duplicates into connected components, each identified by its lowest id, which is marked as kept."""
    docs = read_table(spark, data_dir, "documents")
    groups_df = near_duplicates.find_duplicate_groups(
        docs, Similarity(shingle_words, percent)
    )
    return groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality rule ledger, then use it to evaluate each document against the standard policy."""
    output_dir = resolve_output_dir(spark, output_dir)
    rule_ledger.write_ledger(
        rule_ledger.build_ledger(read_table(spark, data_dir, "documents")), output_dir
    )
    evaluated_df = rule_ledger.apply_policy(rule_ledger.read_ledger(spark, output_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~rule_ledger.MINIMAL_POLICY.keeps(col("failure_bits"))).alias(
        "base_failed"
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        base_failed,
        "kept",
        "failure_bits",
        failed_rules,
        "policy_version",
    )


def quality_rule_ablations(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Count the documents each quality rule rejects, and those the standard policy would recover without it.

    Set ``ledger_dir`` to the output directory of an earlier ``quality_verdicts`` run to avoid rescanning the text.
    """
    if ledger_dir:
        return rule_ledger.compute_ablations(rule_ledger.read_ledger(spark, ledger_dir))
    return rule_ledger.compute_ablations(
        rule_ledger.build_ledger(read_table(spark, data_dir, "documents"))
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count each document's words covered by a benchmark n-gram, with a digest of the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    report_df = contamination.build_contamination_report(
        docs, contamination.find_contaminated_passages(docs, benchmark, window)
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document and count the replacements by kind.

    The key is read from ``BARLOOM_PSEUDONYM_KEY``. If that is unset or empty, the key is derived from the corpus.
    """
    docs = read_table(spark, data_dir, "documents")
    masked_df = pseudonyms.pseudonymise(
        docs, os.environ.get(KEY_ENV_VAR) or pseudonyms.derive_corpus_key(docs)
    )
    spans = _format_spans(col("replaced")).alias("spans")
    return masked_df.select(
        "doc_id", "text", *_count_by_kind("replaced", pseudonyms.PII_KINDS), spans
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count every document's tokens, by default with ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    merge_table = token_counts.MergeTable.load(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    counts_df = token_counts.with_token_counts(
        read_table(spark, data_dir, "documents"), merge_table
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Plan a mix the same size as the corpus, returning the number of copies and words sampled per document."""
    plan_df = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), mixing.MixConfig(weights, seed=seed)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its detected licences. The base columns cover only the three ``MENTIONS`` templates."""
    licences_df = licences.with_licences(read_table(spark, data_dir, "documents"))
    notices = col("notices")
    mentions = F.filter(
        notices,
        lambda notice: notice["template"].isin(
            [template.name for template in MENTIONS]
        ),
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return licences_df.select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["coverage"]), lit(0.0)).alias("score"),
    )
