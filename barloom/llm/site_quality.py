"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently, and the scores are aggregated by path and host. A document's prior is
the rate of good documents in its path, shrunk towards the host rate, which is in turn shrunk towards the corpus
rate. The shrinkage at each level is estimated from the between-group variance, so a site with few documents gets
the corpus prior, and a level that explains no variance has no effect.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    exp,
    length,
    lit,
    log,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    try_divide,
    try_parse_url,
    when,
)

from barloom.llm.corpus import (
    append_struct_fields,
    sample_labels,
    let,
    split_on_whitespace,
    text_or_empty,
    extract_nonblank_lines,
)
from barloom.operators.joins import join_summary
from barloom.session import checkpoint_dataframe

# Lower and upper bounds on prior strength, as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 2.0, 1e6
# Log-odds are clipped to this magnitude to keep probabilities away from 0 and 1.
_MAX_LOG_ODDS = 15.0
# Sample quantiles used as the knots of each feature's piecewise linear spline.
_KNOTS = (0.05, 0.25, 0.75, 0.95)


def url_host(url: Column) -> Column:
    """Return the lowercase host without ``www.``, or null if the URL cannot be parsed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory of the URL path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def compute_quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    labelled: DataFrame | None = None,
    max_training_docs: int = 50_000,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path``, ``text_score``, ``host_prior``, ``path_prior`` and ``score`` per row.

    ``score`` is the probability that the document is good. The classifier is trained on at most
    ``max_training_docs`` ids with a ``quality`` label and does not use the host or path; the priors are estimated
    from all rows. The labels are joined to ``labelled`` if provided, and to ``docs`` otherwise.

    Features are computed on the full text, with null treated as empty, and a text without words scores 0. Null
    hosts and paths form their own groups. Duplicate rows each count towards their site but are deduplicated for
    training, and rows with a null id are scored normally. Without labels, every text with words scores 0.5. Other
    columns are ignored.
    """
    site = struct(host.alias("host"), path.alias("path")).alias("site")
    features = _extract_features(text_or_empty())
    features_df = checkpoint_dataframe(
        docs.select("doc_id", site, features.alias("features"))
    )
    sampled_labels_df = broadcast(sample_labels(labels, "quality", max_training_docs))
    if labelled is None:
        training_df = features_df.join(sampled_labels_df, "doc_id")
    else:
        training_df = (
            labelled.select("doc_id", "text")
            .join(sampled_labels_df, "doc_id")
            .withColumn("features", features)
        )
    training_df = training_df.groupBy("doc_id", "quality").agg(
        F.max("features").alias("features")
    )
    sample = training_df.dropna().toArrow().sort_by("doc_id")
    log_odds, prior_log_odds = _fit_classifier(
        np.array(sample["features"].to_pylist()), sample["quality"].to_numpy()
    )
    scored_df = append_struct_fields(
        features_df,
        struct(when(col("features").isNotNull(), log_odds).alias("log_odds")),
    )
    return pool_by_site(scored_df.drop("features"), prior_log_odds)


def _extract_features(text: Column) -> Column:
    """Return an array of language-agnostic features, or null for a text without words."""

    def compute_features(words: Column) -> Column:
        n_words, n_chars = size(words), length(text)
        features = array(
            log(n_words),
            log(n_chars / n_words),
            size(array_distinct(words)) / n_words,
            size(F.filter(words, lambda word: length(word).between(2, 3))) / n_words,
            let(
                extract_nonblank_lines(text),
                lambda lines: size(array_distinct(lines)) / size(lines),
            ),
            *(
                regexp_count(text, lit(pattern)) / n_chars
                for pattern in (r"\p{Lu}", "[.,]", r"[^\p{L}\p{M}\s\d.,]")
            ),
        )
        return when(n_words > 0, features)

    return let(split_on_whitespace(text), compute_features)


def _fit_classifier(features: np.ndarray, labels: np.ndarray) -> tuple[Column, float]:
    """Fit an additive logistic model and return its log-odds expression and the sample's prior log-odds."""
    if not len(labels):
        return lit(0.0), 0.0
    terms = [lit(1.0)]
    columns = [np.ones(len(labels))]
    for feature_index, values in enumerate(features.T):
        edges = np.unique(np.quantile(values, (0, *_KNOTS, 1))).tolist()
        for low, high in zip(edges, edges[1:]):
            clipped = np.clip(values, low, high)
            std = float(values.std())
            columns.append((clipped - clipped.mean()) / std)
            terms.append(
                (
                    _clip(col("features")[feature_index], low, high)
                    - float(clipped.mean())
                )
                / std
            )

    design_matrix, weights = np.column_stack(columns), np.zeros(len(columns))
    for _ in range(50):
        probabilities = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probabilities) - weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    log_odds = sum(weight * term for weight, term in zip(weights.tolist(), terms))
    return log_odds, math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))


def _clip(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-_clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def pool_by_site(scored_df: DataFrame, prior_log_odds: float) -> DataFrame:
    """Combine any classifier's ``log_odds`` with the prior of each row's ``site``, a struct of host and path.

    The classifier's training prior, ``prior_log_odds``, is replaced with the site prior. To avoid double counting,
    the host prior excludes the row's path and the path prior excludes the row itself. Rows with null log-odds
    score 0 and do not contribute to any prior.
    """
    text_score = col("text_score")
    scored_df = scored_df.withColumn("text_score", _sigmoid(col("log_odds")))
    aggregates = [
        count(text_score).alias("docs"),
        F.sum(text_score).alias("good"),
        F.sum(text_score * text_score).alias("squares"),
    ]
    path_stats_df = checkpoint_dataframe(
        scored_df.filter(text_score.isNotNull()).groupBy("site").agg(*aggregates)
    )
    path_stats_df = path_stats_df.withColumn("owner", struct("site.host"))
    host_stats_df = _aggregate_by_parent(path_stats_df, ["owner"])
    corpus_stats_df = _aggregate_by_parent(host_stats_df, [])
    path_strength = _estimate_prior_strength(host_stats_df)
    host_strength = _estimate_prior_strength(corpus_stats_df)
    corpus_prior = corpus_stats_df.select(col("good") / col("docs")).first()[0] or 0.5

    host_totals_df = host_stats_df.select(
        "owner", col("docs").alias("host_docs"), col("good").alias("host_good")
    )
    n_docs, score_sum = col("docs"), col("good")
    host_prior = _posterior_mean(
        col("host_good") - score_sum,
        col("host_docs") - n_docs,
        lit(corpus_prior),
        host_strength,
    )
    priors_df = join_summary(path_stats_df, host_totals_df, ["owner"]).select(
        "site", n_docs, score_sum, host_prior.alias("host_prior")
    )

    path_prior = col("path_prior")
    score = _sigmoid(
        col("log_odds") - prior_log_odds + log(path_prior / (1 - path_prior))
    )
    return (
        join_summary(scored_df, priors_df, ["site"], "left")
        .withColumn(
            "path_prior",
            _posterior_mean(
                score_sum - text_score, n_docs - 1, col("host_prior"), path_strength
            ),
        )
        .select(
            "doc_id",
            "site.*",
            "text_score",
            "host_prior",
            "path_prior",
            score.alias("score"),
        )
        .fillna(
            {
                "text_score": 0.0,
                "host_prior": corpus_prior,
                "path_prior": corpus_prior,
                "score": 0.0,
            }
        )
    )


def _posterior_mean(
    score_sum: Column, n_docs: Column, prior: Column, strength: float
) -> Column:
    """Return the mean of the beta posterior."""
    return _clip((score_sum + strength * prior) / (n_docs + strength), 1e-9, 1 - 1e-9)


def _aggregate_by_parent(
    group_stats_df: DataFrame, parent_keys: Sequence[str]
) -> DataFrame:
    """Roll up group totals to each parent and compute the one-way ANOVA terms across its groups."""
    n_docs = col("docs").cast("double")
    score_sum = col("good")
    explained_sum_squares = F.sum(score_sum * score_sum / n_docs)
    return group_stats_df.groupBy(*parent_keys).agg(
        *(F.sum(name).alias(name) for name in ("docs", "good", "squares")),
        (explained_sum_squares - F.sum(score_sum) ** 2 / F.sum(n_docs)).alias(
            "between"
        ),
        (F.sum("squares") - explained_sum_squares).alias("within"),
        count("*").alias("groups"),
        (F.sum(n_docs) - F.sum(n_docs * n_docs) / F.sum(n_docs)).alias("leverage"),
    )


def _estimate_prior_strength(parent_stats_df: DataFrame) -> float:
    """Estimate the strength of the parent-level prior, as a document pseudo-count, by the method of moments."""
    mean = F.sum("good") / F.sum("docs")
    within_variance = try_divide(F.sum("within"), F.sum("docs") - F.sum("groups"))
    between_variance = try_divide(
        F.sum("between") - within_variance * (F.sum("groups") - count("*")),
        F.sum("leverage"),
    )
    strength = parent_stats_df.agg(
        when(between_variance > 0, mean * (1 - mean) / between_variance - 1)
    ).first()[0]
    return _STRONGEST if strength is None else min(max(strength, _WEAKEST), _STRONGEST)
