"""Tests for quality scoring with host and path priors. The low-quality texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from barloom.llm import jobs, site_quality
from tests.llm.texts import BLANK_TEXTS, document, numbered, generate_prose
from tests.support import assert_rows_equal

GOOD, BAD, UNSURE = 5.0, -5.0, 0.0


def compute_pooled_scores(spark, sites: dict[tuple[str, str], list[float]]) -> dict:
    """Add a document with neutral log-odds to each site and return its pooled scores, keyed by (host, path)."""
    rows = [
        (int(logit == UNSURE), site, logit)
        for site, logits in sites.items()
        for logit in [*logits, UNSURE]
    ]
    df = spark.createDataFrame(
        rows, "doc_id int, site struct<host: string, path: string>, log_odds double"
    )
    return {
        (row.host, row.path): row
        for row in site_quality.pool_by_site(df, 0.0).filter("doc_id = 1").collect()
    }


def test_uncertain_documents_back_off_from_path_to_host_to_corpus_prior(spark):
    hosts = {
        f"{name}{number}": logit
        for name, logit in (("good", GOOD), ("bad", BAD))
        for number in range(4)
    }
    sites = {
        (host, path): [logit] * 30 for host, logit in hosts.items() for path in "abc"
    }
    sites |= {
        ("good0", "spam"): [BAD] * 30,
        ("good1", "new"): [],
        ("sparse", "a"): [BAD],
        ("unknown", "a"): [],
    }
    scores = {
        site: row.score for site, row in compute_pooled_scores(spark, sites).items()
    }
    assert min(scores["good0", "a"], scores["good1", "new"]) > 0.9
    assert max(scores["bad0", "a"], scores["good0", "spam"]) < 0.25
    assert scores["unknown", "a"] == pytest.approx(0.48, abs=0.01)
    assert 0.3 < scores["sparse", "a"] < scores["unknown", "a"]


def test_identically_distributed_sites_shrink_to_corpus_prior(spark):
    rng = random.Random(1)
    sites = {
        (f"host{n}", path): rng.choices([GOOD, BAD], [3, 1], k=10)
        for n in range(60)
        for path in "ab"
    }
    assert all(
        row.path_prior == pytest.approx(0.73, abs=0.08)
        for row in compute_pooled_scores(spark, sites).values()
    )


def test_extracts_host_and_section_from_url(spark):
    urls = ["https://WWW.Example.org/en/1?a=b", "http://m.example.org/top", "::"]
    df = spark.createDataFrame(zip(urls), "url string")
    sites = df.select(site_quality.url_host(df.url), site_quality.url_section(df.url))
    assert_rows_equal(
        sites, [("example.org", "en"), ("m.example.org", ""), (None, None)]
    )


def test_handles_edge_case_duplicate_and_long_rows_with_conflicting_columns(frame):
    rng = random.Random(2)
    texts = [
        generate_prose(rng, 50 + 7 * n) if n % 4 else "BUY!! NOW## " * (25 + 3 * n)
        for n in range(120)
    ]
    edge_cases = [
        *(document(-1, text) for text in BLANK_TEXTS),
        document(-2, generate_prose(rng, 100_000)),
    ]
    edge_cases += [document(None, texts[1], None, None)] * 2
    labels = [(n, int(n % 4 > 0), 0) for n in range(120)] + [
        (1, 1, 0),
        (2, None, 0),
        (None, 1, 0),
        (-1, 1, 0),
    ]
    docs = frame(numbered(texts) + edge_cases).withColumns(
        dict.fromkeys(("site", "score", "features"), lit("mine"))
    )
    scored = site_quality.compute_quality_scores(
        docs, frame(labels, "labels"), col("source"), col("lang")
    )
    expected = (
        [(n, n % 4 > 0) for n in range(120)]
        + [(-1, False)] * 3
        + [(-2, True)]
        + [(None, True)] * 2
    )
    assert_rows_equal(scored.select("doc_id", col("score") > 0.5), expected)


def test_handles_unlabelled_and_empty_corpora(spark, corpus):
    unlabelled = jobs.quality_posteriors(
        spark, corpus(documents=numbered(["some words", None]))
    )
    assert_rows_equal(unlabelled.select("doc_id", "score"), [(0, 0.5), (1, 0.0)])
    assert jobs.quality_posteriors(spark, corpus()).isEmpty()


def test_holdout_accuracy_on_sample(spark, sample):
    scored = jobs.quality_posteriors(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    correct_counts = Counter(
        row.kept == bool(row.quality) for row in scored.filter("held_out").collect()
    )
    assert correct_counts[True] / correct_counts.total() > 0.95


def test_pages_are_scored_under_their_own_hosts(spark, sample):
    scored = jobs.page_quality_posteriors(spark, sample).collect()
    pages = spark.read.parquet(f"{sample}/pages.parquet").collect()
    assert all(
        row.host in page.url.lower()
        for row, page in zip(sorted(scored), sorted(pages), strict=True)
    )
    assert 0.6 < sum(row.kept for row in scored) / len(scored) < 0.97
