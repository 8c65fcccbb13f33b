"""End-to-end pipeline tests on a corpus with one injected case per stage. Insults and credentials are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.texts import BLANK_TEXTS, document, generate_prose
from tests.support import assert_rows_equal

# Column names that conflict with those the stages use internally.
EXTRA_COLUMNS = ("score", "component_id", "text_hash", "secrets", "row", "rank")


@pytest.fixture(scope="module")
def stages(spark, corpus, tmp_path_factory):
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("pipeline")
    item = generate_prose(rng, 30)
    long_text = generate_prose(rng, 100_000)
    rows = [
        document(n, generate_prose(rng, 60) + " idiot" * (n % 5 == 0), f"source{n % 2}")
        for n in range(100)
    ]
    rows += [
        document(100, long_text),
        document(101, f"{long_text} idiot"),
        document(102, f"{rows[1][1]} more"),
        rows[2],
    ]
    rows += [
        document(103, f"{generate_prose(rng, 60)} {item.upper()}"),
        document(104, "my password=made-up-for-tests here"),
    ]
    rows += [
        document(n, text, None, None) for n, text in enumerate(BLANK_TEXTS, 105)
    ] + [document(None, "no id")]
    base_dir = corpus(
        documents=rows,
        labels=[(n, 1, int(n % 5 == 0)) for n in range(100)],
        benchmark=[(1, item)],
    )
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{base_dir}/{name}.parquet").withColumns(
            dict.fromkeys(EXTRA_COLUMNS, lit("mine"))
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")

    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    paths = [
        "documents.parquet",
        *(f"out/{n}_{name}" for n, (name, _) in enumerate(corpus_pipeline.STAGES, 1)),
    ]
    return [spark.read.parquet(f"{data_dir}/{path}").collect() for path in paths]


@pytest.mark.parametrize(
    ("stage", "dropped"), [(1, [*range(0, 100, 5), 101]), (2, [102, 2]), (3, [103])]
)
def test_each_filter_drops_expected_rows_and_preserves_the_rest(stages, stage, dropped):
    expected = list(stages[stage - 1])
    for doc_id in dropped:
        expected.remove(next(row for row in expected if row.doc_id == doc_id))
    assert_rows_equal(stages[stage], expected)


def test_only_the_secret_is_redacted(stages):
    masked = (*document(104, "my [SECRET] here"), *["mine"] * len(EXTRA_COLUMNS))
    assert_rows_equal(
        stages[4], [masked if row.doc_id == 104 else row for row in stages[3]]
    )


def test_mix_upsamples_small_sources(stages):
    assert {row[:-1] for row in stages[5]} <= set(map(tuple, stages[4]))
    expected = [
        (*row, copy_no)
        for row in stages[4]
        if row.source in ("source0", "source1")
        for copy_no in (1, 2, 3)
    ]
    assert_rows_equal([row for row in stages[5] if row.source != "web"], expected)


def test_pipeline_handles_empty_corpus(spark, corpus):
    mix = corpus_pipeline.run(spark, corpus())
    assert (mix.columns, mix.count()) == (
        ["doc_id", "text", "lang", "source", "n_chars", "copy_no"],
        0,
    )
