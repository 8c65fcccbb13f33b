"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact secrets, mix sources.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. Stages preserve all input columns. Null and empty texts count as clean and never match other texts,
so only the mixing stage may drop them. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.llm import (
    contamination,
    jobs,
    mixing,
    near_duplicates,
    secret_scan,
    toxicity,
)
from barloom.llm.corpus import read_table
from barloom.llm.minhash import Similarity
from barloom.session import resolve_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group (similarity threshold 0.8 on five-word shingles)."""
    groups = near_duplicates.find_duplicate_groups(
        docs, Similarity(shingle_words=5, percent=80)
    )
    return near_duplicates.drop_duplicates(docs, groups)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    passages = contamination.find_contaminated_passages(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return contamination.drop_contaminated(docs, passages)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and update ``n_chars`` for modified texts."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, emitting up to three copies of a row, numbered by ``copy_no``."""
    return mixing.build_mix(docs, mixing.MixConfig(jobs.SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes a new Parquet directory, which the next stage reads."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output_root}/{stage_number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
