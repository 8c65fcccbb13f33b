"""Tests that token counts match each model's reference encoder."""

import base64
import os
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from barloom.llm import jobs, token_counts
from barloom.llm.token_counts import MergeTable
from barloom.llm.vocabularies import BYTE_LEVEL_SPLIT
from tests.llm.texts import BLANK_TEXTS, document, numbered, generate_prose
from tests.support import assert_rows_equal

FRAGMENTS = [
    *" ▁\n\r\t\x00aet.;é中😀\U0010fffd",
    "  ",
    " " * 17,
    "the",
    "ing",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "2024",
]
BYTE_LEVEL_FILES = [
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k.tiktoken",
]
# A minimal BPE vocabulary and merge list that drops all characters except "a".
ONE_MERGE = ({"a": 0, "aa": 1}, [("a", "a")])


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def table(model_file):
    return MergeTable.load(model_file)


@pytest.fixture(scope="module")
def encode(model_file):
    return SentencePieceProcessor(model_file=model_file).encode


@pytest.mark.parametrize("longest_in_step", [0, 512])
def test_both_merge_strategies_match_encoder_on_random_texts(
    table, encode, monkeypatch, longest_in_step
):
    monkeypatch.setattr(token_counts, "_LONGEST_IN_STEP", longest_in_step)
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)]
    texts += [character * count for character in " a-=" for count in range(70)]
    assert table.count(pa.array(texts)).to_pylist() == [
        len(encode(text)) for text in texts
    ]


def test_handles_blank_duplicate_and_long_rows_and_column_collision(
    frame, table, encode
):
    long_text = generate_prose(random.Random(2), 100_000)
    rows = (
        numbered(
            [*BLANK_TEXTS, long_text, long_text[:60_000].replace(" ", ""), " " * 30_000]
        )
        + [document(None, "é", None)] * 2
    )
    counts_df = token_counts.with_token_counts(
        frame(rows).withColumn("n_tokens", lit("mine")), table
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text, *_ in rows
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert token_counts.with_token_counts(frame([]), table).isEmpty()
    assert table.count(pa.array(["", ""])).to_pylist() == [0, 0]


def test_job_matches_encoder_on_sample_data(spark, sample, encode):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    counts = [
        (doc["doc_id"], len(doc["text"].encode()), len(encode(doc["text"])))
        for doc in docs
    ]
    assert_rows_equal(
        jobs.document_token_counts(spark, sample),
        [(*row, row[2] > 4096) for row in counts],
    )


def load_reference_encoder(model_file: Path) -> Callable[[str], list[int]]:
    if model_file.suffix == ".json":
        tokenizer = Tokenizer.from_file(str(model_file))
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    fields = model_file.read_bytes().split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    return tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", BYTE_LEVEL_FILES)
def test_byte_level_vocabularies_match_reference_encoders(spark, corpus, name):
    model_file = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(3)
    fragments = [
        *FRAGMENTS,
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "e\u0301",
        "İ",
        "\x1c",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    texts += [*BLANK_TEXTS, generate_prose(rng, 20_000), "ab" * 2_000]
    counts_df = jobs.document_token_counts(
        spark, corpus(documents=numbered(texts)), str(model_file)
    )
    encode = load_reference_encoder(model_file)
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        enumerate(len(encode(text or "")) for text in texts),
    )


def test_rejects_unsupported_tokenizer_models(tmp_path):
    unsupported_models = {
        "not a byte-pair": models.WordLevel({"a": 0}, "a"),
        "does more": models.BPE(*ONE_MERGE),
    }
    for expected_error, model in unsupported_models.items():
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
        tokenizer.save(str(tmp_path / "model.json"))
        with pytest.raises(ValueError, match=expected_error):
            MergeTable.load(str(tmp_path / "model.json"))
    with pytest.raises(ValueError, match="tiktoken"):
        MergeTable.load("vocabulary.txt")
