"""Tests for the subsequence kernel and the toxicity model. The abusive sentences are synthetic test data."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barloom.llm import jobs, string_kernel, toxicity
from barloom.llm.string_kernel import LandmarkIndex
from tests.llm.texts import BLANK_TEXTS, document, numbered, generate_prose
from tests.support import assert_rows_equal, sample_dir

INSULTS = ["idiot", "stupid", "cretin", "worthless", "blödmann"]


def make_labelled_sentences(count: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    toxic_flags = [int(doc_id % 5 == 0) for doc_id in range(count)]
    keywords = [
        rng.choice(INSULTS if is_toxic else ["idiom", "studio", "creating", "worth"])
        for is_toxic in toxic_flags
    ]
    sentences = [
        f"{generate_prose(rng, 6)} {keyword} {generate_prose(rng, 6)}"
        for keyword in keywords
    ]
    return numbered(sentences), [
        (doc_id, 1, is_toxic) for doc_id, is_toxic in enumerate(toxic_flags)
    ]


@pytest.fixture(scope="module")
def model(frame):
    docs, labels = make_labelled_sentences(400)
    edge_case_docs = [
        document(400, None),
        document(401, "", None, None),
        document(None, "idiot"),
        docs[0],
    ]
    edge_case_labels = [
        (400, 1, 1),
        (401, 1, 0),
        (None, 1, 1),
        (1, None, None),
        labels[0],
    ]
    return toxicity.train(
        frame(docs + edge_case_docs), frame(labels + edge_case_labels, "labels")
    )


def score_texts(
    frame, model: toxicity.ToxicityModel, texts: list[str | None]
) -> list[float]:
    return [
        row.score
        for row in sorted(
            toxicity.with_toxicity(frame(numbered(texts)), model).collect()
        )
    ]


def test_kernel_matches_brute_force_subsequence_sum():
    def extract_features(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= string_kernel.MOST_SKIPPED:
                weights["".join(padded[index] for index in indices)] += (
                    string_kernel.DECAY**skipped
                )
        return weights

    def compute_kernel(left: Counter, right: Counter) -> float:
        cosine = (
            sum(left[key] * right[key] for key in left)
            / math.hypot(*left.values())
            / math.hypot(*right.values())
        )
        return cosine**string_kernel.DEGREE

    words = ["a", "aaaaaa", "idiot", "idxiot", "idiom", "banana", "바보", "𝒾diot"]
    expected = [
        [
            compute_kernel(extract_features(word), extract_features(landmark))
            for landmark in words[1:]
        ]
        for word in words
    ]
    np.testing.assert_allclose(
        LandmarkIndex(words[1:]).kernel(words), expected, atol=1e-6
    )


def test_flags_obfuscated_insults_but_not_similar_benign_words(frame, model):
    obfuscated = ["IDIOT!", "i d i o t", "s.t.u.p.i.d", "cre-tin", "idi0t", "Blödmann"]
    obfuscated += ["stuupid", "woxrthless", "crettin"]
    benign = [
        "idiom",
        "studio",
        "creating art",
        "worth a look",
        "an unrelated sentence",
    ]
    scores = score_texts(
        frame, model, [f"you there, {text} indeed" for text in obfuscated + benign]
    )
    assert [
        text
        for text, score in zip(obfuscated + benign, scores)
        if score >= toxicity.THRESHOLD
    ] == obfuscated


def test_long_text_does_not_dilute_trailing_insult_score(frame, model):
    long_text = (
        f"{generate_prose(random.Random(2), 200_000)} {'x' * 100_000} {'a.b' * 50_000}"
    )
    insult_score, combined_score, benign_score = score_texts(
        frame, model, ["idiot", f"{long_text} idiot", long_text]
    )
    assert combined_score == insult_score > 0.9
    assert benign_score < toxicity.THRESHOLD


def test_handles_blank_and_duplicate_rows_and_column_collision(frame, model):
    rows = [*numbered(BLANK_TEXTS), *[document(None, "idiot idiot", None, None)] * 2]
    docs_df = frame(rows).withColumn("score", lit("mine"))
    scored_df = toxicity.with_toxicity(docs_df, model).select(
        F.round("score"), "worst_word"
    )
    assert_rows_equal(scored_df, [(0.0, None)] * 3 + [(1.0, "idiot")] * 2)
    assert_rows_equal(
        toxicity.drop_toxic(docs_df, model), [(*row, "mine") for row in rows[:3]]
    )
    assert toxicity.with_toxicity(frame([]), model).isEmpty()


def test_lone_trust_scales_score_for_one_insult_but_not_two(frame, model):
    assert model.lone_trust == 1
    assert score_texts(
        frame, replace(model, lone_trust=0.1), ["idiot", "stupid idiot"]
    ) == pytest.approx([0.1, 1], abs=0.02)


@pytest.mark.parametrize(
    "insults", [["shut up", "get lost"], ["shut up", "get lost", "idiot"]]
)
def test_flags_toxic_bigrams_but_not_their_individual_words(frame, insults):
    rng = random.Random(3)
    benign = ["shut down", "give up", "get well", "was lost", "up shut"]
    phrases = rng.choices(insults, k=60) + rng.choices(benign, k=300)
    docs = numbered(
        f"{generate_prose(rng, 6)} {phrase} {generate_prose(rng, 6)}"
        for phrase in phrases
    )
    labels = [
        (doc_id, 1, int(phrase in insults)) for doc_id, phrase in enumerate(phrases)
    ]
    model = toxicity.train(frame(docs), frame(labels, "labels"))
    assert sorted(model.phrases) == ["get lost", "shut up"]

    toxic = [*insults, "Oh, SHUT UP!", "shuut up", "get loxst"]
    texts = [
        *toxic,
        *benign,
        "shut",
        "lost",
        "shut the window up there",
        "get lunch",
        "hurry up",
        *BLANK_TEXTS,
    ]
    assert [
        text
        for text, score in zip(texts, score_texts(frame, model, texts))
        if score >= toxicity.THRESHOLD
    ] == toxic


def test_learns_no_phrases_from_uncorrelated_labels(frame):
    rng = random.Random(4)
    docs = numbered(generate_prose(rng, 60) for _ in range(300))
    labels = [(doc_id, 1, int(doc_id % 3 == 0)) for doc_id in range(300)]
    assert toxicity.train(frame(docs), frame(labels, "labels")).phrases == ()


def test_saved_model_scores_unlabelled_corpus(spark, corpus, model, out):
    for saved_model in (toxicity.ToxicityModel(), replace(model, phrases=("shut up",))):
        saved_model.save(spark, out)
        assert toxicity.ToxicityModel.load(spark, out) == saved_model
    data_dir = corpus(documents=numbered(["an idiom", "an idiot"]))
    scored_df = jobs.toxicity_scores(
        spark, data_dir, model_dir=out, output_dir=f"{out}/copy"
    )
    assert_rows_equal(scored_df.select("doc_id", "predicted"), [(0, 0), (1, 1)])
    assert toxicity.ToxicityModel.load(spark, f"{out}/copy") == saved_model


def test_holdout_labels_do_not_leak_into_training(spark, corpus):
    docs, labels = make_labelled_sentences(100)
    holdout_ids = {
        doc_id for doc_id in range(100) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    data_dir = corpus(
        documents=docs,
        labels=[
            (doc_id, 1, is_toxic * (doc_id in holdout_ids))
            for doc_id, _, is_toxic in labels
        ],
    )
    scored_df = jobs.toxicity_scores(spark, data_dir).select(
        "doc_id", "held_out", "predicted"
    )
    assert_rows_equal(
        scored_df, [(doc_id, doc_id in holdout_ids, 0) for doc_id in range(100)]
    )


def test_holdout_recall_and_precision_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    evaluation_df = jobs.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in evaluation_df.filter("held_out").collect()
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
