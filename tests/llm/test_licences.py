"""Tests for licence notice detection against a brute-force search at every word offset."""

import random
import re

from pyspark.sql.functions import lit

from barloom.llm import jobs
from barloom.llm.licence_templates import TEMPLATES, Template
from barloom.llm.licences import with_licences
from tests.llm.texts import BLANK_TEXTS, document, numbered
from tests.support import assert_rows_equal

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
FRAGMENTS = "under the |MIT |mit-License, |license |Apache License |version 2|0 |CC BY|-NC |é".split(
    "|"
)


def expected_licence_mentions(text: str | None) -> tuple:
    words = re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    mentions = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def notices(frame, texts: list[str], *args) -> list[list]:
    return [
        row.notices
        for row in sorted(with_licences(frame(numbered(texts)), *args).collect())
    ]


def test_mentions_match_brute_force_on_random_edge_case_and_long_texts(spark, corpus):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(400)]
    texts += [*BLANK_TEXTS, "released under the", "MIT license", "x CC-BY-NC " * 20_000]
    rows = [*numbered(texts), *[document(None, "cc by nc", None, None)] * 2]
    actual = jobs.licence_labels(spark, corpus(documents=rows)).collect()
    assert_rows_equal(
        [row[:6] for row in actual],
        [(doc_id, *expected_licence_mentions(text)) for doc_id, text, *_ in rows],
    )
    assert all(
        (row.labels, row.score) == (row.base_labels, float(row.n_base > 0))
        for row in actual
    )


def test_template_wording_matches_only_its_own_label(frame):
    actual = notices(
        frame,
        [f"Some text. {template.wording.upper()} More text." for template in TEMPLATES],
    )
    assert [{notice.label for notice in matches} for matches in actual] == [
        {template.label} for template in TEMPLATES
    ]


def test_reworded_notice_matches_unless_key_phrases_or_body_are_missing(frame):
    grant = next(template for template in TEMPLATES if template.name == "mit-grant")
    reworded = grant.wording.replace("any person", "every living human").replace(
        "associated ", ""
    )
    missing_phrase = grant.wording.replace(
        "without restriction", "with one restriction"
    )
    missing_body = f"Permission is hereby granted, free of charge {'filler ' * 20} without restriction"
    (notice,), *others = notices(
        frame, [f"two words {reworded}", missing_phrase, missing_body], [grant]
    )
    assert (notice.start, notice.label, others) == (2, "mit", [[], []])
    assert 0.8 < notice.coverage < 1


def test_handles_custom_templates_conflicting_columns_and_empty_input(frame):
    custom_templates = [
        Template("b", "house", "for {staff only}"),
        Template("a", "staff", "staff"),
    ]
    docs = frame(numbered(["For staff only"])).withColumns(
        {"notices": lit(1), "n_words": lit("mine")}
    )
    row = with_licences(docs, custom_templates).first()
    assert (row.n_words, [notice[:2] for notice in row.notices]) == (
        3,
        [(1, "a"), (1, "b")],
    )
    assert with_licences(frame([])).isEmpty()
