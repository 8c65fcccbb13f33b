"""Tests for the quality rule ledger. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from barloom.llm import jobs, rule_ledger
from barloom.llm.rule_ledger import MINIMAL_POLICY, STANDARD_POLICY, Policy, mask_of
from tests.llm.texts import BLANK_TEXTS, document, numbered, generate_prose, words
from tests.support import assert_rows_equal, get_executed_plan


def expected_text_metrics(text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *counts, len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)


def test_metrics_match_brute_force_on_random_edge_case_and_long_texts(spark, corpus):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "😀#\t", "\n\n", "\r\n", "x y ", "a b c d e f g h "]
    long_text = generate_prose(rng, 60_000)
    texts = [
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)),
        *BLANK_TEXTS,
        long_text + long_text[:9000],
    ]
    rows = [*numbered(texts), *[document(None, "twice", None, None)] * 2]
    verdicts = jobs.quality_verdicts(spark, corpus(documents=rows)).collect()
    assert_rows_equal(
        [row[:7] for row in verdicts],
        [(doc_id, *expected_text_metrics(text)) for doc_id, text, *_ in rows],
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_low_quality_texts_fail_expected_rules_and_stored_ledger_supports_any_policy(
    spark, frame, corpus, out
):
    rng = random.Random(2)
    failures_by_text = {
        generate_prose(rng, 100): [],
        generate_prose(rng, 19): ["too_short"],
        "### ".join(words(rng, 60)): ["many_symbols"],
        generate_prose(rng, 100).upper(): ["shouting"],
        " ".join(words(rng, 90)) + "\nmenu" * 4: ["duplicate_lines"],
        " ".join(word * 4 for word in words(rng, 50)): ["odd_word_length"],
        " ".join(str(10**12 + number) for number in range(50)): [
            "odd_word_length",
            "few_letters",
        ],
        "again " * 100: ["repeated_passages", "small_vocabulary"],
    }
    docs = frame(numbered(failures_by_text)).withColumns(
        {"n_words": lit("mine"), "failure_bits": lit(-1)}
    )
    ledger = rule_ledger.build_ledger(docs)
    assert not re.search("Python|Exchange", get_executed_plan(ledger))
    rule_ledger.write_ledger(ledger, out)

    def collect_verdicts(policy: Policy) -> list:
        return sorted(
            rule_ledger.apply_policy(
                rule_ledger.read_ledger(spark, out), policy
            ).collect()
        )

    assert [row.failed_rules for row in collect_verdicts(STANDARD_POLICY)] == list(
        failures_by_text.values()
    )
    assert [
        (row.doc_id, row.policy_version)
        for row in collect_verdicts(STANDARD_POLICY)
        if row.kept
    ] == [(0, 2), (5, 2)]
    assert [row.doc_id for row in collect_verdicts(MINIMAL_POLICY) if row.kept] == [
        0,
        2,
        3,
        4,
        5,
        6,
    ]
    ablations_from_texts = jobs.quality_rule_ablations(
        spark, corpus(documents=numbered(failures_by_text))
    )
    assert_rows_equal(
        jobs.quality_rule_ablations(spark, corpus(), out), ablations_from_texts
    )


def test_ablations_count_documents_and_words_recovered_by_removing_each_rule(spark):
    too_short, uppercase, word_length, few_letters = map(
        mask_of, ("too_short", "shouting", "odd_word_length", "few_letters")
    )
    rows = [
        (0, 100),
        (too_short, 5),
        (too_short, 7),
        (too_short | uppercase, 9),
        (word_length, 30),
        (word_length | few_letters, 40),
    ]
    assert_rows_equal(
        rule_ledger.compute_ablations(
            spark.createDataFrame(rows, "failure_bits bigint, n_words bigint")
        ),
        [
            ("too_short", 3, 2, 12, 0),
            ("shouting", 1, 0, 0, too_short),
            ("odd_word_length", 2, 1, 40, 0),
            ("few_letters", 1, 1, 40, word_length),
        ],
    )


def test_empty_input_produces_empty_ledger(spark, corpus):
    assert jobs.quality_verdicts(spark, corpus()).isEmpty()
