"""Toxicity scoring with a subsequence-kernel SVM that is robust to obfuscated spellings.

Scores are max-pooled from words to sentences to texts, so an insult is never diluted by the clean text around it.
Training follows the same hierarchy: text labels are propagated to sentences, each toxic sentence is attributed to
one word, and the SVM learns to separate those words from the words of clean sentences. If no single word explains
a toxic label, a bigram such as "shut up" may; these phrases are then treated as single tokens.
"""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    explode_outer,
    flatten,
    greatest,
    length,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from barloom.functions.batches import map_arrow_batches
from barloom.llm.corpus import (
    append_struct_fields,
    sample_labels,
    let,
    extract_matches,
    text_or_empty,
)
from barloom.llm.ragged import lengths_to_offsets
from barloom.llm.sieve import semi_join_keys
from barloom.llm.string_kernel import WordSVM, fit_svm
from barloom.operators.joins import join_summary
from barloom.session import cached, register_pickle_by_value
from barloom.sources.models import load_model, save_model

register_pickle_by_value(__name__)

THRESHOLD = 0.3

_LETTER = r"[\p{L}\p{M}]"
_OTHER = r"[^\p{L}\p{M}]"
# Runs of more than 40 letters are split into several words.
_WORD = rf"{_LETTER}{{1,40}}"
# Obfuscation patterns: spelled out ("i d i o t") and interrupted ("id.iot", "idi0t").
_SPELLED_OUT = rf"{_LETTER}(?:{_OTHER}{{1,3}}+{_LETTER}(?!{_LETTER})){{2,40}}"
_INTERRUPTED = (
    rf"{_LETTER}{{1,20}}+(?:[^\p{{L}}\p{{M}}\s]{{1,3}}+{_LETTER}{{1,20}}+){{1,20}}"
)
# Leetspeak characters and the letters they map to.
_LEET_SUBSTITUTIONS = ("013457@$", "oieastas")
_SENTENCE_END = r"[.!?]\s|\n"

# Prefix lengths used as stems, to pool evidence across inflected forms.
_STEM_LENGTHS = (4, 5, 6, 7)
# Expected fraction of texts containing an insult that are labelled toxic.
_LABEL_FIDELITY = 0.95
# Placeholder for an inserted character in the augmented training variants of each insult.
_INSERTION_MARKER = "�"
# Misclassification cost for one word, or for all of an insult's variants combined.
_SVM_COST = 5.0
# Log-odds per unit of margin.
_SIGMOID_SLOPE = 4.0
_MAX_CACHED_WORDS = 200_000

_MODEL_NAME = "toxicity"
_MODEL_SCHEMA = "landmarks array<string>, coefficients array<double>, bias double, lone_trust double, phrases array<string>"


def readings(text: Column) -> Column:
    """Tokenise a text into lowercase words, plus the deobfuscated form of each span that may be an obfuscated word."""

    def deobfuscate(span: Column) -> Column:
        return regexp_replace(translate(span, *_LEET_SUBSTITUTIONS), _OTHER, "")

    obfuscation_pattern = rf"(?<!{_LETTER})(?:{_SPELLED_OUT}|{_INTERRUPTED})"
    return let(
        lower(text),
        lambda lowered: concat(
            extract_matches(lowered, _WORD),
            transform(extract_matches(lowered, obfuscation_pattern), deobfuscate),
        ),
    )


def _bigrams(words: Column, phrases: Collection[str] | None = None) -> Column:
    """Return space-joined word bigrams. With ``phrases``, keep only those matching a phrase's first or second word."""

    def make_bigram(word: Column, next_word: Column) -> Column:
        bigram = concat(word, lit(" "), next_word)
        if phrases is None:
            return bigram
        first_words, second_words = (
            {phrase.split()[i] for phrase in phrases} for i in (0, 1)
        )
        return when(word.isin(first_words) | next_word.isin(second_words), bigram)

    # Zip the arrays because Spark cannot pass Python an expression in which one lambda captures another's variable.
    return array_compact(zip_with(words, F.slice(words, 2, F.size(words)), make_bigram))


def _with_bigrams(words: Column, phrases: Collection[str]) -> Column:
    return (
        let(words, lambda unigrams: concat(unigrams, _bigrams(unigrams, phrases)))
        if phrases
        else words
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM, its toxic phrases, and the probability that a text with exactly one detected insult is toxic.

    That probability, ``lone_trust``, is 1 unless the labels lower it, as they do when insults are also ordinary words.
    """

    machine: WordSVM = WordSVM()
    lone_trust: float = 1.0
    phrases: tuple[str, ...] = ()

    def judge(self, text: Column) -> Column:
        def build_result(top_scores: Column) -> Column:
            score = greatest(
                top_scores["first"] * self.lone_trust, top_scores["second"]
            )
            return struct(score.alias("score"), top_scores["word"].alias("worst_word"))

        return let(
            _find_most_toxic_word(
                _with_bigrams(readings(text), self.phrases), self.machine
            ),
            build_result,
        )

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Save this as the current model in ``output_dir``, for reuse on unlabelled corpora."""
        svm = self.machine
        row = (svm.landmarks, svm.coefficients, svm.bias, self.lone_trust, self.phrases)
        save_model(spark.createDataFrame([row], _MODEL_SCHEMA), output_dir, _MODEL_NAME)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "ToxicityModel":
        landmarks, coefficients, bias, single_insult_precision, phrases = load_model(
            spark, output_dir, _MODEL_NAME
        ).first()
        return cls(
            WordSVM(tuple(landmarks), tuple(coefficients), bias),
            single_insult_precision,
            tuple(phrases),
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``worst_word``, the word or phrase with the highest margin.

    Each row is scored independently on its full text, so duplicate rows and other columns, null or not, have no
    effect. A text that is null or has no words scores 0 with a null ``worst_word``. Ties go to the first word.
    Existing columns with these names are overwritten.
    """
    return append_struct_fields(docs, model.judge(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(model.judge(text_or_empty())["score"] < threshold)


class _MarginCache:
    """A bounded cache of SVM margins by word, shared across the batches of a task."""

    def __init__(self, svm: WordSVM):
        self._machine = svm
        self._words = pa.array([], pa.string())
        self._margins = np.empty(0)

    def of(self, words: pa.Array) -> np.ndarray:
        words = words.cast(pa.string())
        uncached = words.filter(pc.invert(pc.is_in(words, self._words)))
        all_words = pa.concat_arrays([self._words, uncached])
        margins = np.append(self._margins, self._machine.margins(uncached))
        self._words, self._margins = (
            all_words[:_MAX_CACHED_WORDS],
            margins[:_MAX_CACHED_WORDS],
        )
        return margins[pc.index_in(words, all_words).to_numpy()]


def _find_most_toxic_word(words: Column, svm: WordSVM) -> Column:
    """Return a struct of an array's highest-scoring ``word`` and its top two scores, ``first`` and ``second``."""
    margin_cache = _MarginCache(svm)

    def score_batch(word_lists: pa.Array) -> pa.Array:
        encoded = word_lists.flatten().dictionary_encode()
        margins = margin_cache.of(encoded.dictionary)
        indices = encoded.indices.to_numpy()
        top_word_ids = [None] * len(word_lists)
        top_margins = np.full((2, len(word_lists)), -np.inf)
        for row, (start, end) in enumerate(
            pairwise(lengths_to_offsets(pc.list_value_length(word_lists).to_numpy()))
        ):
            if start < end:
                row_margins = margins[indices[start:end]]
                max_idx = row_margins.argmax()
                top_word_ids[row], top_margins[0, row], row_margins[max_idx] = (
                    indices[start + max_idx],
                    row_margins[max_idx],
                    -np.inf,
                )
                top_margins[1, row] = row_margins.max()
        columns = [
            encoded.dictionary.take(pa.array(top_word_ids, pa.int32())),
            *(1 + np.tanh(_SIGMOID_SLOPE * top_margins / 2)) / 2,
        ]
        return pa.StructArray.from_arrays(columns, ["word", "first", "second"])

    return map_arrow_batches(
        score_batch, words, "word string, first double, second double"
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    max_words: int = 1_500,
    max_landmarks: int = 512,
    mining_rounds: int = 3,
) -> ToxicityModel:
    """Train a model on the texts (sentences or whole documents) whose ``doc_id`` has a ``toxic`` label.

    At most ``max_texts`` labelled ids are sampled and aggregated to words in Spark. The SVM is fitted on at most
    ``max_words`` each of insults, phrases and frequent clean words. Each of the ``mining_rounds`` then scores every
    clean word in the sample and refits with up to ``max_words`` more hard negatives. With no toxic examples, the
    model classifies everything as clean.
    """
    sample = docs.select("doc_id", "text").join(
        broadcast(sample_labels(labels, "toxic", max_texts)), "doc_id"
    )
    with cached(_split_sentences(sample)) as sentences, cached(
        _word_counts(sentences)
    ) as counts:
        insult_weights = _top_word_weights(
            _find_explanatory_words(sentences, counts), "texts", max_words
        )
        phrases = _find_toxic_phrases(sentences, insult_weights, max_words)
        if not (insult_weights := insult_weights | phrases):
            return ToxicityModel()
        if phrases:
            counts = counts.union(
                _word_counts(
                    sentences.withColumn("words", _bigrams(col("words"), phrases))
                )
            )
        clean_words = counts.filter("clean > 0").select(
            "word", col("clean").alias("texts")
        )
        clean_weights = _top_word_weights(clean_words, "texts", max_words)
        svm = _fit_with_hard_negatives(
            insult_weights, clean_weights, WordSVM(), max_landmarks
        )
        for _ in range(mining_rounds):
            scored = clean_words.withColumn(
                "score", _find_most_toxic_word(array("word"), svm)["first"]
            )
            clean_weights |= _top_word_weights(scored, "score", max_words)
            svm = _fit_with_hard_negatives(
                insult_weights, clean_weights, svm, max_landmarks
            )
        sentences_with_bigrams = sentences.withColumn(
            "words", _with_bigrams(col("words"), phrases)
        )
        return ToxicityModel(
            svm,
            _estimate_single_insult_precision(sentences_with_bigrams, svm),
            tuple(phrases),
        )


def _estimate_single_insult_precision(sentences: DataFrame, svm: WordSVM) -> float:
    """Estimate the fraction of texts with exactly one insult that are toxic, smoothed with two toxic pseudocounts."""
    scored = append_struct_fields(sentences, _find_most_toxic_word(col("words"), svm))
    insult_count = count_if(col("first") >= THRESHOLD) + count_if(
        col("second") >= THRESHOLD
    )
    texts = scored.groupBy("doc_id", "family", "toxic").agg(
        insult_count.alias("insults")
    )
    single_insult_texts = (
        texts.filter("insults = 1").select("family", "toxic").distinct()
    )
    return single_insult_texts.agg(
        (count_if(col("toxic") == 1) + 2) / (count("*") + 2)
    ).first()[0]


def _split_sentences(sample: DataFrame) -> DataFrame:
    """Return each sentence's words, its text's label and ``family``, a MinHash shared by exact and most near duplicates."""

    def minhash(words: Column) -> Column:
        return array_min(
            transform(words, lambda _, i: xxhash64(F.slice(words, i + 1, 3)))
        )

    texts = sample.select(
        "doc_id",
        "toxic",
        transform(split(text_or_empty(), _SENTENCE_END), readings).alias("all"),
    )
    texts = texts.withColumns(
        {"family": let(flatten("all"), minhash), "length": F.size(flatten("all"))}
    )
    # With a non-outer explode, Spark infers a non-empty filter and pushes it down to the scan, splitting every text.
    return texts.select(
        "doc_id",
        "family",
        "length",
        "toxic",
        posexplode_outer("all").alias("sentence", "words"),
    )


def _word_counts(sentences: DataFrame) -> DataFrame:
    """Count the toxic texts (deduplicated by ``family``) and the clean sentences that contain each word."""
    toxic_family = when(col("toxic") == 1, col("family")).alias("family")
    return (
        sentences.select(toxic_family, explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(
            count_distinct("family").alias("toxic"),
            count_if(col("family").isNull()).alias("clean"),
        )
    )


def _log_likelihood_ratio(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of the counts for an insult versus a word found in toxic texts at ``base_rate``."""
    base_rate = min(base_rate, 0.5)
    return (
        math.log(_LABEL_FIDELITY / base_rate) * toxic_count
        + math.log((1 - _LABEL_FIDELITY) / (1 - base_rate)) * clean_count
    )


def _score_word_evidence(counts: DataFrame) -> DataFrame:
    """Score words with a positive log-likelihood ratio, adding the ratio of the other words sharing their best stem."""
    toxic_count = col("toxic")
    clean_count = col("clean")
    toxic_vocab_size = count_if(toxic_count > 0)
    clean_vocab_size = count_if(clean_count > 0)
    base_rates = (
        (toxic + 1) / (toxic + clean + 2)
        for toxic, clean in (
            (F.sum(toxic_count), F.sum(clean_count)),
            (toxic_vocab_size, clean_vocab_size),
        )
    )
    occurrence_rate, vocab_rate = (
        rate or 0.5 for rate in counts.agg(*base_rates).first()
    )

    stems = array(
        *(
            when(length("word") > size, substring("word", 1, size))
            for size in _STEM_LENGTHS
        )
    )
    stemmed = counts.withColumn("stem", explode_outer(array_compact(stems)))
    stem_scores = stemmed.groupBy("stem").agg(
        _log_likelihood_ratio(toxic_vocab_size - 1, clean_vocab_size, vocab_rate).alias(
            "lent"
        )
    )
    candidates = stemmed.withColumn(
        "own", _log_likelihood_ratio(toxic_count, clean_count, occurrence_rate)
    ).filter("own > 0")
    evidence = F.max(col("own") + coalesce("lent", lit(0))).alias("evidence")
    return (
        join_summary(candidates, stem_scores.filter("lent > 0"), ["stem"], "left")
        .groupBy("word")
        .agg(evidence)
    )


def _find_explanatory_words(sentences: DataFrame, counts: DataFrame) -> DataFrame:
    """Attribute each toxic sentence to one word, and count the texts attributed to each word.

    A sentence in a toxic text is toxic if its top word's evidence exceeds a multiple-comparison threshold, the log
    of the vocabulary size. For the text's top sentence, the threshold is only the log of that text's word count;
    if it is not exceeded, the label is treated as noise.
    """
    candidates = (
        sentences.filter("toxic = 1").withColumn("word", explode("words")).drop("words")
    )
    best = col("best")
    text_window = Window.partitionBy("doc_id", "family")
    num_comparisons = when(
        best == F.max(best).over(text_window), col("length")
    ).otherwise(counts.count())
    return (
        join_summary(candidates, _score_word_evidence(counts), ["word"])
        .groupBy("doc_id", "family", "length", "sentence")
        .agg(F.max(struct("evidence", "word")).alias("best"))
        .withColumn("rivals", num_comparisons)
        .filter(best["evidence"] > log("rivals"))
        .groupBy(best["word"].alias("word"))
        .agg(count_distinct("family").alias("texts"))
    )


def _find_toxic_phrases(
    sentences: DataFrame, insults: Collection[str], max_phrases: int
) -> dict[str, float]:
    """Return weights for the bigrams significantly associated with toxic texts that contain no known insult."""

    def explode_bigrams(df: DataFrame) -> DataFrame:
        return df.select(
            "family", explode(array_distinct(_bigrams(col("words")))).alias("word")
        )

    toxic_sentences = sentences.filter("toxic = 1")
    text_count = col("texts")
    explained_families = (
        toxic_sentences.filter(exists("words", lambda word: word.isin(list(insults))))
        .select("family")
        .distinct()
    )
    unexplained_bigrams = explode_bigrams(
        join_summary(toxic_sentences, explained_families, ["family"], "left_anti")
    )
    with cached(
        unexplained_bigrams.groupBy("word").agg(count_distinct("family").alias("texts"))
    ) as candidates:
        num_candidates, num_recurring = candidates.agg(
            count("*"), count_if(text_count > 1)
        ).first()
        if not num_recurring:
            return {}
        base_rate = sentences.agg(avg("toxic")).first()[0]

        def is_significant(clean_count: Column) -> Column:
            return (text_count > 1) & (
                _log_likelihood_ratio(text_count, clean_count, base_rate)
                > math.log(num_candidates)
            )

        shortlist = candidates.filter(is_significant(lit(0)))
        clean_occurrences = semi_join_keys(
            explode_bigrams(sentences.filter("toxic = 0")),
            col("word"),
            shortlist.select("word"),
        )
        counts = shortlist.join(
            clean_occurrences.groupBy("word").count(), "word", "left"
        )
        return _top_word_weights(
            counts.filter(is_significant(coalesce("count", lit(0)))),
            "texts",
            max_phrases,
        )


def _top_word_weights(words: DataFrame, order_col: str, limit: int) -> dict[str, float]:
    """Return the top words in descending ``order_col`` order, weighted by log-scaled document frequency."""
    top_words = (
        words.orderBy(desc(order_col), "word").limit(limit).select("word", "texts")
    )
    return {word: 1 + math.log(text_count) for word, text_count in top_words.collect()}


def _fit_with_hard_negatives(
    insult_weights: Mapping[str, float],
    clean_weights: Mapping[str, float],
    previous_svm: WordSVM,
    max_landmarks: int,
) -> WordSVM:
    """Fit the SVM with insults as up to half the landmarks. Each refit fills half the free slots with hard negatives."""
    costs = {word: -_SVM_COST * weight for word, weight in clean_weights.items()}
    for word, weight in insult_weights.items():
        variants = [
            word[:i] + _INSERTION_MARKER + word[i:] for i in range(1, len(word))
        ]
        costs |= {word: _SVM_COST * weight} | dict.fromkeys(
            variants, _SVM_COST * weight / len(word)
        )

    landmarks = dict.fromkeys(
        previous_svm.landmarks
        or sorted(insult_weights, key=insult_weights.get, reverse=True)[
            : (max_landmarks + 1) // 2
        ]
    )
    if previous_svm.landmarks:
        candidates = [word for word in clean_weights if word not in landmarks]
        ranked_indices = np.argsort(
            -previous_svm.margins(pa.array(candidates, pa.string())), kind="stable"
        )
        landmarks |= dict.fromkeys(
            candidates[i]
            for i in ranked_indices[: (max_landmarks - len(landmarks)) // 2]
        )
    return fit_svm(list(costs), list(costs.values()), list(landmarks))
