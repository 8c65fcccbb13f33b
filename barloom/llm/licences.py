"""Licence notice detection using a positional index of each template's rarest words.

Each template is indexed by its anchors, the words with the highest inverse document frequency (IDF), using just
enough that any match must contain at least one. Each anchor found in a text gives a candidate start position. The
remaining template words are then checked at their relative positions, and key phrases are verified word by word.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from barloom.llm.corpus import (
    NORMALISED_WORD_PATTERN,
    append_struct_fields,
    text_or_empty,
)
from barloom.llm.licence_templates import TEMPLATES, Template
from barloom.llm.ragged import (
    lengths_to_offsets,
    map_text_chunks,
    split_words,
    build_translation_table,
)
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum shift from the expected position, in words, to allow for insertions and deletions.
SLACK = 4

_WORD_TRANSLATION_TABLE = build_translation_table(NORMALISED_WORD_PATTERN)
_CANDIDATES_PER_BLOCK = 4096
_NOTICE_FIELDS = {
    "start": pa.int64(),
    "template": pa.string(),
    "label": pa.string(),
    "coverage": pa.float64(),
}
_RESULT_SCHEMA = "n_words bigint, notices array<struct<start: bigint, template: string, label: string, coverage: double>>"


@dataclass(frozen=True)
class _IndexedTemplate:
    """An indexed template, with its word ids, normalised word weights and anchor offsets."""

    name: str
    label: str
    ids: np.ndarray
    shares: np.ndarray
    anchors: list[int]
    key_phrases: list[range]


def with_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add ``n_words`` and ``notices``, which lists every template match in the full text, ordered by ``start``.

    A match must contain all of the template's key phrases and cover at least ``min_coverage`` of its total weight.
    Words are weighted by their IDF across ``docs``. ``start`` is the zero-based word index of the first key phrase;
    ties are broken by template name. Matching ignores ASCII case and punctuation.

    Null or empty text has no words and no notices. Duplicate rows each get a result and each count towards the
    document frequencies. Existing ``n_words`` and ``notices`` columns are overwritten.
    """
    vocabulary = pa.array(
        sorted({word for template in templates for word in template.words}),
        pa.large_string(),
    )
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary.to_pylist())}
    weights = _compute_idf_weights(docs, vocabulary)
    indexed_templates = [
        _index_template(template, word_to_id, weights, min_coverage)
        for template in templates
    ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        word_ids, offsets = _word_ids(texts, vocabulary)
        notices = [[] for _ in range(len(texts))]
        for doc_index, *notice in sorted(
            _find_notices(word_ids, offsets, indexed_templates, min_coverage)
        ):
            notices[doc_index].append(tuple(notice))
        columns = [
            pa.array(np.diff(offsets)),
            pa.array(notices, pa.list_(pa.struct(_NOTICE_FIELDS))),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "notices"])

    return append_struct_fields(
        docs,
        map_text_chunks(
            scan_batch, text_or_empty(), _RESULT_SCHEMA, piece_bytes=4 << 20
        ),
    )


def _word_ids(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary index (-1 if out of vocabulary) and the offset of each text."""
    words, offsets = split_words(texts, _WORD_TRANSLATION_TABLE)
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy(), offsets


def _compute_idf_weights(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each vocabulary word's IDF. A sentinel id added to every document counts documents in the same pass."""
    sentinel_id = len(vocabulary)

    def get_distinct_word_ids(texts: pa.Array) -> pa.Array:
        word_ids, offsets = _word_ids(texts, vocabulary)
        in_vocab_positions = np.flatnonzero(word_ids >= 0)
        doc_term_matrix = np.zeros((len(texts), sentinel_id + 1), bool)
        doc_term_matrix[
            np.searchsorted(offsets, in_vocab_positions, "right") - 1,
            word_ids[in_vocab_positions],
        ] = doc_term_matrix[:, sentinel_id] = True
        return pa.ListArray.from_arrays(
            lengths_to_offsets(doc_term_matrix.sum(axis=1)),
            doc_term_matrix.nonzero()[1],
        )

    word_ids_df = docs.select(
        explode(
            map_text_chunks(get_distinct_word_ids, text_or_empty(), "array<bigint>")
        ).alias("word")
    )
    doc_frequencies = np.zeros(sentinel_id + 1)
    for word_id, doc_count in word_ids_df.groupBy("word").count().collect():
        doc_frequencies[word_id] = doc_count
    return 1 + np.log(
        (doc_frequencies[sentinel_id] + 1) / (doc_frequencies[:sentinel_id] + 1)
    )


def _index_template(
    template: Template,
    word_to_id: Mapping[str, int],
    weights: np.ndarray,
    min_coverage: float,
) -> _IndexedTemplate:
    if not all(template.key_phrases):
        raise ValueError(
            f"The template {template.name} has a key phrase without words."
        )
    word_ids = np.array([word_to_id[word] for word in template.words])
    normalised_weights = weights[word_ids] / weights[word_ids].sum()
    anchors = []
    for offset in np.argsort(-normalised_weights, kind="stable").tolist():
        anchors.append(offset)
        if normalised_weights[anchors].sum() > 1 - min_coverage or any(
            offset in phrase for phrase in template.key_phrases
        ):
            break
    return _IndexedTemplate(
        template.name,
        template.label,
        word_ids,
        normalised_weights,
        anchors,
        template.key_phrases,
    )


def _find_notices(
    word_ids: np.ndarray,
    offsets: np.ndarray,
    templates: list[_IndexedTemplate],
    min_coverage: float,
) -> Iterator[tuple]:
    """Yield (document index, start, template name, label, coverage) for each notice in a batch."""
    anchor_positions = np.flatnonzero(
        np.isin(
            word_ids,
            [
                template.ids[anchor]
                for template in templates
                for anchor in template.anchors
            ],
        )
    )
    anchor_ids = word_ids[anchor_positions]
    doc_indices = np.searchsorted(offsets, anchor_positions, "right") - 1
    for template in templates:
        best_coverage = {}
        for anchor in template.anchors:
            hits = np.flatnonzero(anchor_ids == template.ids[anchor])
            for block in (
                np.array_split(hits, math.ceil(len(hits) / _CANDIDATES_PER_BLOCK))
                if len(hits)
                else ()
            ):
                for doc_index, start, coverage in _verify_candidates(
                    word_ids,
                    offsets,
                    template,
                    doc_indices[block],
                    anchor_positions[block] - anchor,
                ):
                    best_coverage[doc_index, start] = max(
                        coverage, best_coverage.get((doc_index, start), 0)
                    )
        yield from (
            (*location, template.name, template.label, score)
            for location, score in best_coverage.items()
            if score >= min_coverage
        )


def _verify_candidates(
    word_ids: np.ndarray,
    offsets: np.ndarray,
    template: _IndexedTemplate,
    doc_indices: np.ndarray,
    starts: np.ndarray,
) -> Iterator[tuple[int, int, float]]:
    """Return (document index, first phrase position, coverage) where all key phrases match within ``SLACK`` words."""
    positions = starts[:, None] + np.arange(-SLACK, len(template.ids) + SLACK)
    in_bounds = (positions >= offsets[doc_indices, None]) & (
        positions < offsets[doc_indices + 1, None]
    )
    context_ids = np.where(in_bounds, word_ids.take(positions, mode="clip"), -1)
    # Axes: (candidate, shift, template word).
    word_matches = (
        np.lib.stride_tricks.sliding_window_view(context_ids, len(template.ids), axis=1)
        == template.ids
    )
    phrase_matches = [
        word_matches[:, :, phrase.start : phrase.stop].all(axis=2)
        for phrase in template.key_phrases
    ]
    has_all_phrases = np.all(
        [matches_by_shift.any(axis=1) for matches_by_shift in phrase_matches], axis=0
    )
    coverage = 1 - (~word_matches.any(axis=1) * template.shares).sum(axis=1)

    candidates, shifts = np.nonzero(phrase_matches[0] & has_all_phrases[:, None])
    first_phrase_starts = (
        positions[candidates, shifts + template.key_phrases[0].start]
        - offsets[doc_indices[candidates]]
    )
    return zip(
        doc_indices[candidates].tolist(),
        first_phrase_starts.tolist(),
        coverage[candidates].tolist(),
    )
