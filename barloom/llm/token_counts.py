"""Exact token counts for a byte-pair encoding (BPE) model, using vectorised merges over batches of pre-tokens.

Each text is split into pre-tokens that are merged independently. The distinct pre-tokens of a batch are stored as
one ragged array of symbols. In each iteration, every sequence merges its own lowest-ranked pair. Once a sequence
has no mergeable pairs, its count is recorded and it is removed from the batch.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from barloom.llm.corpus import text_or_empty
from barloom.llm.ragged import (
    code_points,
    lengths_to_offsets,
    map_text_chunks,
    spans,
    segment_sums,
)
from barloom.llm.vocabularies import BYTE_LEVEL_SPLIT, Splitter, read_vocabulary
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Sentinel rank for a symbol pair with no merge rule.
_NO_MERGE_RANK = 1 << 30
# Vectorised merging takes one pass per merge, so its cost is quadratic in sequence length. Longer sequences use a heap.
_LONGEST_IN_STEP = 512
_SYMBOLS_PER_BLOCK = 1 << 16
# Validation texts that exercise a model's Unicode and whitespace normalisation and its unknown-character handling.
_PROBE_TEXTS = (
    "",
    " ",
    "a",
    "  two  spaces ",
    "tab\tand\nline",
    "ﬁ Ａ é",
    "\U0010fffd\U0010fffc",
)


@dataclass(frozen=True)
class MergeTable:
    """BPE lookup tables: the symbol id of each known character, and the rank and result of each mergeable pair."""

    split: Splitter
    whole: pa.Array
    unknown: int
    symbol_of: np.ndarray
    last_symbol_of: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def load(
        cls, model_file: str, split_pattern: str = BYTE_LEVEL_SPLIT
    ) -> "MergeTable":
        """Build a merge table from a model file using ``read_vocabulary``.

        The table is serialised with each task, so executors do not need a copy of the file.

        The model must be byte-level or use byte fallback, and a ``.model`` file must not normalise text. The table
        is validated against the model's own encoder on every vocabulary piece and several edge-case texts, and
        ``ValueError`` is raised if any count differs.
        """
        vocabulary = read_vocabulary(model_file, split_pattern)
        symbols = {piece: symbol for symbol, piece in enumerate(vocabulary.pieces)}
        unknown_id = len(symbols)
        characters = [piece for piece in symbols if len(piece) == 1]

        def build_code_point_lookup(suffix: str) -> np.ndarray:
            lookup = np.full(ord(max(characters)) + 2, unknown_id, np.int32)
            lookup[list(map(ord, characters))] = [
                symbols.get(character + suffix, unknown_id) for character in characters
            ]
            return lookup

        merges = sorted(
            (
                symbols[left] * (unknown_id + 1) + symbols[right],
                rank,
                symbols[left + right],
            )
            for (left, right), rank in vocabulary.ranks.items()
        )
        pairs, ranks, results = map(np.array, zip(*merges))
        table = cls(
            split=vocabulary.split,
            whole=pa.array(list(vocabulary.whole), pa.large_string()),
            unknown=unknown_id,
            symbol_of=build_code_point_lookup(""),
            last_symbol_of=build_code_point_lookup(vocabulary.word_end),
            pairs=pairs,
            ranks=np.unique(ranks, return_inverse=True)[1],
            results=results,
        )

        probes = [*_PROBE_TEXTS, *symbols]
        if table.count(pa.array(probes)).to_pylist() != [
            len(vocabulary.encode(probe)) for probe in probes
        ]:
            raise ValueError(
                f"The encoder of {model_file} does more than split text and merge pairs."
            )
        return table

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = self.split(texts)
        encoded = pre_tokens.dictionary_encode()
        counts = np.zeros(len(encoded.dictionary), np.int64)
        for block in spans(
            pc.binary_length(encoded.dictionary).to_numpy(), _SYMBOLS_PER_BLOCK
        ):
            counts[block] = self._count_pre_tokens(encoded.dictionary[block])
        counts[
            pc.is_in(encoded.dictionary, self.whole).to_numpy(zero_copy_only=False)
        ] = 1
        return pa.array(segment_sums(counts[encoded.indices.to_numpy()], offsets))

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        codes, lengths = code_points(pre_tokens)
        symbols = self.symbol_of.take(codes, mode="clip").astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        symbols[offsets[1:] - 1] = self.last_symbol_of.take(
            codes[offsets[1:] - 1], mode="clip"
        )
        # Byte fallback: an unknown character never merges and produces one token per UTF-8 byte.
        continuation_bytes = (
            (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        )
        counts = segment_sums(continuation_bytes * (symbols == self.unknown), offsets)
        is_short = lengths <= _LONGEST_IN_STEP
        counts[is_short] += self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for index in np.flatnonzero(~is_short):
            counts[index] += self._merge_by_heap(
                symbols[offsets[index] : offsets[index + 1]]
            )
        return counts

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and merged symbol of each pair. The symbol is only valid if the pair has a merge rule."""
        pair_keys = left * (self.unknown + 1) + right
        indices = np.minimum(
            np.searchsorted(self.pairs, pair_keys), len(self.pairs) - 1
        )
        return (
            np.where(
                self.pairs[indices] == pair_keys, self.ranks[indices], _NO_MERGE_RANK
            ),
            self.results[indices],
        )

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's symbol count after vectorised merging. Rank ties go to the leftmost pair."""
        symbol_counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        # End each sequence with the unknown symbol as a sentinel, so no merge crosses a sequence boundary.
        symbols = np.insert(symbols, np.cumsum(lengths), self.unknown)
        lengths = lengths + 1
        ranks = self._look_up(symbols, np.roll(symbols, -1))[0]
        while len(active):
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), lengths_to_offsets(lengths)[:-1]
            )
            can_merge = best >> 32 < _NO_MERGE_RANK
            symbol_counts[active[~can_merge]] = lengths[~can_merge] - 1

            positions = best[can_merge] & 0xFFFFFFFF
            symbols[positions] = self._look_up(
                symbols[positions], symbols[positions + 1]
            )[1]
            ranks[positions - 1] = self._look_up(
                symbols[positions - 1], symbols[positions]
            )[0]
            ranks[positions] = self._look_up(
                symbols[positions], symbols[positions + 2]
            )[0]
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[can_merge] - 1
            active = active[can_merge]
        return symbol_counts

    def _merge_by_heap(self, sequence: np.ndarray) -> int:
        """Return one long sequence's symbol count after merging with a heap and a doubly linked list.

        Applies the same merges in the same order as ``_merge_in_step``.
        """
        symbols = [*sequence.tolist(), self.unknown]
        prev_pos = list(range(-1, len(sequence)))
        next_pos = list(range(1, len(symbols))) + [0]
        heap = []

        def push_candidate(pos: int) -> None:
            left, right = symbols[pos], symbols[next_pos[pos]]
            pair_key = left * (self.unknown + 1) + right
            index = self.pairs.searchsorted(pair_key)
            if index < len(self.pairs) and self.pairs.item(index) == pair_key:
                heapq.heappush(
                    heap,
                    (
                        self.ranks.item(index),
                        pos,
                        left,
                        right,
                        self.results.item(index),
                    ),
                )

        for pos in range(len(sequence)):
            push_candidate(pos)
        symbol_count = len(sequence)
        while heap:
            _, pos, left, right, merged = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if symbols[pos] == left and symbols[right_pos] == right:
                symbols[pos], symbols[right_pos] = merged, self.unknown
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                symbol_count -= 1
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbol_count


def with_token_counts(docs: DataFrame, table: MergeTable) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for each full text, without adding BOS, EOS or other tokens.

    Both are 0 for null or empty text. A special token that appears in the text counts as one token for a ``.json``
    model and as ordinary text for other formats. Each row is counted independently, including duplicates. Existing
    columns with these names are replaced.
    """
    n_tokens = map_text_chunks(
        table.count, text_or_empty(), "bigint", piece_bytes=8 << 20
    )
    return docs.withColumns(
        {"n_bytes": octet_length(text_or_empty()).cast("long"), "n_tokens": n_tokens}
    )
