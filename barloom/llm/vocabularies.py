"""Load SentencePiece, Hugging Face tokenizers and tiktoken BPE vocabularies into a common format."""

import base64
import json
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barloom.llm.ragged import lengths_to_offsets, from_utf8_buffer, to_utf8_buffer
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Returns a flat array of the pre-tokens of all texts, and each text's offset into it.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# Pre-tokenization pattern of common byte-level vocabularies. A tiktoken rank file does not store its own pattern.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """The subword pieces and merge ranks of a BPE model. ``encode`` is the source library's encoder.

    ``word_end`` is the suffix of a pre-token's last piece. Pre-tokens in ``whole`` skip merging and map to one token.
    """

    pieces: Collection[str]
    ranks: Mapping[tuple[str, str], float]
    split: Splitter
    encode: Callable[[str], list[int]]
    word_end: str = ""
    whole: Collection[str] = ()


def read_vocabulary(
    model_file: str, split_pattern: str = BYTE_LEVEL_SPLIT
) -> Vocabulary:
    """Read a ``.model`` (SentencePiece), ``.json`` (tokenizers) or ``.tiktoken`` (using ``split_pattern``) file."""
    match Path(model_file).suffix:
        case ".model":
            return _read_sentencepiece(model_file)
        case ".json":
            return _read_tokenizers_json(model_file)
        case ".tiktoken":
            return _read_tiktoken(model_file, split_pattern)
    raise ValueError(f"{model_file} is not a .model, .json or .tiktoken file.")


def _derive_merge_ranks(
    piece_ranks: Mapping[str, float],
) -> dict[tuple[str, str], float]:
    """Derive merge ranks from piece ranks: two pieces that concatenate to a third merge at that piece's rank."""
    splits = (
        (piece[:i], piece[i:]) for piece in piece_ranks for i in range(1, len(piece))
    )
    return {
        (left, right): piece_ranks[left + right]
        for left, right in splits
        if left in piece_ranks and right in piece_ranks
    }


def _read_sentencepiece(model_file: str) -> Vocabulary:
    model = SentencePieceProcessor(model_file=model_file)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_token_checks)
    ]
    ranks = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): -model.get_score(
            piece_id
        )
        for piece_id in piece_ids
    }
    return Vocabulary(
        ranks, _derive_merge_ranks(ranks), _split_at_word_starts, model.encode
    )


def _split_at_word_starts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix non-empty texts with a space and split before each run of spaces, since no piece spans that boundary."""
    texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
    utf8, offsets = to_utf8_buffer(
        pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    )
    is_space = np.frombuffer(utf8, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_buffer(utf8, boundaries), np.searchsorted(boundaries, offsets)


def _make_per_text_splitter(pre_tokenize: Callable[[str], Iterator[str]]) -> Splitter:
    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        token_arrays = [
            pa.array(pre_tokenize(text), pa.large_string())
            for text in texts.to_pylist()
        ]
        return pa.concat_arrays(token_arrays), lengths_to_offsets(
            [len(tokens) for tokens in token_arrays]
        )

    return split


def _read_tokenizers_json(model_file: str) -> Vocabulary:
    tokenizer = Tokenizer.from_file(model_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = json.loads(tokenizer.to_str())["model"]
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        model["type"] != "BPE"
        or model["continuing_subword_prefix"]
        or pre_tokenizer is None
    ):
        raise ValueError(f"{model_file} is not a byte-pair model over pre-tokens.")
    added_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    added_token_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, added_tokens)) or '(?!)'})"
    )

    def pre_tokenize(text: str) -> Iterator[str]:
        parts = added_token_pattern.split(text)
        yield from parts[1::2]
        for part in parts[::2]:
            normalized = part if normalizer is None else normalizer.normalize_str(part)
            yield from (
                pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
    atomic_tokens = (
        [*added_tokens, *model["vocab"]] if model["ignore_merges"] else added_tokens
    )
    word_end = model["end_of_word_suffix"] or ""
    return Vocabulary(
        model["vocab"],
        ranks,
        _make_per_text_splitter(pre_tokenize),
        encode,
        word_end,
        atomic_tokens,
    )


def _read_tiktoken(model_file: str, split_pattern: str) -> Vocabulary:
    """Read a tiktoken rank file, decoding tokens as Latin-1 so that each byte maps to one character."""
    lines = map(bytes.split, Path(model_file).read_bytes().splitlines())
    byte_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        model_file, pat_str=split_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    ranks = {token.decode("latin-1"): rank for token, rank in byte_ranks.items()}
    pattern = regex.compile(split_pattern)

    def pre_tokenize(text: str) -> Iterator[str]:
        return (match[0].encode().decode("latin-1") for match in pattern.finditer(text))

    return Vocabulary(
        ranks,
        _derive_merge_ranks(ranks),
        _make_per_text_splitter(pre_tokenize),
        encoding.encode_ordinary,
        whole=ranks,
    )
