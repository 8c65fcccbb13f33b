"""Replace PII with keyed, format-preserving pseudonyms.

For a given key the mapping is deterministic and one-to-one, so references across documents stay consistent without
a lookup table or a shuffle. Anyone with the key can restore the original values.
"""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, conv, sha2, struct, substring, when

from barloom.llm.corpus import append_struct_fields
from barloom.llm.feistel import FeistelCipher
from barloom.llm.personal_formats import PII_FORMATS, PiiFormat
from barloom.llm.ragged import map_text_chunks
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

PII_KINDS = tuple(dict.fromkeys(entry.kind for entry in PII_FORMATS))

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
_REWRITE_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
_REWRITE_DDL = (
    "text string, spans array<struct<start: bigint, end: bigint, kind: string>>"
)


def pseudonymise(
    docs: DataFrame, key: str, kinds: Sequence[str] = PII_KINDS, restore: bool = False
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add a ``replaced`` column of (``start``, ``end``, ``kind``) spans.

    Only valid values are replaced: cards and IBANs are validated by their check digits, dates against the calendar,
    and IP addresses and SSNs by their ranges. Spans are zero-based code point offsets. Lengths are preserved, so
    they apply to both the original and the rewritten text. With ``restore``, the same key recovers the original
    values. Anyone who can read the job's tasks can read the key.

    Each text is rewritten independently and in full. Null and empty texts, duplicate rows and other columns are
    preserved, except that an existing ``replaced`` column is overwritten.
    """
    if not key or set(kinds) - set(PII_KINDS):
        raise ValueError(f"Give a key, and kinds among {', '.join(PII_KINDS)}.")
    cipher = FeistelCipher(hashlib.blake2b(key.encode()).digest(), restore)
    formats = [entry for entry in PII_FORMATS if entry.kind in kinds]

    def rewrite_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_rewrite_text(text, formats, cipher) for text in texts.to_pylist()],
            _REWRITE_TYPE,
        )

    # Every PII format contains a digit or "@", so avoid serializing other texts to the Python worker.
    candidate_text = when(col("text").rlike("[0-9@]"), col("text")).otherwise("")
    rewritten = append_struct_fields(
        docs,
        struct(
            map_text_chunks(rewrite_chunk, candidate_text, _REWRITE_DDL).alias(
                "replaced"
            )
        ),
    )
    return rewritten.withColumns(
        {"text": coalesce("replaced.text", "text"), "replaced": col("replaced.spans")}
    )


def _rewrite_text(
    text: str, formats: Sequence[PiiFormat], cipher: FeistelCipher
) -> tuple[str | None, list[tuple]]:
    """Return the rewritten text (None if nothing was replaced) and the replaced spans."""
    replaced_mask = bytearray(len(text))
    replacements = []
    for kind, pattern, permute in formats:
        search_pos = 0
        while match := pattern.search(text, search_pos):
            start, end = match.span()
            pseudonym = (
                None if any(replaced_mask[start:end]) else permute(match, cipher)
            )
            if pseudonym:
                replaced_mask[start:end] = b"\1" * (end - start)
                replacements.append((start, end, kind, pseudonym))
            # A valid value may start inside a rejected match.
            search_pos = end if pseudonym else start + 1

    parts, last_end = [], 0
    for start, end, _, pseudonym in sorted(replacements):
        parts += [text[last_end:start], pseudonym]
        last_end = end
    return "".join([*parts, text[last_end:]]) if replacements else None, sorted(
        replacement[:3] for replacement in replacements
    )


def derive_corpus_key(docs: DataFrame) -> str:
    """Derive a key from all of the original texts, for use when no secret key is stored.

    The key is deterministic for a given corpus, but any change to the corpus changes every pseudonym. It is secure
    only to the extent that the corpus's PII, taken as a whole, cannot be guessed.
    """
    digests = docs.select(sha2("text", 256).alias("digest"))
    digest_parts = (
        conv(substring("digest", start, 16), 16, 10).cast("decimal(28)")
        for start in range(1, 64, 16)
    )
    return repr(tuple(digests.agg(*map(F.sum, digest_parts)).first()))
