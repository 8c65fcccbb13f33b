"""Statistical randomness tests for encoded tokens, implemented as column expressions.

Each test returns a z-score that is standard normal if the token's characters were drawn uniformly and independently
from its alphabet. Ordinary tokens (words, identifiers and paths) deviate from this by an amount that grows with the
square root of their length, so a token is classified as random if it deviates significantly less than they would.
Short tokens cannot reach significance.
"""

import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    cbrt,
    coalesce,
    create_map,
    exp,
    greatest,
    hypot,
    instr,
    lit,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from barloom.llm.corpus import let, total

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# The alphabets of common encodings, smallest first.
ALPHABETS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": "+/" + _BASE62,
    "base64url": "-_" + _BASE62,
}
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")

# Minimum deviation of an ordinary token, divided by the square root of its length.
ORDINARY_DEPARTURE = 0.9
# Deviation threshold exceeded by fewer than 0.1% of random tokens.
RANDOM_DEPARTURE = 5.0


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing all of the token's characters, or null if none does."""
    return coalesce(
        *(
            when(translate(token, alphabet, "") == "", name)
            for name, alphabet in ALPHABETS.items()
        )
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return the ``uniformity``, ``runs`` and ``serial`` z-scores for a token of at least two characters."""
    alphabets = create_map(
        *(lit(text) for entry in ALPHABETS.items() for text in entry)
    )

    def compute_scores(alphabet: Column) -> Column:
        alphabet_size = F.length(alphabet)
        n_pairs = F.length(token) - 1

        def standardise(character: Column) -> Column:
            return (instr(alphabet, character) - (alphabet_size + 1) / 2) / sqrt(
                (alphabet_size * alphabet_size - 1) / 12
            )

        def multiply_adjacent(values: Column) -> Column:
            return zip_with(
                F.slice(values, 1, n_pairs),
                F.slice(values, 2, n_pairs),
                lambda left, right: left * right,
            )

        def build_score_struct(products: Column) -> Column:
            # A run ends wherever adjacent characters fall on opposite sides of the alphabet's midpoint.
            n_sign_changes = size(F.filter(products, lambda product: product < 0))
            return struct(
                _uniformity_score(token, alphabet).alias("uniformity"),
                ((2 * n_sign_changes - n_pairs) / sqrt(n_pairs)).alias("runs"),
                (total(products, "double") / sqrt(n_pairs)).alias("serial"),
            )

        return let(
            let(transform(split(token, ""), standardise), multiply_adjacent),
            build_score_struct,
        )

    return let(alphabets[encoding], compute_scores)


def _uniformity_score(token: Column, alphabet: Column) -> Column:
    """Return the larger z-score of two chi-squared tests: by character and, for short tokens, by character class."""

    def compute_score(length: Column) -> Column:
        def chi_squared_term(observed: Column, class_size: Column) -> Column:
            expected = length * class_size / F.length(alphabet)
            return when(class_size > 0, (observed - expected) ** 2 / expected)

        character_terms = transform(
            split(alphabet, ""),
            lambda character: chi_squared_term(
                length - F.length(replace(token, character)), lit(1)
            ),
        )
        class_terms = [
            chi_squared_term(
                regexp_count(token, lit(pattern)), regexp_count(alphabet, lit(pattern))
            )
            for pattern in _CHARACTER_CLASSES
        ]
        return greatest(
            let(character_terms, _normal_score),
            let(array_compact(array(*class_terms)), _normal_score),
        )

    return let(F.length(token).cast("double"), compute_score)


def _normal_score(cells: Column) -> Column:
    """Convert per-cell chi-squared terms to a z-score using the Wilson-Hilferty transformation."""
    degrees_of_freedom = greatest(size(cells) - 1, lit(1))
    variance = 2 / (9 * degrees_of_freedom)
    return (cbrt(total(cells, "double") / degrees_of_freedom) - 1 + variance) / sqrt(
        variance
    )


def ordinary_p_value(scores: Column, length: Column) -> Column:
    """Return the probability that an ordinary token of this length looks this random; 1 if randomness is rejected."""
    z_scores = (
        greatest(scores["uniformity"], lit(0.0)),
        scores["runs"],
        scores["serial"],
    )

    def compute_p_value(deviation: Column) -> Column:
        lower_tail = _normal_cdf(deviation - ORDINARY_DEPARTURE * sqrt(length))
        return when(deviation <= RANDOM_DEPARTURE, lower_tail).otherwise(1.0)

    return let(reduce(hypot, z_scores), compute_p_value)


def _normal_cdf(z_score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.00015 with the logistic formula of Bowling et al. (2009)."""
    return 1 / (1 + exp(-1.5976 * z_score - 0.07056 * z_score**3))


def fdr_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the Benjamini-Hochberg p-value cutoff at the given false discovery rate, or null if none qualifies."""
    return let(
        sort_array(p_values),
        lambda ranked: array_max(
            F.filter(
                ranked,
                lambda p_value, index: p_value <= fdr * (index + 1) / size(ranked),
            )
        ),
    )
