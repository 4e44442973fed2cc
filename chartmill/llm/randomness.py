"""Column expressions for randomness tests on short strings and for false discovery rate (FDR) control.

Each test returns a p-value under the null hypothesis that the string is drawn uniformly from its alphabet.
"""

import functools
import math
import operator
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    cbrt,
    coalesce,
    exp,
    get,
    greatest,
    instr,
    lit,
    log,
    regexp_count,
    regexp_like,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    translate,
    try_divide,
    when,
)

from chartmill.llm.columns import let

_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Alphabets used to encode secret keys, smallest first: hexadecimal, base32, base36, base62 and base64.
# The last combines standard and URL-safe base64, so that every sequence of key characters matches an alphabet.
ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    "234567" + string.ascii_uppercase,
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "-_",
    _ALPHANUMERIC + "+/-_",
)

_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]")


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normal_tail(z: Column) -> Column:
    """Return the standard normal upper-tail probability, using Page's logistic approximation."""
    return let(
        z, lambda z: 1 / (1 + exp(math.sqrt(8 / math.pi) * z * (1 + 0.044715 * z * z)))
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _two_sided_p_value(deviation: Column, variance: Column) -> Column:
    """Return the two-sided z-test p-value. Zero variance is treated as maximally non-random and gives 0."""
    return coalesce(
        2 * _normal_tail(try_divide(F.abs(deviation), sqrt(variance))), lit(0.0)
    )


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet that contains every character of the token."""
    return coalesce(
        *(
            when(translate(token, alphabet, "") == "", alphabet)
            for alphabet in ALPHABETS
        )
    )


def symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a chi-squared test that all symbols are equally frequent."""
    length = F.length(token)
    alphabet_size = F.length(alphabet)
    sum_squares = _total(
        transform(
            split(alphabet, ""),
            lambda c: F.pow(length - F.length(replace(token, c)), 2),
        )
    )
    return _chi_squared_tail(
        sum_squares * alphabet_size / length - length, alphabet_size - 1
    )


def class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value for digit, uppercase, lowercase and special character counts.

    Pooling symbols into classes gives the test statistical power on short strings.
    """

    def compute_p_value(classes: Column) -> Column:
        def chi_squared_term(pattern: Column) -> Column:
            expected = (
                regexp_count(alphabet, pattern) / F.length(alphabet) * F.length(token)
            )
            return F.pow(regexp_count(token, pattern) - expected, 2) / expected

        return _chi_squared_tail(
            _total(transform(classes, chi_squared_term)), size(classes) - 1
        )

    return let(
        F.filter(
            lit(list(_CHARACTER_CLASSES)),
            lambda pattern: regexp_like(alphabet, pattern),
        ),
        compute_p_value,
    )


def runs(centred_ranks: Column) -> Column:
    """Return the Wald-Wolfowitz runs test p-value for symbols in the upper versus lower half of the alphabet."""
    length = size(centred_ranks).cast("double")
    n_runs = 1 + size(
        F.filter(
            centred_ranks, lambda rank, i: (rank > 0) != (get(centred_ranks, i - 1) > 0)
        )
    )

    def compute_p_value(n_upper: Column) -> Column:
        expected_changes = 2.0 * n_upper * (length - n_upper) / length
        return _two_sided_p_value(
            n_runs - 1 - expected_changes,
            F.abs(expected_changes * (expected_changes - 1)) / (length - 1),
        )

    return let(size(F.filter(centred_ranks, lambda rank: rank > 0)), compute_p_value)


def serial_correlation_p_value(centred_ranks: Column) -> Column:
    """Return the p-value of a circular lag-1 autocorrelation test on the symbols."""
    length = size(centred_ranks).cast("double")
    sum_products = _total(
        transform(
            centred_ranks,
            lambda rank, i: rank * centred_ranks[(i + 1) % size(centred_ranks)],
        )
    )
    sum_squares = _total(transform(centred_ranks, lambda rank: rank * rank))

    def compute_p_value(correction: Column) -> Column:
        return _two_sided_p_value(
            try_divide(sum_products - correction, sum_squares - correction)
            + 1 / (length - 1),
            1 / length,
        )

    return let(F.pow(_total(centred_ranks), 2) / length, compute_p_value)


def randomness_p_value(token: Column) -> Column:
    """Run all tests against the token's inferred alphabet and combine their p-values with Fisher's method."""

    def run_tests(alphabet: Column) -> Column:
        def combine_p_values(centred_ranks: Column) -> Column:
            p_values = [
                symbol_uniformity_p_value(token, alphabet),
                class_uniformity_p_value(token, alphabet),
                runs(centred_ranks),
                serial_correlation_p_value(centred_ranks),
            ]
            product = greatest(functools.reduce(operator.mul, p_values), lit(1e-300))
            return _chi_squared_tail(-2 * log(product), lit(2 * len(p_values)))

        midpoint = (F.length(alphabet) + 1) / 2
        return let(
            transform(
                split(token, ""), lambda symbol: instr(alphabet, symbol) - midpoint
            ),
            combine_p_values,
        )

    return let(infer_alphabet(token), run_tests)


def filter_possibly_random(candidates: Column, alpha: float) -> Column:
    """Filter an array of (``p_value``, ``start``, ``end``) structs to those where randomness is not rejected.

    Classifying a string as non-random is a discovery, so a false discovery is a missed secret. The weighted
    Benjamini-Hochberg procedure controls the FDR at ``alpha``. Short strings get higher weights because the
    tests have less power on them.
    """

    def get_weight(item: Column) -> Column:
        return 1 / (item["end"] - item["start"])

    def drop_discoveries(items: Column, total_weight: Column) -> Column:
        def adjust_p_value(item: Column) -> Column:
            return item["p_value"] * total_weight / get_weight(item)

        sorted_p_values = sort_array(transform(items, adjust_p_value))
        cutoff = array_max(
            F.filter(sorted_p_values, lambda p_value, i: p_value <= (i + 1) * alpha)
        )
        return let(
            coalesce(cutoff, lit(-1.0)),
            lambda threshold: F.filter(
                items, lambda item: adjust_p_value(item) > threshold
            ),
        )

    return let(
        candidates,
        lambda items: let(
            _total(transform(items, get_weight)),
            lambda total_weight: drop_discoveries(items, total_weight),
        ),
    )
