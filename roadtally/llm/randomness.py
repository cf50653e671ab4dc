"""Statistical tests for whether a string is sampled uniformly from its encoding's alphabet.

Keys and tokens are generated this way; words, paths and identifiers are not. Each test returns a
p-value: the probability that a random string gives a result at least as extreme. These are the classical
tests from Knuth, "The Art of Computer Programming", volume 2, section 3.3.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from operator import mul, ne


@dataclass(frozen=True)
class Encoding:
    """An alphabet defined by its character classes."""

    name: str
    classes: tuple[str, ...]

    @property
    def alphabet(self) -> str:
        return "".join(self.classes)


# Common binary-to-text encodings, smallest alphabet first.
ENCODINGS = (
    Encoding("decimal", ("01234", "56789")),
    Encoding("hex", (string.digits, "abcdef")),
    Encoding("upper_hex", (string.digits, "ABCDEF")),
    Encoding("base32", ("234567", string.ascii_uppercase)),
    Encoding("base36", (string.digits, string.ascii_lowercase)),
    Encoding("upper_base36", (string.digits, string.ascii_uppercase)),
    Encoding("base62", (string.digits, string.ascii_uppercase, string.ascii_lowercase)),
    Encoding(
        "base64", ("+/" + string.digits, string.ascii_uppercase, string.ascii_lowercase)
    ),
    Encoding(
        "base64url",
        ("-_" + string.digits, string.ascii_uppercase, string.ascii_lowercase),
    ),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the encoding with the smallest alphabet that covers ``token``, or None.

    Tokens without digits are matched only against mixed-case encodings. Ordinary words use a single case,
    and even long words are too short for frequency tests to distinguish them from random letters.
    """
    has_digit = not set(token).isdisjoint(string.digits)
    candidates = (
        encoding for encoding in ENCODINGS if not token.strip(encoding.alphabet)
    )
    return next(
        (
            encoding
            for encoding in candidates
            if has_digit or len(encoding.classes) == 3
        ),
        None,
    )


def randomness_p_value(token: str, encoding: Encoding) -> float:
    """Combine all p-values using Fisher's method: roughly uniform for random tokens, near 0 for structured ones."""
    alphabet = encoding.alphabet
    values = [alphabet.index(character) for character in token]
    counts = Counter(token)
    p_values = (
        symbol_uniformity(counts, len(alphabet)),
        class_uniformity(counts, encoding.classes),
        runs_test(values, len(alphabet)),
        serial_correlation(values, len(alphabet)),
    )
    statistic = -2 * sum(math.log(max(p_value, 1e-300)) for p_value in p_values)
    return chi_squared_tail(statistic, 2 * len(p_values))


def symbol_uniformity(counts: Counter, num_symbols: int) -> float:
    """Run a chi-squared test that all symbols in the alphabet are equally frequent."""
    length = counts.total()
    return chi_squared_tail(
        num_symbols / length * sum(count * count for count in counts.values()) - length,
        num_symbols - 1,
    )


def class_uniformity(counts: Counter, classes: tuple[str, ...]) -> float:
    """Run a chi-squared test on character classes, which has more power than the per-symbol test on short tokens."""
    expected_per_symbol = counts.total() / sum(map(len, classes))
    statistic = 0.0
    for chars in classes:
        expected = expected_per_symbol * len(chars)
        statistic += (
            sum(count for symbol, count in counts.items() if symbol in chars) - expected
        ) ** 2 / expected
    return chi_squared_tail(statistic, len(classes) - 1)


def runs_test(values: list[int], num_symbols: int) -> float:
    """Test the number of runs in the alphabet's lower and upper halves, assuming a transition probability of 0.5."""
    in_upper_half = [2 * value >= num_symbols for value in values]
    num_pairs = len(values) - 1
    num_transitions = sum(map(ne, in_upper_half, in_upper_half[1:]))
    return chi_squared_tail((2 * num_transitions - num_pairs) ** 2 / num_pairs, 1)


def serial_correlation(values: list[int], num_symbols: int) -> float:
    """Test for lag-1 autocorrelation in the symbols' alphabet indices."""
    centred = [value - (num_symbols - 1) / 2 for value in values]
    num_pairs = len(values) - 1
    variance = (num_symbols * num_symbols - 1) / 12
    correlation = sum(map(mul, centred, centred[1:])) / (num_pairs * variance)
    return chi_squared_tail(num_pairs * correlation**2, 1)


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared survival function at ``statistic`` for ``dof`` degrees of freedom."""
    half_statistic = max(statistic, 0.0) / 2
    shape = dof % 2 / 2
    tail = math.erfc(math.sqrt(half_statistic)) if shape else 0.0
    term = half_statistic**shape * math.exp(-half_statistic) / math.gamma(shape + 1)
    for step in range(1, dof // 2 + 1):
        tail += term
        term *= half_statistic / (shape + step)
    return min(tail, 1.0)
