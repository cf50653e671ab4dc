"""Detect and redact credentials using known patterns and randomness tests on long tokens.

Every long token in the corpus is tested with :mod:`roadtally.llm.randomness` and treated as safe if it
is significantly non-random. Across billions of tests, some real keys would be marked safe by chance, so
the threshold is set by the Benjamini-Hochberg procedure, which bounds the expected fraction of safe
tokens that are actually random. Statistical power grows with token length, so each stratum (encoding
and length band) has its own threshold. Tokens that are not marked safe are reported.

The texts are scanned twice and never shuffled. Only a bounded-size histogram is collected to the driver.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from roadtally.llm.randomness import infer_encoding, randomness_p_value
from roadtally.operators.costly import with_expensive_fields

REDACTION = "[REDACTED]"
RANDOM_KIND = "random"

# Maps each kind to (pattern, minimum secret length). The last capture group is the secret value.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Shorter tokens have too little entropy to be keys and too few characters to test.
LONG_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"

# P-values are rounded up to discrete log-scale levels, which errs on the side of reporting a token.
LEVELS_PER_DECADE = 20
MAX_LEVEL = 20 * LEVELS_PER_DECADE

Stratum = tuple[str, int]

_TESTED_TOKENS_SCHEMA = pa.schema(
    [
        ("encoding", pa.string()),
        ("band", pa.int32()),
        ("level", pa.int32()),
        ("token", pa.binary()),
    ]
)
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("value_start", pa.int64()),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("secrets", pa.list_(_SPAN_TYPE)), ("redacted_text", pa.string())]
)


class _Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Scan each document and add ``secrets`` and ``redacted_text`` columns.

    Each secret has a ``kind`` (``assign``, ``access``, ``hex`` or ``random``) and ``start`` and exclusive
    ``end`` offsets in code points. Redaction begins at ``value_start``, which equals ``start`` except in
    assignments, where the key name is preserved. Secrets are sorted by start, then by kind in the order
    above. Secrets of different kinds can overlap and are merged into a single redaction.

    Null or empty texts have no secrets and are left unchanged. Duplicate rows get identical results.
    """
    thresholds = compute_significance_thresholds(docs, false_discovery_rate)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        secrets_by_row = defaultdict(list)
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[match.lastindex]) >= min_length:
                    secrets_by_row[row].append(
                        _Secret(kind, *match.span(), match.start(match.lastindex))
                    )
        for row, match, stratum, level in _score_tokens(texts):
            if level < thresholds.get(stratum, math.inf):
                secrets_by_row[row].append(
                    _Secret(RANDOM_KIND, *match.span(), match.start())
                )
        results = [([], None)] * len(texts)
        for row, secrets in secrets_by_row.items():
            secrets.sort(key=lambda secret: secret.start)
            results[row] = secrets, _redact(texts[row].as_py(), secrets)
        return pa.array(results, _SCAN_RESULT_TYPE)

    # The UDF returns null for unchanged texts, so only redacted ones are serialized back from Python.
    scanned = with_expensive_fields(docs, scan_batch(make_valid_utf8("text")))
    return scanned.withColumn("redacted_text", coalesce("redacted_text", "text"))


def compute_significance_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[Stratum, float]:
    """Return the minimum level at which a token is considered non-random, per encoding and length band.

    Each distinct token in the corpus counts as one test, regardless of its frequency.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (*stratum, level, xxhash.xxh3_64_digest(match[0].encode()))
                for _, match, stratum, level in _score_tokens(batch["text"])
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_TESTED_TOKENS_SCHEMA)

    scores = docs.select(make_valid_utf8("text").alias("text")).mapInArrow(
        score_batches, from_arrow_schema(_TESTED_TOKENS_SCHEMA)
    )
    histograms = defaultdict(dict)
    for encoding, band, level, count in (
        scores.distinct().groupBy("encoding", "band", "level").count().collect()
    ):
        histograms[encoding, band][level] = count
    return {
        stratum: benjamini_hochberg(counts, false_discovery_rate)
        for stratum, counts in histograms.items()
    }


def benjamini_hochberg(counts: Mapping[int, int], false_discovery_rate: float) -> float:
    """Given test counts per level, return the lowest level that rejects the null hypothesis, or infinity if none does."""
    num_tests = sum(counts.values())
    rank = 0
    threshold = math.inf
    for level in sorted(counts, reverse=True):
        rank += counts[level]
        if (
            10 ** (-level / LEVELS_PER_DECADE)
            <= false_discovery_rate * rank / num_tests
        ):
            threshold = level
    return threshold


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering the texts with Arrow's much faster regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _score_tokens(texts: pa.Array) -> Iterator[tuple[int, re.Match, Stratum, int]]:
    for row, match in _iter_matches(texts, LONG_TOKEN_PATTERN):
        if encoding := infer_encoding(match[0]):
            neg_log10_p = -math.log10(
                max(randomness_p_value(match[0], encoding), 1e-300)
            )
            # Use two bands per doubling of the token length.
            band = int(2 * math.log2(len(match[0])))
            yield row, match, (encoding.name, band), min(
                int(neg_log10_p * LEVELS_PER_DECADE), MAX_LEVEL
            )


def _redact(text: str, secrets: list[_Secret]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += text[cursor:start], REDACTION
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
