"""Detect credentials in text using known patterns and token efficiency.

A byte-pair encoding (BPE) vocabulary only has long tokens for common character sequences. Random strings
therefore split into tokens of one or two characters, while words, identifiers and paths do not.
"""

import base64
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import WorkerLocal, with_text_results

# Patterns reported without a randomness check: kind -> (regex, capture group of the secret, minimum length).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)
RANDOM_KIND = "random"

# Allowlist of random-looking identifiers: digests, UUIDs, ULIDs, content addresses and numbers.
_KNOWN_ID_FORMATS = re.compile(
    r"""(?i: (?:0x|(?:md5|sha\d+)[-_])? (?:[0-9a-f]{8}){4,} )
      | (?i: [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} )
      | (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+=*
      | [0-7][0-9A-HJKMNP-TV-Z]{25}
      | Qm[1-9A-HJ-NP-Za-km-z]{44}
      | [0-9+/_=-]+""",
    re.VERBOSE,
)

# One segment of a code identifier or path: single-case or camelCase words with optional digits.
_NAME_PART = re.compile(
    r"(?:[A-Z]+|[a-z]*+(?:[A-Z]{1,5}[a-z]{2,}+\d{0,3}+)*+(?:[A-Z][a-z]|[A-Z]{2,4})?)\d*"
)

# Pre-tokenization regex for byte-level rank files, applied before BPE merges.
_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class SecretScanner:
    """Finds secret spans in text. ``ranks`` is the content of a tiktoken rank file."""

    def __init__(
        self,
        ranks: bytes,
        min_length: int,
        max_chars_per_token: float,
        whole_matches: bool = False,
    ):
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=_TOKEN_PATTERN, mergeable_ranks=merges, special_tokens={}
        )
        self._max_chars_per_token = max_chars_per_token
        self._whole_matches = whole_matches
        self._rules = {
            **_SECRET_PATTERNS,
            RANDOM_KIND: (f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}", 0, min_length),
        }

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, (pattern, _, _) in self._rules.items():
            # Prefilter with Arrow: most texts have no match, and it skips them much faster than Python's re.
            for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
                spans_by_row[row] += self._spans(kind, texts[row].as_py())
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    def looks_random(self, candidate: str) -> bool:
        if _KNOWN_ID_FORMATS.fullmatch(candidate) or all(
            map(_is_identifier, candidate.split("/"))
        ):
            return False
        return len(candidate) < self._max_chars_per_token * len(
            self._encoding.encode_ordinary(candidate)
        )

    def _spans(self, kind: str, text: str) -> Iterator[tuple[str, int, int]]:
        pattern, group, min_length = self._rules[kind]
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length and (
                kind != RANDOM_KIND or self.looks_random(match[group])
            ):
                yield kind, *match.span(0 if self._whole_matches else group)


def with_secrets(
    docs: DataFrame,
    ranks_path: str,
    min_length: int = 20,
    max_chars_per_token: float = 2.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in the full ``text``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start, then by
    kind in the order below. Spans of different kinds may overlap.

    - ``assign``: a value of six or more characters assigned to a password, secret, token or API key.
      With ``whole_matches``, the span starts at the keyword instead of the value.
    - ``access``: a cloud access key ID.
    - ``hex``: 24 or more lowercase hexadecimal digits.
    - ``random``: ``min_length`` or more Base64 or Base64URL characters that average fewer than
      ``max_chars_per_token`` with the tiktoken rank file, excluding known digest and identifier formats.

    Null or empty text has no spans. All rows are preserved, including duplicates, and an existing
    ``secrets`` column is replaced. No shuffle is required.
    """
    scanner_factory = partial(
        SecretScanner,
        Path(ranks_path).read_bytes(),
        min_length,
        max_chars_per_token,
        whole_matches,
    )
    scanners = WorkerLocal(docs.sparkSession, scanner_factory)
    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return with_text_results(docs, lambda texts: [scanners.value.scan(texts)], schema)


def redacted_text(placeholder: str = "[SECRET]") -> Column:
    """Replace secrets found by `with_secrets` in ``text`` with ``placeholder``, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring("text", acc.upto + 1, span.start - acc.upto)
        text = F.when(span.start < acc.upto, acc.text).otherwise(
            F.concat(acc.text, gap_text, F.lit(placeholder))
        )
        return F.struct(
            text.alias("text"), F.greatest(acc.upto, span.end).alias("upto")
        )

    initial = F.struct(F.lit(""), F.lit(0)).cast("struct<text: string, upto: int>")
    return F.aggregate(
        "secrets",
        initial,
        redact_span,
        lambda acc: F.concat(acc.text, F.substr("text", acc.upto + 1)),
    )


def _is_identifier(name: str) -> bool:
    return bool(_KNOWN_ID_FORMATS.fullmatch(name)) or all(
        map(_NAME_PART.fullmatch, re.split("[+_=-]", name))
    )
