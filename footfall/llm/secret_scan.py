"""Detect and redact secrets using regex patterns and a characters-per-token heuristic.

A BPE vocabulary trained on natural language encodes words and identifiers as long tokens, whereas a
random string splits into tokens of one or two characters. Digests and ids are also random but harmless,
so their well-known formats are excluded first. Scanning is map-only and needs no shuffle.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.cluster import prepare_workers
from footfall.llm.corpus import sanitize_text
from footfall.llm.vocabularies import rank_encoding

# Secret patterns: a value assigned to a sensitive name, an access key id, and a long hexadecimal string.
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""({_SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_LONG_HEX = re.compile("[0-9a-f]{24,}")
_MIN_ASSIGNED_LENGTH = 6

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# Allowlist of strings that look random but are not credentials: hex digests and numbers, UUIDs, integrity hashes,
# content addresses and ULIDs, each with an optional label prefix; and identifiers or paths made of words and numbers.
_KNOWN_FORMATS = re.compile(
    r"""
    (?:[A-Za-z0-9_/-]{0,64}[=_/-])?
    (?: (?:0x)?[0-9a-fA-F]{16,}
      | [0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}
      | (?:md5|sha1|sha256|sha384|sha512)[-=][A-Za-z0-9+/_-]{22,86}={0,2}
      | Qm[1-9A-HJ-NP-Za-km-z]{44}
      | [0-7][0-9A-HJKMNP-TV-Z]{25}
    )
    | [_/=+-]*+ (?: (?: [a-z]*+(?:[A-Z][a-z]{2,}+)++ | [a-z]++ | [A-Z]++ )?+ [0-9]*+ (?:[_/=+-]++|$) )++
    """,
    re.VERBOSE,
)

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets that match a known pattern or look random.

    A run of at least `min_length` key characters is considered random if it averages at most
    `max_chars_per_token`. `ranks_path` is the path to a tiktoken rank file. With 50,000 byte-level ranks,
    random base64 averages about 1.3 characters per token, and source code identifiers average 3 or more.
    """

    ranks_path: str
    min_length: int = 20
    max_chars_per_token: float = 1.8

    @property
    def _candidate(self) -> str:
        return f"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"

    def spans(self, text: str) -> list[Span]:
        """Return each secret's `(kind, start, end)` in code points, sorted by start with ties in detector order."""
        matches = [
            ("assign", match)
            for match in _ASSIGNMENT.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH
        ]
        matches += [("access", match) for match in _ACCESS_KEY.finditer(text)]
        matches += [("hex", match) for match in _LONG_HEX.finditer(text)]
        matched_mask = np.zeros(len(text), bool)
        for _, match in matches:
            matched_mask[match.start() : match.end()] = True
        for match in re.finditer(self._candidate, text):
            if not matched_mask[match.start() : match.end()].all() and self.is_random(
                match[0]
            ):
                matches.append((RANDOM_KIND, match))
        return sorted(
            ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
        )

    def is_random(self, candidate: str) -> bool:
        if _KNOWN_FORMATS.fullmatch(candidate):
            return False
        tokens = rank_encoding(self.ranks_path).encode_ordinary(candidate)
        return len(candidate) <= self.max_chars_per_token * len(tokens)

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans in each text. A single-pass regex prefilter skips the many texts with no candidates."""
        prefilter_pattern = "|".join(
            (
                f"(?i:{_SECRET_NAME_PATTERN})",
                _ACCESS_KEY.pattern,
                _LONG_HEX.pattern,
                self._candidate,
            )
        )
        candidate_mask = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
        return [
            self.spans(texts[i].as_py()) if has_candidate else []
            for i, has_candidate in enumerate(candidate_mask)
        ]


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return each row's `doc_id` and the `secrets` in its `text`, as an array of `kind`, `start` and exclusive `end`.

    An assignment's span runs from its name to the end of its value. Spans of different kinds may overlap.
    Null or empty text yields an empty array. Rows are scanned independently, so ids may be null or duplicated.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), _SPANS_ARROW_TYPE)

    return docs.select("doc_id", scan_udf(sanitize_text()).alias("secrets"))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous run of secrets in `text` with one `placeholder`, preserving all rows and columns.

    Assignments keep their name and quotes, so code and JSON stay well-formed. Null text stays null.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, scanner.scan(texts))
        return pa.array(
            [
                _redact_spans(text.as_py(), spans, placeholder) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    return docs.withColumn("text", F.coalesce(redact_udf(sanitize_text()), "text"))


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    value_ranges = [
        _ASSIGNMENT.match(text, start).span(2) if kind == "assign" else (start, end)
        for kind, start, end in spans
    ]
    parts, cursor = [], 0
    for start, end in sorted(value_ranges):
        if start > cursor or not parts:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
