"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, plus signs, digits, URL schemes and keywords that
precede an identifier. A small parser then expands each anchor to the boundaries of its value and validates it. Text
without anchors is never parsed, and no shuffle is required.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from courtcast.llm.words import map_texts

# Value patterns. Each is matched at a single position determined by its anchor.
_DOMAIN_RE = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IPV4_RE = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS_RE = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_RE = re.compile(r"[^\s<>\"']*[^\s<>\"'.,;:!?)\]]")
_IBAN_RE = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ACCOUNT_RE = re.compile(r"[A-Z]{0,4}[0-9][0-9-]{4,30}[0-9]\b")
_SSN_RE = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}\b")
_SECRET_RE = re.compile(r"[^\s\"',;]+")
# Separators allowed between a keyword and its value.
_LABEL_SUFFIX_RE = re.compile(r"(?: (?:number|no\.?|id))?[ \t:#=]{1,4}", re.IGNORECASE)
_ASSIGNMENT_RE = re.compile(r"[\"']?[ \t]{0,4}[:=][ \t]{0,4}[\"']?")
# A URL counts as PII if it contains credentials, a user profile path, or a user or session query parameter.
_PERSONAL_URL_RE = re.compile(
    r"^\w+://[^/@]+@|/~\w|/(?:users?|profiles?|people)/\w|[?&](?:user(?:name|_?id)?|email|token|session(?:_?id)?)=[^&]",
    re.IGNORECASE,
)
_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")

MatchSpan = tuple[int, int] | None


class PiiKind(NamedTuple):
    """A PII detection rule.

    `expand(text, anchor start, anchor end, floor)` returns the span of a value starting at or after `floor`, or None.
    """

    name: str
    anchors: Iterable[str]
    expand: Callable[[str, int, int, int], MatchSpan]
    is_valid: Callable[[str], object] = bool


def _match_email(text: str, start: int, end: int, floor: int) -> MatchSpan:
    local_start = start
    while local_start > floor and text[local_start - 1] in _EMAIL_LOCAL_PART_CHARS:
        local_start -= 1
    domain = _DOMAIN_RE.match(text, end)
    return (local_start, domain.end()) if domain and local_start < start else None


def _match_at_anchor(
    shape: re.Pattern, text: str, start: int, end: int, floor: int
) -> MatchSpan:
    match = shape.match(text, start)
    return match.span() if match else None


def _match_after_keyword(
    gap: re.Pattern, shape: re.Pattern, text: str, start: int, end: int, floor: int
) -> MatchSpan:
    separator = None if start and text[start - 1].isalnum() else gap.match(text, end)
    match = separator and shape.match(text, separator.end())
    return match.span() if match else None


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return (
        len(iban) >= 15
        and int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
        % 97
        == 1
    )


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_secret(value: str) -> bool:
    return len(value) >= 8 and 0 < len(_extract_digits(value)) < len(value)


PII_KINDS = (
    PiiKind("email", ["@"], _match_email),
    PiiKind("ip", string.digits, partial(_match_at_anchor, _IPV4_RE), _is_ip),
    PiiKind(
        "card", string.digits, partial(_match_at_anchor, _DIGIT_GROUPS_RE), _is_card
    ),
    PiiKind("phone", ["+"], partial(_match_at_anchor, _PHONE_RE), _is_phone),
    PiiKind(
        "url",
        ["http://", "https://", "ftp://", "ssh://"],
        partial(_match_at_anchor, _URL_RE),
        _PERSONAL_URL_RE.search,
    ),
    PiiKind(
        "iban",
        ["iban"],
        partial(_match_after_keyword, _LABEL_SUFFIX_RE, _IBAN_RE),
        _is_iban,
    ),
    PiiKind(
        "account",
        ["account", "acct"],
        partial(_match_after_keyword, _LABEL_SUFFIX_RE, _ACCOUNT_RE),
    ),
    PiiKind(
        "ssn",
        ["ssn", "social security"],
        partial(_match_after_keyword, _LABEL_SUFFIX_RE, _SSN_RE),
        _is_ssn,
    ),
    PiiKind(
        "secret",
        ["token", "secret", "password", "passwd", "api_key", "apikey", "access_key"],
        partial(_match_after_keyword, _ASSIGNMENT_RE, _SECRET_RE),
        _is_secret,
    ),
)


class PiiScanner:
    """Scans one text at a time for the given PII kinds."""

    def __init__(self, kinds: Iterable[PiiKind] = PII_KINDS):
        self._kinds = list(kinds)
        kind_ids_by_anchor = defaultdict(list)
        for kind_id, kind in enumerate(self._kinds):
            for anchor in kind.anchors:
                for variant in {
                    anchor,
                    anchor.upper(),
                    anchor.title(),
                    anchor.capitalize(),
                }:
                    kind_ids_by_anchor[variant].append(kind_id)
        self._anchors = ahocorasick.Automaton()
        for variant, kind_ids in kind_ids_by_anchor.items():
            self._anchors.add_word(variant, (len(variant), kind_ids))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each match, sorted by start and then by the order of the kinds."""
        matches, min_starts = [], [0] * len(self._kinds)
        for last_idx, (length, kind_ids) in self._anchors.iter(text):
            for kind_id in kind_ids:
                kind = self._kinds[kind_id]
                anchor_start = last_idx + 1 - length
                if anchor_start >= min_starts[kind_id] and (
                    span := kind.expand(
                        text, anchor_start, last_idx + 1, min_starts[kind_id]
                    )
                ):
                    start, min_starts[kind_id] = span
                    if kind.is_valid(text[start : min_starts[kind_id]]):
                        matches.append((start, kind_id, min_starts[kind_id]))
        return [
            (self._kinds[kind_id].name, start, end)
            for start, kind_id, end in sorted(matches)
        ]

    def redact(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]


def find_personal_data(
    docs: DataFrame, kinds: Iterable[PiiKind] = PII_KINDS
) -> DataFrame:
    """Add `personal_data`: the (`kind`, `start`, `end`) of each PII match in `text`, in code points, end exclusive.

    Spans are sorted by start, with ties in the order of `kinds`. Matches of the same kind are leftmost and never
    overlap, and a candidate that fails validation is not searched for a shorter match. Different kinds may overlap.

    Null and empty texts yield an empty list, and long texts are scanned in full. Rows are processed independently,
    including duplicates, and empty input yields empty output. An existing `personal_data` column is replaced; all
    other columns pass through.
    """
    scanner = PiiScanner(kinds)
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text or "") for text in _decode_texts(texts)], spans_type
        )

    return docs.withColumn(
        "personal_data",
        map_texts(scan, "array<struct<kind string, start bigint, end bigint>>"),
    )


def redact_personal_data(
    docs: DataFrame, kinds: Iterable[PiiKind] = PII_KINDS
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder such as [EMAIL].

    Overlapping spans are merged into one placeholder, named after the first. Null texts stay null, and everything else
    is unchanged.
    """
    scanner = PiiScanner(kinds)

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and scanner.redact(text) for text in _decode_texts(texts)],
            pa.string(),
        )

    return docs.withColumn("text", map_texts(redact, "string"))


def _decode_texts(texts: pa.Array) -> list[str | None]:
    """Decode to Python strings. Spark strings may contain invalid UTF-8, which becomes the replacement character."""
    return [
        None if raw is None else raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]
