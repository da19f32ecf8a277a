"""All addresses, numbers and credentials in this file are synthetic test data."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtcast.llm import queries
from courtcast.llm.personal_data import (
    PiiScanner,
    find_personal_data,
    redact_personal_data,
)
from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@.+- ()a0é🙂",
    "a@b.c",
    "1.2",
    "255.",
    "256",
    "0000",
    "4111 1111 ",
    "+49",
]
SCANNER = PiiScanner()


def passes(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_digits = "".join(
            str(digit * (1 + index % 2)) for index, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return pii_type == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    candidates = [
        (pii_type, match)
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        (
            (pii_type, *match.span())
            for pii_type, match in candidates
            if passes(pii_type, match[0])
        ),
        key=lambda span: span[1],
    )


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25))
def test_anchored_scan_matches_full_text_scan(fragments):
    assert SCANNER.spans("".join(fragments)) == reference_pii_spans("".join(fragments))


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("🙂 mail kim.o+x@mail.example.org.", "🙂 mail [EMAIL]."),
        ("4111-1111-1111-1111 or 4111-1111-1111-1112", "[CARD] or 4111-1111-1111-1112"),
        ("10.0.0.255, 10.0.0.256", "[IP], 10.0.0.256"),
        ("call +1 (202) 555-0100!", "call [PHONE]!"),
        ("(see ftp://kim:pw@files.example.org/a).", "(see [URL])."),
        (
            "https://example.org/users/kim https://example.org/license",
            "[URL] https://example.org/license",
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32, iban GB82WEST12345698765433",
            "IBAN: [IBAN], iban GB82WEST12345698765433",
        ),
        (
            "Account no. 12-345678, on account 12",
            "Account no. [ACCOUNT], on account 12",
        ),
        ("SSN 219-09-9999, ssn 000-12-3456", "SSN [SSN], ssn 000-12-3456"),
        (
            'api_token = "abc123def456", a token = "of thanks"',
            'api_token = "[SECRET]", a token = "of thanks"',
        ),
    ],
)
def test_redaction_boundaries_and_validation(text, redacted):
    assert SCANNER.redact(text) == redacted


def test_handles_edge_case_rows(spark):
    long_text = "1" * 100_000 + ".1.1.1 " + "a" * 100_000 + "@b.example"
    rows = [
        *corpus.build_edge_case_rows(),
        (None, "a@b.example"),
        (1, "1.2.3.4"),
        (1, "1.2.3.4"),
        (2, long_text),
    ]
    docs = documents(spark, rows)
    spans = find_personal_data(docs).selectExpr("doc_id", "inline(personal_data)")
    assert to_multiset(spans) == to_multiset(
        [
            (None, "email", 0, 11),
            *[(1, "ip", 0, 7)] * 2,
            (2, "email", 100_007, len(long_text)),
        ]
    )
    assert to_multiset(redact_personal_data(docs).filter("doc_id > 2")) == to_multiset(
        corpus.build_edge_case_rows()
    )
    assert find_personal_data(docs.limit(0)).collect() == []
    corpus.assert_conflicting_columns_preserved(
        find_personal_data(corpus.with_clashing_columns(docs))
    )


def test_report_matches_brute_force(spark, small_dir):
    texts = {
        row.doc_id: row.text
        for row in queries.read_table(spark, small_dir, "documents").collect()
    }
    report = queries.personal_data_spans(spark, small_dir).collect()
    assert len(report) == len(texts) and any(row.n_email for row in report)
    for row in report:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = (
            sum(span[0] == pii_type for span in spans) for pii_type in PII_PATTERNS
        )
        assert row[1:6] == (*counts, corpus.sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row.spans.split(","))
