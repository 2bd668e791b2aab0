"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm import queries
from barwright.llm.pii import estimate_reliabilities, fit_span_classifier
from barwright.llm.pii_labelers import BASE_KINDS, LEARNED_KINDS, find_candidates
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, random_prose
from tests.support import collect_sorted_rows

PII_EXAMPLES = {
    "Write to Maria Schmidt today.": ("name", "Maria Schmidt"),
    "Dear Robert Okonkwo, welcome.": ("name", "Robert Okonkwo"),
    "Ask Dr. Zyxel about it.": ("name", "Zyxel"),
    "Please call (212) 555-0142 soon.": ("local_phone", "(212) 555-0142"),
    "Mail jo [at] example [dot] org now.": (
        "spelled_email",
        "jo [at] example [dot] org",
    ),
    "From host 2001:db8::8a2e:370 again.": ("ipv6", "2001:db8::8a2e:370"),
    "Her amex 3782 822463 10005 expired.": ("other_card", "3782 822463 10005"),
    "Pay to DE89 3704 0044 0532 0130 00 by May.": (
        "iban",
        "DE89 3704 0044 0532 0130 00",
    ),
    "The SSN is 078-05-1120.": ("national_id", "078-05-1120"),
    "He lives at 12 Maple Grove Avenue now.": (
        "street_address",
        "12 Maple Grove Avenue",
    ),
    "She was born on 1984-03-09 here.": ("birth_date", "1984-03-09"),
    'Set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" first.': (
        "secret",
        "0a1b2c3d4e5f60718293a4b5c6d7e8f9",
    ),
}
NON_PII_EXAMPLES = [
    "Licensed under the Apache License, Version 2.0.",
    "The Blue Ocean report was published on 2017-02-01.",
    "See commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 and order 1234567890.",
    "It rose from 1200.50 to 10 000 in the years 1990-2010.",
]


def reference_base_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FUZZ_FRAGMENTS = [
    *"0129.-+@_ (é𝐙a٣",
    "255",
    "256",
    "0001",
    "1.2.3",
    "a@b.c",
    "+49 30",
    "4111 1111 1111 1111",
    "00000000",
]


@settings(max_examples=1_500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_candidates(text) if span.kind in BASE_KINDS
    ] == reference_base_spans(text)


def assert_prefilter_preserves_matches(text: str) -> None:
    assert [
        span[:3] for span in find_candidates(text) if span.kind in LEARNED_KINDS
    ] == [
        (name, *match.span())
        for name, kind in LEARNED_KINDS.items()
        for match in regex.finditer(kind.pattern, text, overlapped=name == "name")
    ]


RARE_PII_FORMATS = [
    "fe80::a6db:e0ff:fe98:e946",
    "2001:db8::FF00:abcd",
    "john at example.com",
    "Frau. Zyxel",
    "Արամ Պետրոս",
]
PII_FORMAT_FRAGMENTS = [
    *" .:-1ſİK",
    "::",
    "fe",
    "Ab",
    "Ẩn",
    "𐐀𐐨",
    "Herr",
    "Dr",
    "Ms",
    " at ",
    "(AT)",
    " dot ",
    "[dot]",
    "org",
]


@pytest.mark.parametrize(
    "text", [*RARE_PII_FORMATS, *(value for _, value in PII_EXAMPLES.values())]
)
def test_prefilter_accepts_all_pii_formats(text):
    assert_prefilter_preserves_matches(text)


@settings(max_examples=1_500, deadline=None, database=None)
@given(st.lists(st.sampled_from(PII_FORMAT_FRAGMENTS), max_size=8).map("".join))
def test_prefilter_does_not_change_candidates(text):
    assert_prefilter_preserves_matches(text)


def test_secrets_of_any_length_are_redacted(spark):
    docs = create_documents_df(
        spark,
        [f"token=ghp_{'x' * (length - 5)}7 ends" for length in (200, 201, 50_000)],
    )
    assert (
        collect_sorted_rows(fit_span_classifier(docs).redact(docs), "text")
        == [("token=[SECRET] ends",)] * 3
    )


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "1 ", "a.", "A", "Aa", "+1", "a-", "1:"]
)
def test_repetitive_input_does_not_take_quadratic_time(piece):
    start_time = time.process_time()
    list(find_candidates(piece * 100_000 + " @ [at] +1 Ab Cd"))
    assert time.process_time() - start_time < 10


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    labels = np.where(rng.random(40_000) < 0.2, 1, -1)[:, None]
    votes = np.where(rng.random((40_000, 5)) < true_reliabilities, labels, -labels) * (
        rng.random((40_000, 5)) < 0.6
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.02)


def test_detects_learned_kinds_without_false_positives(spark):
    texts = [
        *PII_EXAMPLES,
        *NON_PII_EXAMPLES,
        random_prose(random.Random(1), 60_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = create_documents_df(spark, texts, (0, texts[0]))
    rows = fit_span_classifier(docs).find(docs).collect()
    assert len(rows) == len(texts) + 1
    for doc_id, spans in rows:
        text = texts[doc_id]
        expected = [PII_EXAMPLES[text]] if text in PII_EXAMPLES else []
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_classifier_learns_context_not_covered_by_labelers(spark):
    texts = [f"Our hotline {200 + n}-555-{1000 + n} is open." for n in range(60)]
    texts += [f"The batch {200 + n} 555 {1000 + n} has left." for n in range(60)]
    texts = [
        f"{random_prose(random.Random(seed), 3)} {text}"
        for seed, text in enumerate(texts)
    ]
    classifier = fit_span_classifier(create_documents_df(spark, texts))
    assert [span[:3] for span in classifier.spans_in("Our hotline 2125550142")] == [
        ("local_phone", 12, 22)
    ]
    assert classifier.spans_in("The batch 2125550142") == []


def test_redacts_adjacent_and_nested_spans(spark):
    texts = [
        "+1 (212) 555-0142 10.0.0.7 4111111111111111 and 4111111111111112",
        "token=ab4111111111111111cd",
    ]
    docs = create_documents_df(spark, texts)
    assert collect_sorted_rows(
        fit_span_classifier(docs).redact(docs), "doc_id", "text"
    ) == [
        (0, "[LOCAL_PHONE] [IP] [OTHER_CARD] and 4111111111111112"),
        (1, "token=[SECRET]"),
    ]


def test_redaction_changes_only_pii_spans(spark):
    docs = create_documents_df(
        spark,
        ["𝐙 a@example.com, 10.0.0.1@example.org!", None, ""],
        (None, "+49 30 5550142"),
    )
    redacted_df = fit_span_classifier(create_documents_df(spark, [])).redact(docs)
    assert redacted_df.columns == docs.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (None, "[PHONE]"),
        (0, "𝐙 [EMAIL], [EMAIL]!"),
        (1, None),
        (2, ""),
    ]


def test_query_lists_spans_by_kind_and_hashes_base_spans(spark, tmp_path):
    texts = ["𝐙 1.2.3.4 a@b.co SSN 078-05-1120", None]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "email:10:16,ip:2:9"
    assert collect_sorted_rows(queries.personal_data_spans(spark, str(tmp_path))) == [
        (
            0,
            1,
            1,
            0,
            0,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},national_id:21:32",
        ),
        (1, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
