"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starloom.llm.pii import (
    estimate_reliabilities,
    fit_span_classifier,
    redact_documents,
)
from starloom.llm.pii_labelers import FINDERS
from starloom.llm.queries import personal_data
from tests.comparing import rows_of
from tests.llm.builders import make_documents_df, read_sample_rows
from tests.plans import assert_scalable, get_query_plan

TEST_CARD_NUMBER = "4111111111111111"


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_on_sample_data(spark, sample_dir):
    input_dir = sample_dir / "sf0.01"
    texts = dict(read_sample_rows(input_dir, "documents", "doc_id", "text"))
    result_df = personal_data(spark, str(input_dir))
    for doc_id, *counts, digest, spans in rows_of(result_df):
        expected = reference_spans(text := texts.pop(doc_id))
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == pii_type for span in expected)
            for pii_type in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert not spans or re.search("[0-9]", text)
    assert not texts
    assert_scalable(result_df)
    assert "Exchange" not in get_query_plan(result_df)


def test_base_spans_match_reference_on_random_fragments(spark):
    fragments = [
        *"0129@.-+ ()_a\né🧶",
        "255",
        "256",
        "007",
        "1.2.3",
        "a@b.c",
        "+1 (555) 010",
        TEST_CARD_NUMBER,
        "0000 0000",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    docs_df = make_documents_df(spark, enumerate(texts))
    for doc_id, spans in docs_df.select(
        "doc_id", fit_span_classifier(docs_df).spans(col("text"))
    ).collect():
        assert [
            (span.kind, span.start, span.end) for span in spans if span.base
        ] == reference_spans(texts[doc_id])


REDACTIONS = {
    "🧶 Write to ada@mail.test or +44 20 7946 0958.": "🧶 Write to [EMAIL] or [PHONE].",
    "Yesterday Mary Loomis met Dr. Odo Warp.": "Yesterday [NAME] met Dr. [NAME].",
    "Dear Odo Warp, call (212) 555-0147 today": "Dear [NAME], call [PHONE] today",
    "reach ada [at] mail [dot] test": "reach [EMAIL]",
    "born on 1980-02-29, SSN 078-05-1120, lives at 12 Loom Lane": "born on [BIRTHDAY], SSN [SSN], lives at [ADDRESS]",
    f"two cards {TEST_CARD_NUMBER} 5555555555554444": "two cards [CARD] [CARD]",
    "overlap +1 212 555 0147@mail.test end": "overlap [PHONE][EMAIL] end",
    f"within x{TEST_CARD_NUMBER}@mail.test end": "within [EMAIL] end",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "released on 2020-01-01 by George Washington University",
    "order 4111111111111112 and ticket 212-555-0147",
    "from 999.1.1.1 in 12 Angry Weavers",
]


def test_classifier_redacts_pii_missed_by_base_rules_without_false_positives(spark):
    texts = [*REDACTIONS, *NON_PII_TEXTS]
    redacted_df = redact_documents(make_documents_df(spark, enumerate(texts)))
    assert [text for _, text in rows_of(redacted_df, "doc_id", "text")] == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]


def test_handles_edge_case_rows_and_very_long_texts(spark):
    pathological_texts = [
        "a" * 300_000 + "@",
        "1 " * 150_000,
        "+1" + " " * 300_000,
        "7" * 300_000,
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.test"),
        (3, "a@b.test"),
        (3, "a@b.test"),
        (4, "é a@b.test " * 20_000),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (5, "a@b" + ".c" * 100_000), *enumerate(pathological_texts, 6)]
    )
    docs_df = docs_df.withColumn("n_chars", lit(0)).repartition(4)
    redacted_df = redact_documents(docs_df)
    expected = [
        (None, "[EMAIL]"),
        (1, None),
        (2, ""),
        (3, "[EMAIL]"),
        (3, "[EMAIL]"),
        (4, "é [EMAIL] " * 20_000),
    ]
    assert rows_of(redacted_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text) if "[EMAIL]" in (text or "") else 0)
        for doc_id, text in (
            *expected,
            (5, "[EMAIL]"),
            *enumerate(pathological_texts, 6),
        )
    ]
    assert get_query_plan(redacted_df).count("regexp_extract_all") == len(FINDERS)
    assert redacted_df.columns == docs_df.columns


def test_handles_empty_input(spark):
    assert redact_documents(make_documents_df(spark, [])).collect() == []


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        labels
        * np.where(rng.random((50_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((50_000, 4)) < 0.7)
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.02)
