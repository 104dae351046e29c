"""Test PII detection and masking. All names, addresses, numbers and credentials are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tests.helpers import get_physical_plan
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_table_rows,
)
from wordtide.functions.expressions import create_local_df
from wordtide.llm import label_model, queries
from wordtide.llm.pii import SpanClassifier, find_personal_data, mask_personal_data


def extract_digits(span):
    return [int(digit) for digit in re.findall("[0-9]", span)]


def passes_luhn(span):
    doubled = [
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(span)[::-1])
    ]
    return 12 <= len(doubled) <= 19 and sum(doubled) % 10 == 0


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_pii_spans(spark, texts):
    return collect_by_id(find_personal_data(documents(spark, texts)), "pii_spans")


def test_base_spans_are_leftmost_valid_matches(spark):
    rng = random.Random(0)
    fragments = [
        *"a.@+-_ (😀\n",
        "b.c",
        "1",
        "07",
        "256",
        "0000000000255",
        "1.2.3",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "😀 +1 (555) 010-9999.",
    ]
    detected = [
        [span[:3] for span in spans if span.base]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert detected == list(map(base_spans, texts))
    assert {span[2] for spans in detected for span in spans} == BASE_PII_RULES.keys()


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(spark):
    runs = [
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "7" * 200_000,
        "x@" + "y." * 50_000 + "z",
    ]
    detected = collect_pii_spans(spark, [*runs, "é a@b.org " * 5000])
    assert list(map(len, detected)) == [0, 0, 0, 1, 5000]
    assert [span.start for span in detected[-1]] == list(range(2, 50_000, 10))


def test_masks_long_text_with_many_spans(spark):
    masked = mask_personal_data(documents(spark, ["a@b.org\ufeff😀 " * 20_000]))
    assert collect_by_id(masked, "text") == ["[EMAIL]\ufeff😀 " * 20_000]


def test_weak_supervision_extends_base_patterns_without_false_positives(spark):
    cases = {
        "write to jo [at] example [dot] org today": "write to [EMAIL] today",
        "call me on (555) 010-4477 soon": "call me on [PHONE] soon",
        "from 8.8.4.4 4111111111111111 paid": "from [IP] [CARD] paid",
        "ssn: 123-45-6789.": "ssn: [SSN].",
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "she lives at 12 Linden Street, upstairs": "she lives at [ADDRESS], upstairs",
        "we met Maria Quonsett and Dr. Zebulon Frake": "we met [NAME] and Dr. [NAME]",
        'token = "0a1b2c3d4e5f60718293a4b5"': 'token = "[CREDENTIAL]"',
        "😀 x@1.2.3.4, +1 (555) 010-9999": "😀 [EMAIL], [PHONE]",
    }
    clean_texts = [
        "the General Public License, version 3",
        "Loud Loud Loud noises near Purple Mountain",
        "order 1234567890123456 of 2024-01-15, build 10.400.3.1",
        "parcel 4111111111111112 by the Charles River at 12:30:45",
        "a 2 counterrevolutionaries",
        None,
    ]
    masked = mask_personal_data(documents(spark, [*cases, *clean_texts]))
    assert collect_by_id(masked, "text") == [*cases.values(), *clean_texts]


def test_classifier_learns_context_not_covered_by_labeling_functions(spark):
    surnames = random_text(0, 80).title().split()
    texts = [f"countersigned Maria {name}" for name in surnames]
    texts += [f"visit Lake {name}" for name in surnames]
    detected = collect_pii_spans(
        spark, [*texts, "countersigned Zebulon Frake", "visit Zebulon Frake"]
    )
    assert list(map(len, detected)) == [1] * 80 + [0] * 80 + [1, 0]


def test_precision_and_recall_per_pii_type_with_hard_negatives(spark):
    rng = random.Random(0)

    def fill_digits(template):
        return re.sub("#", lambda _: rng.choice("123456789"), template)

    def make_card_number(is_valid):
        candidates = iter(lambda: fill_digits("4### #### #### ####"), None)
        return next(
            candidate for candidate in candidates if passes_luhn(candidate) == is_valid
        )

    case_specs = [
        ("card", "paid with", lambda: make_card_number(True)),
        (None, "paid with", lambda: make_card_number(False)),
        ("phone", "call", lambda: fill_digits("(555) 01#-####")),
        ("ip", "seen at", lambda: fill_digits("2001:db8:##a::#f")),
        (None, "seen at", lambda: fill_digits("1#:2#:3#")),
        ("ssn", "ssn", lambda: fill_digits("1##-##-####")),
        ("email", "ask", lambda: fill_digits("jo## [at] example [dot] org")),
        ("name", "with", lambda: f"Maria {random_text(rng.random(), 1).title()}"),
        (None, "near the", lambda: f"{random_text(rng.random(), 1).title()} Valley"),
    ]
    cases = [
        (kind, prefix, make_value()) for kind, prefix, make_value in case_specs * 40
    ]
    detected = collect_pii_spans(
        spark, [f"{prefix} {value} today" for _, prefix, value in cases]
    )
    true_positives = Counter()
    detected_counts = Counter(span.kind for spans in detected for span in spans)
    for (kind, prefix, value), spans in zip(cases, detected):
        true_positives[kind] += (
            len(prefix) + 1,
            len(prefix) + 1 + len(value),
            kind,
        ) in [s[:3] for s in spans]
    for kind in {kind for kind, _, _ in case_specs if kind} | detected_counts.keys():
        assert true_positives[kind] >= 0.95 * max(40, detected_counts[kind]), kind


def test_large_gazetteer_adds_and_excludes_names(spark):
    entries = [
        ("name", word, True)
        for word in ["KWAME", None, *random_text(0, 20_000).split()]
    ]
    schema = "kind string, word string, is_personal boolean"
    gazetteer = create_local_df(spark, [*entries, ("name", "Tower", False)], schema)
    docs = documents(
        spark, ["we met Kwame Frake", "under Maria Tower", "with Zebulon Frake"]
    )
    classifier = SpanClassifier.fit(docs, gazetteer=gazetteer)
    masked = collect_by_id(mask_personal_data(docs, classifier=classifier), "text")
    assert masked == ["we met [NAME]", "under Maria Tower", "with Zebulon Frake"]
    with pytest.raises(ValueError, match="Unknown kinds in the gazetteer: pet"):
        SpanClassifier.fit(
            docs, gazetteer=create_local_df(spark, [("pet", "rex", True)], schema)
        )


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated = label_model.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(accuracies, abs=0.02)
    predictions = np.sign(label_model.compute_soft_labels(votes, estimated) - 0.5)
    assert (predictions == true_labels[:, 0]).mean() > (
        np.sign(votes.sum(axis=1)) == true_labels[:, 0]
    ).mean()


def test_corpus_report_matches_reference_without_shuffle_or_python_udfs(
    spark, corpus_dir
):
    report = queries.personal_data(spark, corpus_dir)
    assert not re.search("Exchange|Python", get_physical_plan(report))
    rows = collect_by_id(report, "n_email", "n_phone", "base_sha256", "spans")
    for doc, (n_email, n_phone, digest, spans) in zip(
        read_table_rows(corpus_dir), rows, strict=True
    ):
        expected_spans = [
            f"{kind}:{start}:{end}" for start, end, kind in base_spans(doc["text"])
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert (n_email, n_phone) == tuple(
            map("".join(expected_spans).count, ("email", "phone"))
        )
        assert set(expected_spans) <= set(spans.split(","))
        assert not spans or re.search("[0-9]", doc["text"])
