"""Tests for secret detection and redaction. All credentials in this module are fake."""

import hashlib
import math
import re
import string

import pytest

from syncframe.llm.grammar import infer_automaton
from syncframe.llm.queries import secret_spans
from syncframe.llm.secret_scan import (
    TOKEN_LAYOUTS,
    find_secrets,
    fit_secret_model,
    fit_to_corpus,
    redact_secrets,
)
from tests.llm.texts import (
    TextGenerator,
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_documents,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def make_fake_secret(generator, prefix, alphabet, size):
    return prefix + "".join(generator.choices(alphabet, k=size))


def make_internal_key(generator):
    return make_fake_secret(generator, "acme-", string.digits, 6) + make_fake_secret(
        generator, "_", "GHJKMNPQ", 12
    )


def test_state_merging_yields_small_automaton_that_recognizes_format():
    generator = TextGenerator(1)
    automaton = infer_automaton([make_internal_key(generator) for _ in range(300)])
    assert len(automaton.arcs) < 40
    for arcs in automaton.arcs:
        assert sum(2**log_prob for log_prob, _ in arcs.values()) == pytest.approx(1)
    assert (
        sum(
            automaton.log_likelihood(make_internal_key(generator)) > -75
            for _ in range(200)
        )
        >= 196
    )
    for invalid_key in (
        "acme-GHJKMN_123456789012",
        "acne-123456_GHJKMNPQGHJK",
        "acme-",
        "",
    ):
        assert automaton.log_likelihood(invalid_key) == -math.inf


def test_detects_unseen_credentials_by_format_and_ignores_ordinary_words(spark):
    generator = TextGenerator(2)
    labelled = [
        (n, f"{generator.text(5)} api_key: {make_internal_key(generator)}")
        for n in range(100)
    ]
    positives = [
        (name, make_fake_secret(generator, *layout))
        for name, *layout in TOKEN_LAYOUTS * 10
    ]
    positives += [("apikey", make_internal_key(generator)) for _ in range(20)]
    negatives = [
        make_fake_secret(generator, "", "etaoinshrdlu_-/", 16 + n % 30)
        for n in range(500)
    ]
    negatives += [
        "internationalization",
        "ASIAN-PACIFIC-REGION",
        "npm_" + "config_registry_a_" * 2,
    ]
    texts = [value for _, value in positives] + negatives
    docs = make_documents_df(
        spark, labelled + [(1000 + n, f"é {text}.") for n, text in enumerate(texts)]
    )
    secrets_by_doc = dict(
        find_secrets(docs, fit_to_corpus(docs))["doc_id", "secrets"].collect()
    )

    spans = [[span[:3] for span in secrets_by_doc[1000 + n]] for n in range(len(texts))]
    expected_spans = [
        [(f"format_{name}", 2, 2 + len(value))] for name, value in positives
    ]
    assert sum(
        actual == expected for actual, expected in zip(spans, expected_spans)
    ) >= 0.97 * len(positives)
    assert not any(spans[len(positives) :])


def test_redacts_path_embedded_dotted_and_variable_length_credentials(spark):
    generator = TextGenerator(5)
    alphabet = string.ascii_letters + string.digits
    short_secrets = [
        make_fake_secret(generator, "pw-", string.digits, 10) for _ in range(101)
    ]
    dotted_secrets = [
        make_fake_secret(generator, "hv.s.", string.digits, 18) + "=="
        for _ in range(101)
    ]
    labelled = [
        f"password: {password} secret: {secret}"
        for password, secret in zip(short_secrets[1:], dotted_secrets[1:])
    ]
    cases = [
        (
            "https://git.example.org/hooks/{}/events.json",
            make_fake_secret(generator, "ghp_", alphabet, 36),
        ),
        ("pay with {}.", make_fake_secret(generator, "sk_live_", alphabet, 99)),
        ("use {} today", short_secrets[0]),
        ("it is {}.", dotted_secrets[0]),
        ("example.org/vault/{}/open", dotted_secrets[0]),
    ]
    negatives = [
        "https://git.example.org/hooks/documentation/events.json",
        "internationalization.",
    ]
    texts = [template.format(value) for template, value in cases] + negatives
    docs = make_documents_df(spark, list(enumerate(texts + labelled)))
    redacted = dict(
        redact_secrets(docs, fit_to_corpus(docs))["doc_id", "text"].collect()
    )
    expected = [template.format("[SECRET]") for template, _ in cases] + negatives
    assert [redacted[n] for n in range(len(texts))] == expected


def test_rule_spans_match_reference_regexes(spark, tmp_path):
    generator = TextGenerator(3)
    fragments = [
        "Token",
        "PASSWD",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        " = ",
        ":",
        '"',
        " ",
    ]
    fragments += ["AKIA", "ABCDEFG", "0123456", "deadbeef", "🙂", "\n", "token=", "-"]
    rows = [
        (n, "".join(generator.choices(fragments, k=40))) for n in range(400)
    ] + make_edge_case_documents()
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def make_expected_row(doc_id, text):
        spans = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_RULES
            )
            for match in pattern.finditer(text or "")
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(span for *_, span in sorted(spans))
        counts = (serialized.count(kind) for kind, *_ in REFERENCE_RULES)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    def drop_format_spans(spans):
        return ",".join(
            span for span in spans.split(",") if not span.startswith("format_")
        )

    result = [
        (*row[:-1], drop_format_spans(row.spans))
        for row in secret_spans(spark, str(tmp_path)).collect()
    ]
    assert to_sorted_tuples(result) == to_sorted_tuples(
        make_expected_row(*row) for row in rows
    )
    assert all(any(row[column] for row in result) for column in (1, 2, 3))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    docs = make_documents_df(spark, [(1, '🙂 Token = "0123456789abcdef"')])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    [row] = secret_spans(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:27,hex:11:27"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    github_token = make_fake_secret(TextGenerator(4), "ghp_", string.ascii_letters, 36)
    rows = [
        (1, f'🙂 token = "{"ab12" * 10}" and {github_token}, too'),
        *make_edge_case_documents(100),
    ]
    docs = make_documents_df(spark, rows)
    result = redact_secrets(docs, fit_to_corpus(docs))
    assert result.columns == docs.columns
    redacted_row = (1, '🙂 token = "[SECRET]" and [SECRET], too')
    assert to_sorted_tuples(result["doc_id", "text"].collect()) == to_sorted_tuples(
        [redacted_row, *rows[1:]]
    )


def test_empty_tables_and_too_few_examples(spark):
    examples = [("a", "x" * 20), (None, "y" * 20), ("a", None)] * 30
    docs = make_documents_df(spark, [])
    model = fit_secret_model(
        spark.createDataFrame(examples, "format string, value string"), docs
    )
    assert model.formats == []
    assert find_secrets(docs, model).collect() == []
