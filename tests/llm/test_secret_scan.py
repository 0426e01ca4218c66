"""Test the fixed secret-detection rules, and evaluate inferred formats on held-out credentials."""

import hashlib
import math
import random
import string
from itertools import product

import pytest

from fleetgrid.llm.automata import Automaton
from fleetgrid.llm.jobs import secrets_report
from fleetgrid.llm.secret_scan import extract_credentials, infer_formats, scan_secrets
from tests.llm.support import (
    to_multiset,
    corpus,
    make_edge_case_documents,
    make_minimal_corpus,
    generate_text,
    with_conflicting_columns,
)

# These formats and all credentials below are synthetic test data.
SECRET_FORMATS = {
    "service": [("svc_", 0), (string.ascii_letters + string.digits, 30)],
    "licence": [
        ("LIC-", 0),
        (string.digits, 6),
        ("-", 0),
        (string.ascii_uppercase + string.digits, 12),
    ],
}


def make_fake_secret(label, seed):
    rng = random.Random(f"{label}{seed}")
    return "".join(
        "".join(rng.choices(part, k=count)) if count else part
        for part, count in SECRET_FORMATS[label]
    )


@pytest.fixture(scope="module")
def formats(spark):
    examples = [
        (label, make_fake_secret(label, seed))
        for label in SECRET_FORMATS
        for seed in range(400)
    ]
    examples += [
        (None, make_fake_secret("service", 0)),
        ("service", None),
        ("short", "abc"),
        examples[0],
    ]
    credentials_df = with_conflicting_columns(
        spark.createDataFrame(examples, "label string, value string")
    )
    return infer_formats(credentials_df, corpus(spark, make_edge_case_documents()))


def test_state_merging_yields_compact_automaton_and_preserves_prefix():
    automaton = Automaton.infer(
        make_fake_secret("licence", seed) for seed in range(400)
    )
    held_out = make_fake_secret("licence", -1)
    assert len(automaton.steps) < 30
    assert automaton.log_likelihood(held_out) > -70
    for invalid_secret in (
        "LIX" + held_out[3:],
        held_out[4:],
        held_out.lower(),
        held_out[:8],
    ):
        assert automaton.log_likelihood(invalid_secret) == -math.inf


def test_automaton_learns_loop_and_probabilities_sum_to_one():
    automaton = Automaton.infer(["+", "/", "+/", "/+", "++"])
    texts = (
        "".join(text) for length in range(17) for text in product("+/", repeat=length)
    )
    assert sum(
        math.exp(automaton.log_likelihood(text)) for text in texts
    ) == pytest.approx(1, abs=0.001)
    assert automaton.log_likelihood("+//+") > -math.inf


def test_detects_held_out_credentials_without_false_positives(spark, formats):
    secrets = [
        (label, make_fake_secret(label, -seed))
        for label in SECRET_FORMATS
        for seed in range(1, 101)
    ]
    non_secrets = "internationalisation getElementsByTagName some-long-file_name 4000123412341234 svc_configuration_manager"
    documents = [
        (n, f"😀 {secret}. {non_secrets} {generate_text(n, 200)}")
        for n, (_, secret) in enumerate(secrets)
    ]
    scan_results = scan_secrets(corpus(spark, documents), formats).collect()
    actual = {
        (row.doc_id, f.label, f.start, f.end)
        for row in scan_results
        for f in row.findings
        if f.kind == "format"
    }
    expected = {
        (n, label, 2, 2 + len(secret)) for n, (label, secret) in enumerate(secrets)
    }
    assert actual <= expected
    assert len(actual) >= 0.97 * len(expected)


def test_edge_case_rows(spark, formats):
    long_text = generate_text("filler", 100_000)
    documents = [
        *make_edge_case_documents(),
        *[(None, f"{long_text} {make_fake_secret('service', -1)}")] * 2,
    ]
    actual = (
        scan_secrets(corpus(spark, documents), formats)
        .selectExpr("doc_id", "findings.start")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        [
            *((doc_id, []) for doc_id, _ in make_edge_case_documents()),
            *[(None, [len(long_text) + 1])] * 2,
        ]
    )


def test_empty_table(spark):
    df = corpus(spark, [])
    assert scan_secrets(df, infer_formats(extract_credentials(df), df)).collect() == []


def test_infer_formats_respects_max_examples(spark):
    examples = [(str(seed), make_fake_secret("service", seed)) for seed in range(9)]
    credentials_df = spark.createDataFrame(examples, "label string, value string")
    assert (
        len(infer_formats(credentials_df, corpus(spark, []), max_examples=4).automata)
        == 4
    )


def test_secrets_report_lists_fixed_rule_matches(spark, tmp_path):
    # Texts with fake secrets, mapped to the spans the fixed rules should match.
    cases = {
        None: "",
        "é😀 API_KEY\" = '0123456789abcdef'": "assign:3:31,hex:15:31",
        "token:AKIA0123456789ABCD": "assign:0:24,access:6:24",
        "AKIA0123456789ABC 0123456789abcde passwd=elevenchars": "",
        "password=token =twelve.chars": "",
        "\u017fecret=twelve.chars to\u212aen=twelve.chars secret\t=twelve.chars": "",
        "G0123456789abcdef0G mysecret : twelve.chars": "hex:1:18,assign:22:43",
    }
    make_minimal_corpus(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for row, expected_spans in zip(
        sorted(secrets_report(spark, str(tmp_path)).collect()),
        cases.values(),
        strict=True,
    ):
        assert row[1:4] == tuple(
            expected_spans.count(kind) for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("format")
            )
            == expected_spans
        )
