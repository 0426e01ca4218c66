"""Detect credentials in text using three regex rules and likelihood scoring of formats inferred from examples."""

import re
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    regexp_extract_all,
    xxhash64,
)

from fleetgrid.llm.arrays import Texts, slice_batches
from fleetgrid.llm.automata import Automaton
from fleetgrid.llm.corpus import declared, replace_invalid_utf8, spread
from fleetgrid.operators.skew import with_group_totals
from fleetgrid.sources.scratch import stage


@dataclass(frozen=True)
class SecretRule:
    """A regex rule reporting leftmost non-overlapping matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
        """Yield the row index and match of each finding. Rows are prefiltered with Arrow's faster regex engine."""
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.pattern)
        ).to_pylist():
            matches = re.finditer(self.pattern, texts[row].as_py(), re.ASCII)
            yield from (
                (row, match)
                for match in matches
                if len(match[self.group]) >= self.min_length
            )


# Match assignments to credential-like names, AWS access key ids, and long hex strings.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)

# The ``kind`` reported for findings that match an inferred format.
FORMAT_KIND = "format"

# A bare hex string is just as likely to be a checksum, so the hex rule is not used to label credentials.
_LABELLING_RULES = RULES[:2]

_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
_MAX_EXAMPLE_LENGTH = 256

# Background model prior: a letter or digit usually follows a character of the same class.
_COMMON_BIGRAM_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_RARE_BIGRAM_PSEUDOCOUNT = 0.01

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
_FINDINGS_SCHEMA = "doc_id bigint, findings array<struct<kind: string, start: bigint, end: bigint, label: string, score: double>>"


@dataclass(frozen=True)
class CredentialFormats:
    """One automaton per label, plus a background model of byte bigram log-probabilities in ordinary text."""

    automata: Mapping[str, Automaton]
    background: np.ndarray

    def best(self, token: str) -> tuple[float, str | None]:
        """Return the log-odds of the token's most likely format against the background model, and its label."""
        best_likelihood, best_label = -np.inf, None
        for label, automaton in self.automata.items():
            if (likelihood := automaton.log_likelihood(token)) > best_likelihood:
                best_likelihood, best_label = likelihood, label
        if best_label is None:
            return best_likelihood, None
        padded = np.frombuffer(f" {token} ".encode(), np.uint8)
        return (
            best_likelihood - float(self.background[padded[:-1], padded[1:]].sum()),
            best_label,
        )


def infer_formats(
    credentials: DataFrame, documents: DataFrame, max_examples: int = 2000
) -> CredentialFormats:
    """Infer formats from ``credentials`` (``label``, ``value``) and fit the background model on all ``documents``.

    Samples at most ``max_examples`` distinct credentials of up to 256 characters, roughly balanced across
    labels. Rows containing a null are skipped.
    """
    tokens = explode(
        regexp_extract_all("value", lit(_CANDIDATE_PATTERN.pattern), 0)
    ).alias("value")
    examples_df = (
        declared(credentials, "label string, value string")
        .dropna()
        .select("label", tokens)
    )
    distinct_df = stage(
        examples_df.filter(length("value") <= _MAX_EXAMPLE_LENGTH).distinct()
    ).frame
    sample_rank = col("peers") * (xxhash64("value") / 2.0**64 + 0.5)
    sample_df = (
        with_group_totals(distinct_df, ["label"], peers=count("*"))
        .orderBy(sample_rank, "label")
        .limit(max_examples)
    )
    by_label = sorted(sample_df.groupBy("label").agg(collect_list("value")).collect())
    return CredentialFormats(
        {label: Automaton.infer(values) for label, values in by_label},
        _fit_background_model(documents),
    )


def extract_credentials(documents: DataFrame) -> DataFrame:
    """Extract each high-confidence rule match as ``value``, with the assigned name or the rule kind as ``label``."""
    return replace_invalid_utf8(declared(documents, "text string")).mapInArrow(
        _extract_credential_batches, "label string, value string"
    )


def scan_secrets(
    documents: DataFrame, formats: CredentialFormats, min_log_odds: float = 10.0
) -> DataFrame:
    """Scan documents for secrets, returning ``doc_id`` and ``findings`` for each input row.

    A finding has a ``kind``, and ``start`` and exclusive ``end`` offsets in code points. Findings are sorted by
    start, then in ``RULES`` order, with format findings last. Every run of 12 or more valid credential characters
    is scored. A run scoring at least ``min_log_odds`` is reported with kind ``format`` and its ``label`` and
    ``score``, even if a rule also matches it.

    Null and empty texts have no findings, and long texts are not truncated. Ties between formats go to the first
    label. Rows are scanned independently, so null ids and duplicate rows pass through. Other columns are
    ignored, and empty input produces no rows. If there are no formats, only the rules apply.
    Invalid UTF-8 bytes are replaced with U+FFFD, and offsets refer to the text after replacement.
    """
    return replace_invalid_utf8(spread(declared(documents))).mapInArrow(
        partial(_scan_batches, formats, min_log_odds), _FINDINGS_SCHEMA
    )


def _extract_credential_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rule in _LABELLING_RULES:
            if matches := [match for _, match in rule.matches(batch["text"])]:
                labels = [
                    match[1].lower() if rule.group else rule.kind for match in matches
                ]
                yield pa.record_batch(
                    {"label": labels, "value": [match[rule.group] for match in matches]}
                )


def _fit_background_model(documents: DataFrame) -> np.ndarray:
    pair_counts_df = declared(documents, "text string").mapInArrow(
        _count_byte_pairs, "pair bigint, count bigint"
    )
    pairs, totals = (
        column.to_numpy()
        for column in pair_counts_df.groupBy("pair").sum("count").toArrow()
    )
    counts = np.full((256, 256), _RARE_BIGRAM_PSEUDOCOUNT)
    for char_class in _COMMON_BIGRAM_CLASSES:
        counts[np.ix_(list(char_class.encode()), list(char_class.encode()))] = 1
    counts[np.divmod(pairs, 256)] += totals
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def _count_byte_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(256 * 256, np.int64)
    for batch in slice_batches(batches):
        texts = Texts.of(batch["text"])
        pairs = np.ndarray(texts.ends[-1], ">u2", texts.data, strides=(1,))
        boundary_indices = np.append(texts.ends - 1, texts.ends[:-1])
        counts += np.bincount(
            np.delete(pairs, boundary_indices[boundary_indices >= 0]),
            minlength=len(counts),
        )
    yield pa.record_batch({"pair": np.flatnonzero(counts), "count": counts[counts > 0]})


def _scan_batches(
    formats: CredentialFormats, least: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        findings = [[] for _ in range(len(batch))]
        for rule in RULES:
            for row, match in rule.matches(batch["text"]):
                findings[row].append((rule.kind, *match.span(), None, None))
        for row_findings, text in zip(findings, batch["text"].to_pylist()):
            for match in _CANDIDATE_PATTERN.finditer(text or ""):
                score, label = formats.best(match[0])
                if score >= least:
                    row_findings.append((FORMAT_KIND, *match.span(), label, score))
            row_findings.sort(key=lambda finding: finding[1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "findings": pa.array(findings, pa.list_(_FINDING_TYPE)),
            }
        )
