"""Extracts the main text of web pages using maximum subsequence segmentation (Pasternack and Roth, 2009)."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from fleetgrid.llm.arrays import slice_batches
from fleetgrid.llm.corpus import (
    TABLE_SCHEMAS,
    deterministic_sample,
    declared,
    replace_invalid_utf8,
    spread,
)
from fleetgrid.llm.html_tokens import HEADING_TAGS, INLINE_TAGS, ParsedPage, Token

# Prior probabilities that a word is content and that a tag is not, by zone and token kind.
_WORD_PRIOR_BY_ZONE = {
    "article": 1.0,
    "page": 1.0,
    "beside": 0.001,
    "inset": 0.001,
    "furniture": 0.001,
}
_LINK_PRIOR = 0.1
_TAG_PRIOR_BY_ZONE = {"article": 0.15, "page": 0.15, "inset": 0.001}
_TAG_PRIORS = {
    **{
        f"<{tag}>": 0.02
        for tag in [*INLINE_TAGS, *HEADING_TAGS, "blockquote", "p", "pre"]
    },
    **{
        f"<{tag}>": 0.08
        for tag in "caption dd dl dt figcaption figure hr li ol table tbody td th thead tr ul".split()
    },
    "<a>": 0.2,
    **{
        f"<{tag}>": 0.9
        for tag in "article aside body div footer form header main nav other section".split()
    },
}

# Weight of the priors, as a pseudocount of labelled tokens.
_PRIOR_TOKENS = 20

_EXCLUDED_ZONES = ("furniture", "inset")

_TOKEN_COUNT_SCHEMA = "zone string, kind string, inside bigint, outside bigint"
_LABELLED_PAGE_SCHEMA = "html string, content_start bigint, content_end bigint"


@dataclass(frozen=True)
class TokenWeights:
    """Scores tokens using ``seen``, the per-(zone, kind) counts inside and outside the content of labelled pages.

    A word's score is the probability that it is content. A tag's penalty is ``tag_cost`` (in words) times the
    probability that it is not. Without training data, the priors and the published tag cost are used.
    """

    seen: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)
    tag_cost: float = 3.25

    @classmethod
    def fit(cls, labelled_pages: DataFrame) -> "TokenWeights":
        """Fit weights from the token counts of pages whose content is ``html[content_start:content_end]``.

        The tag cost is the number of words per tag at which content and boilerplate are equally likely, assuming
        both are Poisson. The number of (zone, kind) pairs is at most a few hundred, regardless of input size.
        Rows containing nulls are skipped.
        """
        pages = declared(labelled_pages, _LABELLED_PAGE_SCHEMA).dropna()
        partial_counts = replace_invalid_utf8(pages, "html").mapInArrow(
            _count_tokens, _TOKEN_COUNT_SCHEMA
        )
        totals = (
            partial_counts.groupBy("zone", "kind").sum("inside", "outside").collect()
        )
        token_counts = {
            (zone, kind): (inside, outside) for zone, kind, inside, outside in totals
        }

        def estimate_words_per_tag(class_index: int) -> float:
            n_tags = sum(
                counts[class_index]
                for (_, kind), counts in token_counts.items()
                if kind in _TAG_PRIORS
            )
            return (
                sum(counts[class_index] for counts in token_counts.values())
                - n_tags
                + 1
            ) / (n_tags + 1)

        content_rate = estimate_words_per_tag(0)
        other_rate = estimate_words_per_tag(1)
        return (
            cls(
                token_counts,
                (content_rate - other_rate) / math.log(content_rate / other_rate),
            )
            if content_rate > other_rate
            else cls(token_counts)
        )

    def of(self, zone: str, kind: str) -> float:
        """Return the score of a single word (positive) or tag (negative)."""
        inside, outside = self.seen.get((zone, kind), (0, 0))
        if kind in _TAG_PRIORS:
            prior = (
                _TAG_PRIOR_BY_ZONE[zone] * _TAG_PRIORS[kind]
                if zone in _TAG_PRIOR_BY_ZONE
                else 1.0
            )
            return (
                -self.tag_cost
                * (outside + _PRIOR_TOKENS * prior)
                / (inside + outside + _PRIOR_TOKENS)
            )
        prior = _WORD_PRIOR_BY_ZONE[zone] * (1.0 if kind == "words" else _LINK_PRIOR)
        return (inside + _PRIOR_TOKENS * prior) / (inside + outside + _PRIOR_TOKENS)


def label_by_markup(pages: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Sample up to ``max_pages`` pages and label those with article markup for :meth:`TokenWeights.fit`."""
    sample = deterministic_sample(
        declared(pages, "page_id bigint, html string"), "page_id", max_pages
    )
    return (
        replace_invalid_utf8(sample, "html")
        .mapInArrow(_label_batches, _LABELLED_PAGE_SCHEMA)
        .dropna()
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` (the :func:`main_text` of ``html``) and ``n_chars`` for each input row.

    Pages that are null, empty or have no content produce empty text. Long pages are processed in linear time without
    truncation. Score ties resolve to the earliest region. Rows are processed independently, so null ids, null URLs
    and duplicate rows are preserved. Extra columns are ignored, and empty input produces an empty result.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    df = replace_invalid_utf8(spread(declared(pages, TABLE_SCHEMAS["pages"])), "html")
    texts = df.mapInArrow(
        partial(_extract_text_batches, weights),
        "page_id bigint, url string, text string",
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str, weights: TokenWeights) -> str:
    """Extract the text blocks that overlap the highest-scoring token span, excluding boilerplate.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    """
    tokens = ParsedPage(html).tokens()
    start, end = max_subarray_range(
        weights.of(token.zone, _token_kind(token)) * _size(token) for token in tokens
    )
    while 0 < start < end and tokens[start - 1].text is not None:
        start -= 1
    while start < end < len(tokens) and tokens[end].text is not None:
        end += 1
    runs = (
        run
        for is_text, run in groupby(
            tokens[start:end], lambda token: token.text is not None
        )
        if is_text
    )
    blocks = (
        "".join(
            token.text for token in run if token.zone not in _EXCLUDED_ZONES
        ).split()
        for run in runs
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


def max_subarray_range(scores: Iterable[float]) -> tuple[int, int]:
    """Return the half-open range of the maximum-sum subarray in a single pass (Kadane's algorithm).

    Ties resolve to the earliest, shortest subarray. The range is empty if no subarray has a positive sum.
    """
    best_range = (0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_range, best_sum = (start, i + 1), current_sum
    return best_range


def _token_kind(token: Token) -> str:
    return (
        "<other>"
        if token.name.startswith("<") and token.name not in _TAG_PRIORS
        else token.name
    )


def _size(token: Token) -> int:
    return 1 if token.name.startswith("<") else token.words


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        ranges = zip(
            *(
                ParsedPage(html or "").article or (None, None)
                for html in batch["html"].to_pylist()
            )
        )
        starts, ends = (pa.array(offsets, pa.int64()) for offsets in ranges)
        yield pa.record_batch(
            {"html": batch["html"], "content_start": starts, "content_end": ends}
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count tokens inside and outside the labelled content, by zone and kind.

    Each page is counted both with and without its semantic markup, so the weights generalise to pages that lack it.
    """
    inside, outside = Counter(), Counter()
    for batch in slice_batches(batches, "html"):
        for html, start, end in zip(*(column.to_pylist() for column in batch)):
            page = ParsedPage(html)
            for token in page.tokens() + page.tokens(use_markup=False):
                is_content = start <= token.offset < end and not (
                    token.words and token.zone in _EXCLUDED_ZONES
                )
                (inside if is_content else outside)[
                    token.zone, _token_kind(token)
                ] += _size(token)
    if rows := [(*key, inside[key], outside[key]) for key in inside + outside]:
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), ["zone", "kind", "inside", "outside"]
        )


def _extract_text_batches(
    weights: TokenWeights, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        texts = [main_text(html or "", weights) for html in batch["html"].to_pylist()]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )
