"""Main text extraction by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words score positively and tags negatively, using weights learned from labelled pages. A single
linear scan finds the contiguous span with the highest sum. Boilerplate identified by the markup,
such as menus, ads and comments, is scored only by its tags and is never included in the output.

Weights are learned per token kind. The main content location indicated by the markup is only a
fixed hint, which enough prose elsewhere outweighs; labels derived from that same markup cannot
reinforce it.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.llm.frames import bounded_sample, limit_sample_bytes
from handover.llm.markup import (
    BESIDE,
    INSIDE,
    LINK_WORD,
    RUNNING,
    TAG_IN_SENTENCE,
    WORD,
    Token,
    iter_text_blocks,
    tokenize_page,
)
from handover.storage.scratch import materialize

# Tags that typically appear within body text.
_PROSE_TAGS = frozenset(
    "abbr b blockquote br cite code em h1 h2 h3 h4 h5 h6 i mark p pre q strong sub sup u".split()
)
_PRIOR_TOKENS = 2
_MIN_WORD_SCORE = 1e-3
_MIN_TAG_COST = 1e-4
_ADJACENT_SHARE = 0.5
_TAG_SCALES = (1, 2, 4, 8, 16)


@dataclass(frozen=True)
class TokenWeights:
    """Counts of each token kind inside and outside the main text.

    A weight is the log-odds of these counts, clamped to be positive for words and negative for
    tags; tag weights are multiplied by `tag_scale`. The counts are smoothed with a weak prior,
    which alone determines the weight of unseen tags.
    """

    within: Counter = field(default_factory=Counter)
    outside: Counter = field(default_factory=Counter)
    tag_scale: float = 4

    def weight(self, region: str, kind: str) -> float:
        """Return the score of a single word or tag.

        Words outside the main content get half weight, and its layout tags have negligible cost.
        """
        prior = _prior_probability(kind)
        smoothed_within = self.within[kind] + _PRIOR_TOKENS * prior
        log_odds = log(
            smoothed_within / (self.outside[kind] + _PRIOR_TOKENS * (1 - prior))
        )
        if kind in (WORD, LINK_WORD):
            score = max(log_odds, _MIN_WORD_SCORE if kind == LINK_WORD else 1)
            return score * _ADJACENT_SHARE if region == BESIDE else score
        if region in (INSIDE, RUNNING):
            return -_MIN_TAG_COST
        return min(log_odds * self.tag_scale, -_MIN_TAG_COST)

    def best_stretch(self, tokens: Sequence[Token]) -> range:
        """Return the token index range of the maximum-scoring subsequence."""
        weights = {
            key: self.weight(*key) for key in {(t.place, t.kind) for t in tokens}
        }
        return max_sum_subarray(
            weights[t.place, t.kind] * _content_word_count(t) for t in tokens
        )


def max_sum_subarray(scores: Iterable[float]) -> range:
    """Return the first maximum-sum range (Kadane's algorithm), empty if no sum is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for end, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            start, current_sum = end, 0.0
        elif current_sum > best_sum:
            best_span = range(start, end)
            best_sum = current_sum
    return best_span


def extract_page_text(html: str | None, weights: TokenWeights) -> str:
    """Return the full text of each block overlapping the best-scoring span, one block per line."""
    tokens = tokenize_page(html)
    best_span = weights.best_stretch(tokens)
    return "\n".join(
        text
        for span, text in iter_text_blocks(tokens)
        if _ranges_overlap(span, best_span)
    )


def label_by_markup(pages_df: DataFrame) -> DataFrame:
    """Derive weak labels: set `text` to the content marked up as the article, or null if none."""

    def extract_article_text(html: str | None) -> str | None:
        tokens = [token for token in tokenize_page(html) if token.place == INSIDE]
        return "\n".join(text for _, text in iter_text_blocks(tokens)) or None

    return pages_df.withColumn("text", _make_page_udf(extract_article_text)("html"))


def fit_weights(
    labelled_df: DataFrame, max_pages: int = 1000, max_bytes: int = 8 << 20
) -> TokenWeights:
    """Fit token weights on pages (`page_id`, `html`) labelled with their main `text`.

    Collects at most `max_pages` whole pages, totalling at most `max_bytes`, to the driver. Pages
    with null text are skipped; if no pages remain, the weights fall back to the prior.
    """
    pages_df = labelled_df.select("page_id", "html", "text")
    sample_df = materialize(bounded_sample(pages_df, "page_id", max_pages))
    sampled_pages = limit_sample_bytes(
        sample_df.dropna(subset="text"), "page_id", "html", max_bytes
    ).collect()
    weights = TokenWeights()
    for page in sampled_pages:
        tokens, true_span = _labelled_tokens(page.html, page.text)
        for i, token in enumerate(tokens):
            counts = weights.within if i in true_span else weights.outside
            counts[token.kind] += token.words if token.text else 1

    # The tag scale matters on pages without markup hints, so tune it with the hints removed.
    errors = Counter()
    for page in sampled_pages:
        tokens, true_span = _labelled_tokens(page.html, page.text)
        unmarked_tokens = [
            Token(token.kind, token.text, token.words) for token in tokens
        ]
        for scale in _TAG_SCALES:
            predicted_span = replace(weights, tag_scale=scale).best_stretch(
                unmarked_tokens
            )
            errors[scale] += sum(
                tokens[i].words for i in set(predicted_span) ^ set(true_span)
            )
    return replace(
        weights, tag_scale=min(errors, key=errors.get, default=weights.tag_scale)
    )


def extract_main_text(pages_df: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add or replace `text` with the main text extracted from the full `html`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and boilerplate-only pages produce an empty string. Ties between
    spans go to the first. Each input row produces one output row and keeps its columns.
    """
    return pages_df.withColumn(
        "text", _make_page_udf(lambda html: extract_page_text(html, weights))("html")
    )


def _make_page_udf(func: Callable[[str | None], str | None]) -> Callable[[str], Column]:
    @F.arrow_udf("string")
    def process_batch(pages: pa.Array) -> pa.Array:
        return pa.array([func(html.as_py()) for html in pages], pa.string())

    return process_batch


def _labelled_tokens(html: str | None, text: str) -> tuple[list[Token], range]:
    """Return a page's tokens and the span from the first to last block matching a `text` line."""
    tokens = tokenize_page(html)
    lines = set(text.split("\n"))
    spans = [span for span, line in iter_text_blocks(tokens) if line in lines] or [
        range(0)
    ]
    # Include the tags that enclose the first and last blocks.
    return tokens, range(
        max(spans[0].start - 1, 0), min(spans[-1].stop + 1, len(tokens))
    )


def _content_word_count(token: Token) -> int:
    if not token.text:
        return 1
    return 0 if token.is_furniture else token.words


def _ranges_overlap(left: range, right: range) -> bool:
    return max(left.start, right.start) < min(left.stop, right.stop)


def _prior_probability(kind: str) -> float:
    prior_by_kind = {WORD: 0.9, LINK_WORD: 0.5, TAG_IN_SENTENCE: 0.7, "div": 0.01}
    return prior_by_kind.get(kind, 0.7 if kind in _PROSE_TAGS else 0.2)
