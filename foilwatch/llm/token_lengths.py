"""Exact token counts for every context limit, from a histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilwatch.llm.common import checkpointed

#: Lengths that are summed up in one task.
SPAN = 4096


def encoded_lengths(documents: DataFrame, text_column: str, encoder: Callable[[], Callable[[str], list[int]]]) -> DataFrame:
    """The number of `tokens` of each text. `encoder` is called in each Python worker and gives the
    function that encodes a text. A null text has no tokens."""

    @F.pandas_udf("long")
    def length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder()
        for texts in batches:
            yield pd.Series([len(encode(text)) if text else 0 for text in texts], dtype="int64")

    return documents.select(length(text_column).alias("tokens"))


def length_histogram(encoded: DataFrame) -> DataFrame:
    """(tokens, documents) of texts whose numbers of `tokens` are known."""
    return encoded.groupBy("tokens").agg(F.count("*").alias("documents"))


def context_limits(lengths: DataFrame) -> DataFrame:
    """What each context limit holds, for every limit at which that changes: a row for each length.

    Of the histogram (tokens, documents) this gives, with L = `tokens`: `documents` of exactly L
    tokens; `documents_within` and `share_within`, those of at most L, so that a quantile q is the
    first row whose share is q or more; `tokens_within`, what those hold; `documents_cut`, those
    longer than L; `tokens_kept`, the tokens that stay when each document is cut to L; and
    `tokens_total`, those of all documents. A limit between two rows keeps the tokens of the lower row
    and `documents_cut` more for each token above it. An empty histogram gives an empty result.

    Sums run within spans of lengths and over the spans' totals, so no task sees all lengths.
    """
    lengths = checkpointed(lengths)
    spans = lengths.groupBy(F.floor(F.col("tokens") / SPAN).alias("span")).agg(
        F.sum("documents").alias("docs"), F.sum(F.col("documents") * F.col("tokens")).alias("toks")
    )
    offsets = spans.selectExpr(
        "span as _span",
        "sum(docs) over (order by span) - docs as docs_before",
        "sum(toks) over (order by span) - toks as toks_before",
        "sum(docs) over () as all_docs",
        "sum(toks) over () as tokens_total",
    )
    so_far = "over (partition by floor(tokens / {0}) order by tokens)".format(SPAN)
    return (
        lengths.selectExpr(
            "*",
            f"floor(tokens / {SPAN}) as _span",
            f"sum(documents) {so_far} as docs_here",
            f"sum(documents * tokens) {so_far} as toks_here",
        )
        .join(offsets, "_span")
        .selectExpr(
            "tokens",
            "documents",
            "docs_before + docs_here as documents_within",
            "(docs_before + docs_here) / all_docs as share_within",
            "toks_before + toks_here as tokens_within",
            "all_docs - docs_before - docs_here as documents_cut",
            "toks_before + toks_here + tokens * (all_docs - docs_before - docs_here) as tokens_kept",
            "tokens_total",
        )
    )
