"""Language of texts and pages: what the text says, weighed against markup, address and site."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.llm.common import broadcast_if_small, checkpointed

#: What a text counts as that is in none of the languages.
UNKNOWN = "und"
#: Runs of three bytes are counted in so many cells.
CELLS = 1 << 15
#: Pages that a site's languages must outweigh to count for more than those of its address suffix.
SMOOTHING = 20.0

_MARKUP = r"(?is)<(script|style|nav|header|footer|aside)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w{1,8};"


def visible_text(html: Column) -> Column:
    """A page's text without markup, scripts and navigation."""
    return F.regexp_replace(html, _MARKUP, " ")


def markup_language(html: Column) -> Column:
    """The two letters of the language that the html element declares, or an empty text."""
    return F.lower(F.regexp_extract(html, r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2})", 1))


def address_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _cells(text: str) -> np.ndarray:
    """The cell of each run of three bytes in the lower-cased text, its blanks and digits apart."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    data = data[(data > 64) | (data == 32)].astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.int64)
    mixed = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17)).astype(np.int64)


def learn_languages(texts: DataFrame, languages: list[str]) -> np.ndarray:
    """Log-likelihoods of the cells, a row for each language, from all rows of (text, declared). What
    a text is declared as need only be right for most. Counts are summed by Spark; what reaches the
    driver has a fixed size."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((len(languages), CELLS), np.int64)
        for frame in frames:
            for text, declared in zip(frame["text"], frame["declared"], strict=True):
                seen[languages.index(declared)] += np.bincount(_cells(text), minlength=CELLS)
        language, cell = np.nonzero(seen)
        yield pd.DataFrame({"language": language, "cell": cell, "seen": seen[language, cell]})

    labelled = texts.select("text", "declared").where(F.col("text").isNotNull() & F.col("declared").isin(languages))
    counted = labelled.mapInPandas(count, "language int, cell int, seen long")
    sums = counted.groupBy("language", "cell").agg(F.sum("seen").alias("seen")).toPandas()
    seen = np.full((len(languages), CELLS), 0.5)
    seen[sums["language"], sums["cell"]] += sums["seen"]
    return np.log(seen / seen.sum(1, keepdims=True))


def with_language(
    texts: DataFrame,
    languages: list[str],
    declared_trust: float = 0.9,
    language_column: str = "language",
    confidence_column: str = "confidence",
) -> DataFrame:
    """Adds each text's language and its posterior probability.

    `texts` has the columns text, declared (a language code), host and suffix; others pass through.
    Bayes' rule combines the likelihood of the text's letters, that of the declared language, which is
    right with probability `declared_trust`, and the site's prior: the languages that texts of the host
    are in by themselves, smoothed by those of all hosts under its address suffix, and these by those of
    all texts. A null or unknown declaration, host or suffix says nothing. A text that no language
    explains better than chance, or that is null or without letters, is `UNKNOWN`.
    """
    likelihoods = learn_languages(texts, languages)
    shared = texts.sparkSession.sparkContext.broadcast(likelihoods)

    @F.pandas_udf("array<double>")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.vstack([shared.value, np.full(CELLS, -np.log(CELLS))]).T.copy()
        for series in batches:
            cells = (_cells(text) if text else np.empty(0, np.int64) for text in series)
            # Each letter is in three runs, so a third of the sum counts it once.
            yield pd.Series([table[x].sum(0) / 3 if len(x) else None for x in cells], dtype=object)

    by_text = texts.withColumn("_evidence", evidence("text"))
    known = [f"count_if(_vote = {k}) + 0D" for k in range(len(languages))]
    votes = (
        by_text.select("host", "suffix", F.array_position("_evidence", F.array_max("_evidence")).alias("_vote"))
        .withColumn("_vote", F.col("_vote") - 1)
        .groupBy("host", "suffix")
        .agg(F.expr(f"array({', '.join(known)})").alias("_votes"))
    )
    votes = checkpointed(votes)
    summed = [f"sum(_votes[{k}])" for k in range(len(languages))]
    above = votes.groupBy(F.col("suffix").alias("_above")).agg(F.expr(f"array({', '.join(summed)})").alias("_suffix_votes"))
    overall = votes.agg(F.expr(f"array({', '.join(summed)})")).first()[0]
    overall = np.array([x or 0.0 for x in overall]) + 1
    root = F.array(*[F.lit(float(x)) for x in overall / overall.sum()])

    def smoothed(counts: Column, prior: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, prior, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))

    priors = votes.join(above, F.col("suffix").eqNullSafe(F.col("_above"))).select(
        F.col("host").alias("_host"),
        F.col("suffix").alias("_suffix"),
        smoothed(F.col("_votes"), smoothed(F.col("_suffix_votes"), root)).alias("_prior"),
    )
    priors = broadcast_if_small(priors, F.lit(len(languages) + 4))
    names = F.array(*[F.lit(x) for x in [*languages, UNKNOWN]])
    doubt = (1 - declared_trust) / max(len(languages) - 1, 1)
    agrees = F.transform(
        names,
        lambda name: F.when(~F.coalesce(F.col("declared").isin(languages), F.lit(False)), 0.0)
        .when(name == F.col("declared"), float(np.log(declared_trust)))
        .when(name == UNKNOWN, float(-np.log(len(languages))))
        .otherwise(float(np.log(doubt))),
    )
    prior = F.concat(F.transform("_prior", lambda p: F.log(p)), F.array(F.lit(float(np.log(0.01)))))
    weights = F.zip_with(F.zip_with(F.col("_evidence"), agrees, lambda a, b: a + b), prior, lambda a, b: a + b)
    best = F.array_max("_weights")
    found = F.element_at(names, F.array_position("_weights", best).cast("int"))
    share = 1 / F.aggregate("_weights", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    return (
        by_text.join(priors, F.col("host").eqNullSafe(F.col("_host")) & F.col("suffix").eqNullSafe(F.col("_suffix")), "left")
        .withColumn("_weights", weights)
        .withColumn(language_column, F.coalesce(found, F.lit(UNKNOWN)))
        .withColumn(confidence_column, F.coalesce(share, F.lit(1.0)))
        .drop("_evidence", "_weights", "_host", "_suffix", "_prior")
    )


def in_known_language(documents: DataFrame, languages: list[str]) -> DataFrame:
    """The documents (text, lang, source, ...) that are in one of the languages, all columns as they
    were. The declared language and the source count as evidence, and a wrong one alone rejects none."""
    columns = documents.columns
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row")
    texts = documents.select(row, "text", F.lower("lang").alias("declared"), F.col("source").alias("host"), F.lit("").alias("suffix"))
    return with_language(texts, languages).where(F.col("language") != UNKNOWN).select("_row.*")
