"""Language identification of texts that may mix several languages.

A document is seen as a mixture: each of its letter trigrams was drawn from one
of the learned languages. Expectation maximisation estimates the proportion of
every language, and a penalised likelihood decides how many languages the
document really needs. The most common one is its predicted language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.llm.tallies import sum_tallies, tally_batch

#: Hash buckets of letter trigrams in a language profile.
BUCKETS = 1 << 15
#: Added to every trigram count, so that unseen ones stay possible.
SMOOTHING = 0.5
#: Likelihood that one more language must add, in units of the logarithm of the text length.
PENALTY = 3.0
EM_STEPS = 12
UNDETERMINED = "und"

_SPACE = 32
_LETTER = np.array([chr(code).isalpha() for code in range(0x110000)])


def trigrams(text: str | None) -> np.ndarray:
    """Bucket of the trigram around each letter; everything but letters counts as a space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _LETTER[codes]
    padded = np.full(codes.size + 2, _SPACE, np.uint32)
    padded[1:-1][letter] = codes[letter]
    mixed = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1]) * np.uint32(0x85EBCA6B) + padded[2:]
    return ((mixed * np.uint32(0xC2B2AE35)) >> np.uint32(17))[letter]


@dataclass(frozen=True)
class LanguageProfiles:
    """Trigram probabilities per language, as a table of BUCKETS rows."""

    languages: list[str]
    likelihood: np.ndarray


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            table = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            np.add.at(table, trigrams(text.as_py()), 1)
    yield tally_batch(counts)


def learn_profiles(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageProfiles:
    """Trigram profiles over every row with a text and a language.

    The profiles take BUCKETS numbers per language, however large the table is.
    """
    rows = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    totals = {k: v for k, v in sum_tallies(rows.mapInArrow(_count_trigrams, "name string, counts binary")).items()
              if v.any()}
    languages = sorted(totals)
    counts = np.array([totals[k] for k in languages], float).reshape(len(languages), BUCKETS).T + SMOOTHING
    return LanguageProfiles(languages, counts / counts.sum(axis=0))


def _fit(likelihood: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Language proportions by expectation maximisation, and their log-likelihood."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    total = weights.sum()
    for _ in range(EM_STEPS if shares.size > 1 else 0):
        shares = shares * ((weights / (likelihood @ shares)) @ likelihood) / total
    return shares, float(weights @ np.log(likelihood @ shares))


def mixture(text: str | None, profiles: LanguageProfiles) -> list[tuple[str, float]]:
    """The languages of a text with their proportions, the largest first.

    Empty when the text is NULL or has no letters, or when no language was learned.
    """
    buckets, weights = np.unique(trigrams(text), return_counts=True)
    if not buckets.size or not profiles.languages:
        return []
    likelihood = profiles.likelihood[buckets]
    weights = weights.astype(float)
    single = weights @ np.log(likelihood)
    likeliest = int(np.argmax(single))
    by_share = np.argsort(-_fit(likelihood, weights)[0], kind="stable").tolist()
    order = [likeliest, *(k for k in by_share if k != likeliest)]
    chosen, shares, best = order[:1], np.ones(1), float(single[order[0]])
    price = PENALTY * np.log(weights.sum() + 1)
    for count in range(2, len(order) + 1):
        tried, reached = _fit(likelihood[:, order[:count]], weights)
        if reached - best <= price:
            break
        chosen, shares, best = order[:count], tried, reached
    found = sorted(zip(shares.tolist(), chosen, strict=True), key=lambda pair: (-pair[0], pair[1]))
    return [(profiles.languages[k], min(1.0, share)) for share, k in found]


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text_column: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` and `languages` to every row of `docs`.

    `languages` lists the languages of the mixture with their shares, `lang_pred`
    is the first of them and `score` its share. A NULL text or one without letters
    gets `und`, 0 and an empty list. Only the text is looked at; columns of `docs`
    with the same names are replaced, and repeated rows are all returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    struct = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    @F.arrow_udf("array<struct<lang:string,share:double>>")
    def languages(texts: pa.Array) -> pa.Array:
        return pa.array([[{"lang": k, "share": v} for k, v in mixture(t.as_py(), shared.value)] for t in texts], struct)

    found = docs.withColumn("languages", languages(F.col(text_column)))
    return (found.withColumn("lang_pred", F.coalesce(F.get("languages", F.lit(0))["lang"], F.lit(UNDETERMINED)))
            .withColumn("score", F.coalesce(F.get("languages", F.lit(0))["share"], F.lit(0.0))))


def held_out(doc_id) -> F.Column:
    """The fifth of the documents that is kept from learning, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    fold = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    profiles = learn_profiles(docs.filter(~fold))
    return identify_languages(docs.select("doc_id", fold.alias("held_out"), "text"), profiles).select(
        "doc_id", "held_out", "lang_pred", "score", "languages")
