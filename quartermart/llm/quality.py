"""A document quality classifier learned from overlapping, imperfect labellers.

Several heuristics and the few existing labels each vote on some documents. How
reliable a labeller is follows from how it agrees with the others: expectation
maximisation estimates, for good, junk and abusive documents, how often every labeller
votes each way, from the counts of all vote patterns in the corpus. This gives every
document a probability of being good. A linear scorer on hashed words and text
statistics then learns these probabilities, and so also judges documents on which
the labellers are silent.

Abusive words differ by language and vary in their endings. So besides a short list of
insults, the labeller for abuse uses word stems that are learned from the documents
labelled toxic, in each language against its other documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import methodcaller

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.llm.words import mix, word_hashes

#: A labeller's votes; a silent one has no opinion.
SILENT, BAD, GOOD = 0, 1, 2
LABELLERS = ("signs", "repetition", "function_words", "word_length", "capitals", "insults", "labels")

FEATURE_BITS = 18
#: Documents that the scorer is fitted on, spread evenly over the corpus.
TRAINING_DOCUMENTS = 20_000
EPOCHS = 5
EM_STEPS = 50

#: First characters of a word that make up its stem.
STEM_LENGTH = 5
#: A stem marks a text only if it is at least one in so many words; long texts hold most words once.
WORDS_PER_STEM = 200
#: Labelled documents of each kind, toxic and clean, that abusive stems are learned from.
STEM_DOCUMENTS = 20_000
#: Deviance from an even spread over toxic and clean documents that a stem needs; chance
#: alone reaches it about once in 100,000 stems.
STEM_DEVIANCE = 20

#: Common function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset("""
    the of and to a in is it that for was on with as by this are be or an from at
    der die das und ist von zu den mit ein eine für nicht auf
    le la les de des et un une est que qui dans pour du en
    el los las y una por con para se del
""".split())

#: Insults, each a hint of an abusive text.
INSULTS = frozenset("""
    idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting clown imbecile
""".split())

_HINTS = FUNCTION_WORDS | INSULTS
_SIGNS = re.compile(r"[^\w\s.,;:!?'\"()-]")


@lru_cache(maxsize=4096)
def _is_sign(character: str) -> bool:
    return _SIGNS.match(character) is not None


_bare = methodcaller("strip", ".,;:!?'\"()*")


def _frequent_stems(text: str) -> np.ndarray:
    """Sorted hashes of the word stems that are frequent in a text."""
    stems, counts = np.unique(word_hashes(text.lower(), punctuation=False, stem=STEM_LENGTH), return_counts=True)
    return stems[counts * WORDS_PER_STEM >= counts.sum()]


def _common(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The values that a sorted table, which is not empty, contains."""
    return values[table[np.minimum(np.searchsorted(table, values), table.size - 1)] == values]


@dataclass(frozen=True)
class _Statistics:
    words: int
    signs: float
    distinct: float
    function_words: float
    word_length: float
    capitals: float
    insults: int
    abusive_stems: np.ndarray

    @classmethod
    def of(cls, text: str, abusive: np.ndarray) -> _Statistics:
        """`abusive`: sorted hashes of the stems to look for."""
        words = text.split()
        count, length = max(1, len(words)), max(1, len(text))
        characters = set(text)
        signs = sum(map(text.count, filter(_is_sign, characters)))
        capitals = sum(map(text.count, filter(str.isupper, characters)))
        hints = list(filter(_HINTS.__contains__, map(_bare, text.lower().split())))
        insults = sum(map(INSULTS.__contains__, hints))
        return cls(len(words), signs / length, len(set(words)) / count**0.9, (len(hints) - insults) / count, len(text) / count,
                   capitals / length, insults, _common(_frequent_stems(text), abusive) if abusive.size else abusive)

    def votes(self) -> list[int]:
        """Votes of the heuristics, in the order of LABELLERS. On a short text they are
        silent, unless it has signs, insults or abusive stems."""
        def vote(bad: bool) -> int:
            return BAD if bad else GOOD

        long, abuse = self.words >= 20, self.insults > 0 or self.abusive_stems.size > 0
        return [vote(self.signs > 0.02) if long or self.signs > 0.1 else SILENT,
                *([vote(self.distinct < 0.6), vote(self.function_words < 0.05),
                   vote(not 3.5 <= self.word_length <= 12), vote(self.capitals > 0.2)] if long else [SILENT] * 4),
                vote(abuse) if long or abuse else SILENT]


def _features(text: str, statistics: _Statistics) -> np.ndarray:
    """Hashed features: the distinct words, the abusive stems, and every statistic in steps."""
    steps = np.array([k * 64 + min(63, int(value * scale)) for k, (value, scale) in enumerate(
        [(statistics.signs, 200), (statistics.distinct, 20), (statistics.function_words, 50),
         (statistics.word_length, 2), (statistics.capitals, 50), (statistics.abusive_stems.size, 1)])], np.uint64)
    hashes = np.concatenate([mix(steps + np.uint64(1)), mix(statistics.abusive_stems), word_hashes(text, punctuation=False)])
    return np.unique(hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over distinct vote patterns (rows) and how often each occurs.

    Returns the probability of every vote, by class (junk, abusive, good), labeller and
    vote, and the probability that a document with each pattern is good. Junk and abuse
    are classes of their own. A heuristic for one of them is blind to the other, so it
    votes there as it does on good documents.
    """
    insults = LABELLERS.index("insults")
    others = [j for j in range(len(LABELLERS) - 1) if j != insults]
    abusive, junk = patterns[:, insults] == BAD, (patterns[:, others] == BAD).any(axis=1)
    guess = np.stack([junk, abusive, ~(junk | abusive | (patterns[:, -1] == BAD))]) + 0.1
    posterior = guess / guess.sum(axis=0)
    votes = patterns[:, :, None] == [BAD, GOOD]  # silence says nothing
    for _ in range(EM_STEPS):
        weight = posterior * counts
        seen = np.einsum("cp,pjv->cjv", weight, votes) + 0.5
        seen[[0, 2], insults] = seen[[0, 2], insults].sum(axis=0)
        seen[1:, others] = seen[1:, others].sum(axis=0)
        chance = seen / seen.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (weight.sum() + len(weight))
        score = np.log(prior)[:, None] + np.einsum("pjv,cjv->cp", votes, np.log(chance))
        posterior = np.exp(score - score.max(axis=0))
        posterior /= posterior.sum(axis=0)
    return chance, posterior[2]


class LinearScorer:
    """Logistic regression on hashed features. Each weight must earn its place against
    an L1 penalty, so words seen by chance keep none and long texts gather no noise."""

    def __init__(self, rate: float = 0.1, sparsity: float = 2.0, ridge: float = 1.0):
        self.rate, self.sparsity, self.ridge = rate, sparsity, ridge
        self.pull, self.seen = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
        self.bias = 0.0
        self.abusive_stems = np.zeros(0, np.uint64)

    def weights(self, at=slice(None)) -> np.ndarray:
        pull = self.pull[at]
        strength = np.maximum(0, np.abs(pull) - self.sparsity)
        return -np.sign(pull) * strength / ((1 + np.sqrt(self.seen[at])) / self.rate + self.ridge)

    def learn(self, features: np.ndarray, target: float) -> None:
        weights = self.weights(features)
        error = 1 / (1 + np.exp(-np.clip(weights.sum() + self.bias, -30, 30))) - target
        seen = self.seen[features]
        self.seen[features] = seen + error**2
        self.pull[features] += error - (np.sqrt(seen + error**2) - np.sqrt(seen)) / self.rate * weights
        self.bias -= 0.02 * error


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of a language each stem is frequent."""
    for batch in batches:
        groups: dict[tuple[str, bool], list[np.ndarray]] = {}
        for row in batch.to_pylist():
            groups.setdefault((row["lang"], row["toxic"]), []).append(_frequent_stems(row["text"] or ""))
        for (lang, toxic), found in groups.items():
            stems, counts = np.unique(np.concatenate(found), return_counts=True)
            none = np.zeros_like(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * stems.size, pa.string()), pa.array(stems.view(np.int64)),
                 pa.array(counts if toxic else none), pa.array(none if toxic else counts)],
                ["lang", "stem", "toxic", "clean"])


def learn_abusive_stems(rows: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """By language, the sorted hashes of stems that are typical of documents labelled toxic.

    `rows` has `id`, `text` and `lang`, which is not NULL. Languages are counted apart, so
    that a language with many toxic documents does not make its usual words abusive.
    """
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg((F.max("toxic") == 1).alias("toxic")).filter("toxic is not null")
    sizes = {row["toxic"]: row["count"] for row in marks.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}
    limit = F.when(F.col("toxic"), min(1.0, STEM_DOCUMENTS / sizes[True])).otherwise(min(1.0, STEM_DOCUMENTS / sizes[False]))
    chosen = marks.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < limit * (1 << 30))
    marked = rows.join(F.broadcast(chosen), F.col("id") == F.col("_id")).select("lang", "toxic", "text")
    totals = marked.groupBy("lang").agg(F.count_if("toxic").alias("all_toxic"), F.count_if(~F.col("toxic")).alias("all_clean"))
    counts = (marked.mapInArrow(_stem_counts, "lang string, stem long, toxic long, clean long")
              .groupBy("lang", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))

    def deviance(part: str) -> Column:
        even = (F.col("toxic") + F.col("clean")) * F.col(f"all_{part}") / (F.col("all_toxic") + F.col("all_clean"))
        return F.when(F.col(part) > 0, 2 * F.col(part) * F.log(F.col(part) / even)).otherwise(0.0)

    typical = counts.join(totals, "lang").filter(
        (F.col("toxic") * F.col("all_clean") > 3 * F.col("clean") * F.col("all_toxic"))
        & (deviance("toxic") + deviance("clean") > STEM_DEVIANCE))
    found = typical.groupBy("lang").agg(F.sort_array(F.collect_list("stem")).alias("stems")).collect()
    return {row["lang"]: np.sort(np.array(row["stems"], np.int64).view(np.uint64)) for row in found}


def _described(docs: DataFrame, abusive: dict[str, np.ndarray]) -> DataFrame:
    """Add `votes`, the heuristic votes on `text`, which know the abusive stems of its `lang`."""
    none = np.zeros(0, np.uint64)

    @F.arrow_udf("array<int>")
    def votes(texts: pa.Array, languages: pa.Array) -> pa.Array:
        return pa.array([_Statistics.of(t.as_py() or "", abusive.get(k.as_py(), none)).votes()
                         for t, k in zip(texts, languages, strict=True)], pa.list_(pa.int32()))

    return docs.withColumn("votes", votes("text", "lang"))


def _vote_of_labels(quality: Column, toxic: Column) -> Column:
    """Bad when a label says so, good when both clear the document, else silent."""
    return (F.when((quality == 0) | (toxic == 1), BAD).when((quality == 1) & (toxic == 0), GOOD).otherwise(SILENT))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                training_documents: int = TRAINING_DOCUMENTS, language_column: str = "lang") -> LinearScorer:
    """Learn the scorer from `docs` and the labels (`doc_id`, `quality`, `toxic`, each 0 or 1).

    The accuracies of the labellers come from the votes on all documents. The scorer is
    fitted on about `training_documents` of them, chosen by a hash of id and text. Documents
    without a language, or a table without `language_column`, count as one more language.
    """
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(_vote_of_labels(F.min("quality"), F.max("toxic")).alias("_mark"))
    lang = F.coalesce(F.col(language_column).cast("string"), F.lit("")) if language_column in docs.columns else F.lit("")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), lang.alias("lang"))
    abusive = learn_abusive_stems(rows, labels)
    slim = _described(rows, abusive).select("id", "votes").join(marks, F.col("id") == F.col("_id"), "left").select(
        F.concat("votes", F.array(F.coalesce("_mark", F.lit(SILENT)))).alias("votes"))
    patterns = slim.groupBy("votes").count().toPandas()  # at most 3 ** len(LABELLERS) rows
    scorer = LinearScorer()
    scorer.abusive_stems = stems = np.unique(np.concatenate([scorer.abusive_stems, *abusive.values()]))
    if patterns.empty:
        return scorer
    table = np.stack(patterns["votes"])
    _, posterior = estimate_accuracies(table, patterns["count"].to_numpy())
    good = dict(zip(map(tuple, table.tolist()), posterior.tolist(), strict=True))

    share = min(1.0, training_documents / patterns["count"].sum())

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        plain = [t.as_py() or "" for t in texts]
        return pa.array([_features(t, _Statistics.of(t, stems)) for t in plain], pa.list_(pa.int32()))

    chosen = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = (_described(chosen, abusive).withColumn("features", features("text")).drop("text")
              .join(marks, F.col("id") == F.col("_id"), "left")
              .select("features", F.concat("votes", F.array(F.coalesce("_mark", F.lit(SILENT)))).alias("votes"))
              .toPandas())
    _train(scorer, sample, good)
    return scorer


def _train(scorer: LinearScorer, sample: pd.DataFrame, good: dict[tuple, float]) -> None:
    targets = [good[tuple(votes)] for votes in sample["votes"]]
    features = [np.asarray(row, np.int32) for row in sample["features"]]
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in order.permutation(len(sample)):
            scorer.learn(features[row], targets[row])


def score_quality(docs: DataFrame, scorer: LinearScorer, text_column: str = "text") -> DataFrame:
    """Add `quality_score`, the probability that a document is good, and `keep`, whether
    it is at least one half. A NULL or blank text scores 0. Only the text is looked at;
    other columns and repeated rows stay."""
    fitted = docs.sparkSession.sparkContext.broadcast(
        (scorer.weights().astype(np.float32), scorer.bias, scorer.abusive_stems))

    def score(text: str | None) -> float:
        weights, bias, stems = fitted.value
        if not text or text.isspace():
            return 0.0
        total = float(weights[_features(text, _Statistics.of(text, stems))].sum()) + bias
        return 1 / (1 + float(np.exp(-np.clip(total, -30, 30))))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("quality_score", scores(F.col(text_column))).withColumn("keep", F.col("quality_score") >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the documents and `labels`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    scorer = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, scorer).select("doc_id", "quality_score", "keep")
