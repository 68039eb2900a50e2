"""Toxicity by compression distance.

Two zstandard dictionaries are filled from labelled text: one with the words
and phrases particular to toxic documents, one with those of ordinary ones.
Phrases count even when each of their words is ordinary. Both end in the same
common words, at the same distance, so that plain passages compress to the
same length under either. A window of a text that
compresses shorter with the toxic dictionary holds toxic phrases; how many
windows do so, and by how much, gives the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.corpus import sample_by_class, sampled_texts

#: Labelled documents of each class that the dictionaries and thresholds are fitted on.
SAMPLE_PER_CLASS = 4000
WINDOW_WORDS = 8
#: Words that both dictionaries share, and words that are particular to one of them.
COMMON_WORDS, OWN_WORDS = 10_000, 1_500
#: Longest phrase, in words, and the fewest documents of its class that it must be in, as rare phrases often differ by chance.
PHRASE_WORDS, PHRASE_DOCUMENTS = 3, 8
#: Bytes that a window must save with the toxic dictionary to count as toxic, from weak to strong.
SAVINGS = (1, 2, 3, 4)
#: How much worse it is to call an ordinary document toxic than to miss a toxic one.
NEGATIVE_WEIGHT = 3.0

_plain = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def plain_words(text: str) -> list[bytes]:
    """Words in lower case without punctuation."""
    return text.encode("utf-8", "replace").translate(_plain).split()


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray | None = None

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """For ordinary and toxic text. The tables are wide enough to find every word of a dictionary."""
        made = []
        for content in (self.ordinary, self.toxic):
            search = zstandard.ZstdCompressionParameters.from_level(
                3, window_log=18, hash_log=18, chain_log=18, search_log=4, min_match=4, strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_dict_id=False
            )
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(compression_params=search)
            made.append(zstandard.ZstdCompressor(dict_data=trained, compression_params=search))
        return made


def evidence(text: str, compressors: list[zstandard.ZstdCompressor]) -> list[float]:
    """What the windows of a text say: largest and mean top savings, and how many and which share of windows save."""
    words = plain_words(text)
    windows = [b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)]
    if not windows:
        return [0.0] * (2 + 2 * len(SAVINGS))
    ordinary, toxic = (c.compress for c in compressors)
    saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows])
    counts = [(saved >= s).sum() for s in SAVINGS]
    top = np.sort(saved)[-3:]
    return [float(top[-1]), float(top.mean()), *(float(np.log1p(c)) for c in counts), *(float(np.sqrt(c / len(windows))) for c in counts)]


def phrases(text: str) -> list[str]:
    """The distinct words and phrases of a text."""
    words = [w.decode("utf-8", "replace") for w in plain_words(text)]
    return list({" ".join(words[i : i + n]) for n in range(1, PHRASE_WORDS + 1) for i in range(len(words) - n + 1)})


def train_dictionaries(sample: DataFrame) -> ToxicityModel | None:
    """Dictionaries from (text, label) rows: the words that most documents share, before them what is particular to a class."""

    @F.pandas_udf("array<string>")
    def distinct(texts: pd.Series) -> pd.Series:
        return texts.map(phrases)

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return None
    counts = sample.select("label", F.explode(distinct("text")).alias("phrase")).groupBy("phrase")
    counts = counts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")).where("toxic + ordinary >= 3")
    odds = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("ordinary") + 0.5) / (sizes[0] + 1))
    counts = counts.withColumn("odds", odds).withColumn("is_word", ~F.contains("phrase", F.lit(" "))).persist()

    def most_frequent(rule: str, by: Column, limit: int) -> list[str]:
        return [r["phrase"] for r in counts.where(rule).orderBy(by.desc(), "phrase").select("phrase").limit(limit).collect()][::-1]

    def particular_to(label: str, rule: str) -> list[str]:
        words = most_frequent(f"is_word and {label} >= 4 and {rule}", F.col(label), OWN_WORDS)
        longer = most_frequent(f"not is_word and {label} >= {PHRASE_DOCUMENTS} and {rule}", F.col(label), OWN_WORDS)
        return [p for p in longer if not set(words) & set(p.split())] + words

    common = most_frequent("is_word and abs(odds) < 2", F.col("toxic") + F.col("ordinary"), COMMON_WORDS)
    own = particular_to("toxic", "odds > 2.3"), particular_to("ordinary", "odds < -2.3")
    counts.unpersist()
    text = lambda chosen: (" " + " ".join(chosen) + " ").encode()
    marked, plain = map(text, own)
    plain = plain[-len(marked) :].rjust(len(marked), b"\x00")
    return ToxicityModel(marked + text(common), plain + text(common))


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton steps; the last one is the offset."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * w
        w += np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + 0.1 * np.eye(len(w)), slope)
    return w


def _evidence_column(model, text_col: str) -> Column:
    @F.pandas_udf("array<double>")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = model.value.compressors()
        for texts in batches:
            yield texts.map(lambda t: evidence(t or "", compressors))

    return column(F.col(text_col))


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel | None:
    """Train dictionaries on half of a sample of labelled documents and calibrate on the other half.

    The sample has up to SAMPLE_PER_CLASS documents of each class. With fewer than two classes the result is None.
    """
    sample = sampled_texts(docs, sample_by_class(labels.where(learn_from), id_col, label_col, SAMPLE_PER_CLASS), id_col, text_col)
    sample = sample.where("text is not null").persist()
    model = train_dictionaries(sample.where(F.crc32(F.col("id").cast("string").cast("binary")) % 3 != 0))
    if model:
        held = docs.sparkSession.sparkContext.broadcast(model)
        rows = sample.select("id", "label", (F.crc32(F.col("id").cast("string").cast("binary")) % 3 == 0).alias("apart"), _evidence_column(held, "text").alias("x")).toPandas().sort_values("id")
        rows = rows[rows["apart"]] if rows[rows["apart"]]["label"].nunique() == 2 else rows
        y = rows["label"].to_numpy().astype(float)
        share = np.where(y == 1, y.mean(), 1 - y.mean())
        model.weights = logistic(np.stack(rows["x"]), y, 0.5 / share * np.where(y == 1, 1, NEGATIVE_WEIGHT))
    sample.unpersist()
    return model


def score(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> Column:
    """Score from 0 to 1 that a text is toxic, from all its windows; null and blank texts, or all without a model, score 0."""
    if model is None:
        return F.lit(0.0)
    held = docs.sparkSession.sparkContext.broadcast(model)
    x = _evidence_column(held, text_col)
    terms = F.zip_with(x, F.array(*(F.lit(float(w)) for w in model.weights[:-1])), lambda a, b: a * b)
    chance = 1 / (1 + F.exp(-(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) + float(model.weights[-1]))))
    return F.when(F.col(text_col).rlike(r"\S"), chance).otherwise(0.0)
