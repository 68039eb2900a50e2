"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One linear classifier over hashed
byte n-grams predicts each bit, and a text gets the language whose codeword
costs least, where a bit's loss counts by how well its classifier did on the
sample. Texts whose two best codewords cost nearly the same are ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.corpus import ngram_slots, sample_by_class, sampled_texts

UNDETERMINED = "und"
SLOT_BITS = 13
#: Documents of each language that the classifiers are fitted on.
SAMPLE_PER_LANGUAGE = 300
#: Documents of all languages together, which bounds the matrix that fitting inverts; many languages share them equally.
SAMPLE_IN_ALL = 6000
#: Share of labelled texts, each judged without having been learned from, whose loss counts as that of a known language.
CLEAN_SHARE = 0.999
#: Gap between the two lowest mean losses under which a text is ambiguous.
AMBIGUOUS_GAP = 0.02

_words_only = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def features(text: str) -> np.ndarray:
    """Unit vector of damped counts of the 1- to 4-byte windows of the lower-cased letters."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_words_only).split()) + b" "
    counts = np.zeros(1 << SLOT_BITS)
    for n in (1, 2, 3, 4):
        counts += np.bincount(ngram_slots(data, n, SLOT_BITS), minlength=1 << SLOT_BITS)
    damped = np.sqrt(counts, dtype=np.float32)
    return damped / max(float(np.linalg.norm(damped)), 1e-9)


def codewords(classes: int) -> np.ndarray:
    """One row of +1 and -1 for each class, any two rows far apart.

    Up to 6 classes have every distinct split of the classes as a bit; more get random balanced splits.
    """
    if classes <= 6:
        splits = [[1 - 2 * (s >> c & 1) for c in range(classes)] for s in range(1, 1 << (classes - 1))]
        return np.array(splits or [[1] * classes], np.float32).T
    bits = int(np.ceil(12 * np.log2(classes)))
    rng = np.random.default_rng(7)
    tries = [np.sign(rng.permuted(np.tile(np.arange(classes) - (classes - 1) / 2 + 0.1, (bits, 1)), axis=1)).T for _ in range(50)]
    apart = [(classes * 0 + np.where(np.eye(classes, dtype=bool), -bits, t @ t.T)).max() for t in tries]
    return tries[int(np.argmin(apart))].astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weight: np.ndarray
    #: Texts whose best codeword costs more are in none of the languages.
    most_loss: float = np.inf

    def losses(self, said: np.ndarray) -> np.ndarray:
        """What each codeword costs, given the classifiers' outputs."""
        return np.maximum(0, 1 - said[:, None, :] * self.code[None, :, :]) @ self.bit_weight

    def predict(self, vectors: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, confidence from 0 to 1, ambiguity and lowest loss of each feature vector."""
        loss = self.losses(vectors @ self.weights)
        best = loss.argmin(1)
        odds = np.exp(8 * (loss.min(1, keepdims=True) - loss))
        ranked = np.sort(loss, 1)
        gap = ranked[:, 1] - ranked[:, 0] if loss.shape[1] > 1 else np.full(len(loss), np.inf)
        return [self.languages[i] for i in best], 1 / odds.sum(1), gap < AMBIGUOUS_GAP, ranked[:, 0]


def fit(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit on up to SAMPLE_PER_LANGUAGE documents of each language, SAMPLE_IN_ALL at most, among the rows where learn_from holds.

    Only fixed-size feature vectors reach the driver. Without any labelled text the result is None.
    """
    known = docs.where(learn_from & F.col(text_col).rlike(r"\p{L}"))
    languages = docs.where(learn_from).agg(F.count_distinct(lang_col)).first()[0]
    each = min(SAMPLE_PER_LANGUAGE, max(2, SAMPLE_IN_ALL // max(languages, 1)))
    sample = sampled_texts(docs, sample_by_class(known, id_col, lang_col, each), id_col, text_col)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype(np.float16).tobytes())

    rows = sample.select("id", "label", packed("text").alias("vector")).toPandas().sort_values("id")
    if rows.empty:
        return None
    languages = sorted(rows["label"].unique())
    x = np.stack([np.frombuffer(v, np.float16) for v in rows["vector"]]).astype(np.float32)
    code = codewords(len(languages))
    which = np.searchsorted(languages, rows["label"])
    target = code[which]
    balance = np.sqrt(len(rows) / (len(languages) * np.bincount(which)))[which][:, None].astype(np.float32)
    xb = x * balance
    kernel = xb @ xb.T + 0.3 * np.eye(len(x), dtype=np.float32)
    inverse = np.linalg.inv(kernel)
    shares = inverse @ (target * balance)
    weights = xb.T @ shares
    unseen = target - shares / (np.diag(inverse)[:, None] * balance)  # outputs for each text if fitted on all others
    right = np.clip((np.sign(x @ weights) == target).mean(0), 0.51, 0.999)
    trust = np.log(right / (1 - right))
    model = LanguageModel(languages, code, weights.astype(np.float32), (trust / trust.sum()).astype(np.float32))
    model.most_loss = float(np.quantile(model.losses(unseen).min(1), CLEAN_SHARE, method="higher"))
    return model


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> Column:
    """A struct (lang_pred, score, ambiguous, loss) for a text column; a loss above the model's most_loss is in no known language.

    Null, empty and letterless texts are `und` with score 0 and no loss; so is every text when there is no model.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean, loss double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = held.value
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": True, "loss": np.nan}, index=range(len(texts)))
            known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if fitted else []
            for start in range(0, len(known), 256):
                part = known[start : start + 256]
                lang, score, ambiguous, loss = fitted.predict(np.stack([features(texts.iloc[i]) for i in part]))
                for name, values in (("lang_pred", lang), ("score", score.astype(float)), ("ambiguous", ambiguous), ("loss", loss.astype(float))):
                    out.iloc[part, out.columns.get_loc(name)] = values
            yield out

    return predict(F.col(text_col))
