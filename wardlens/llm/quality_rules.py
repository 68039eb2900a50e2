"""Heuristic quality rules compiled into one projection.

Each rule bounds one measure of a text. All measures, the verdict and the
names of failed rules are built-in expressions over the text column, so a
table of rules is a single projection and needs no user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.corpus import WHITE_SPACE

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Common function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was with as be by on not he his but at are this have from or "
    "le la les de des et un une du en est que qui dans pour par sur pas au avec "
    "der die das und in den von zu mit sich ist nicht ein eine im auf dem für "
    "el los las y que del se con una su para al es por"
).split()


@dataclass(frozen=True)
class Rule:
    """A text fails when numerator / denominator lies below `least` or above `most`."""

    name: str
    numerator: str
    denominator: str = "1"
    least: float | None = None
    most: float | None = None

    def failed(self) -> Column:
        ratio = F.expr(f"try_divide(cast({self.numerator} as double), {self.denominator})")
        low = ratio < self.least if self.least is not None else F.lit(False)
        high = ratio > self.most if self.most is not None else F.lit(False)
        return F.coalesce(low | high, F.lit(False))


#: Ratios are calibrated on labelled web text in four languages.
RULES = (
    Rule("few_words", "n_words", least=20),
    Rule("repeated_passages", "100 * n_repeat_words", "n_words", most=30),
    Rule("odd_word_length", "word_chars", "n_words", least=2, most=20),
    Rule("symbols", "n_symbols", "n_words", most=0.3),
    Rule("shouting", "n_shouts", "n_words", most=0.3),
    Rule("no_function_words", "n_stop_words", "n_words", least=0.01),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
)
#: The rules that alone decide `base_failed`.
BASE_RULES = ("few_words", "repeated_passages")


def _count_chars(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of `window` words that occurs twice or more in the array.

    Windows are compared by 64-bit hashes. Sorting (hash, position) puts equal windows side by side; each repeated
    window then covers its words up to where the next repeated one starts.
    """
    bound = lambda value, then: F.transform(F.array(value), then)[0]  # a lambda's variable is computed once, not for each element
    near = lambda p, i: (F.get(p, i - 1)["h"] == F.get(p, i)["h"]) | (F.get(p, i + 1)["h"] == F.get(p, i)["h"])

    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - window + 1), lambda i: F.xxhash64(F.slice(w, i, window)))

    def covered(h: Column) -> Column:
        pairs = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        repeated = bound(pairs, lambda p: F.array_sort(F.transform(F.filter(p, lambda x, i: F.coalesce(near(p, i), F.lit(False))), lambda x: x["i"])))
        start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        return F.aggregate(repeated, start, lambda a, i: F.struct((a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last")))["n"]

    counted = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    return bound(words, lambda w: F.when(F.size(w) > window, bound(hashes(w), counted)).otherwise(0)).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its measures, `failed_rules`, `base_failed` and `kept`.

    Words are runs without ASCII white space. A null text has no words and fails. Ratios over nothing never fail a rule.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    measured = (
        docs.select(F.col(id_col), text.alias("text"), words.alias("words"), lines.alias("lines"))
        .select(
            id_col,
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
            _count_chars(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
            _count_chars(F.col("text"), "!").cast("long").alias("n_shouts"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
        )
    )
    failed = F.filter(F.array(*(F.when(r.failed(), F.lit(r.name)) for r in rules)), lambda name: name.isNotNull())
    base = F.arrays_overlap("failed_rules", F.array(*map(F.lit, BASE_RULES)))
    return measured.withColumn("failed_rules", failed).withColumn("base_failed", base).withColumn("kept", F.size("failed_rules") == 0)
