"""Spelling variants of words made up for the tests, against a comparison of all pairs."""

import random

import pytest

from wardlens.llm import spellings


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    found = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in found.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(found[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("index_words, task_characters", [(20_000, 250_000), (7, 100)])
def test_variants_equal_all_pairs(spark, monkeypatch, index_words, task_characters):
    monkeypatch.setattr(spellings, "INDEX_WORDS", index_words)
    monkeypatch.setattr(spellings, "TASK_CHARACTERS", task_characters)
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))): 10 ** rng.randint(0, 4) for _ in range(250)}
    words |= {"a" * 300: 5, "a" * 299: 50, "a" * 150 + "b" + "a" * 150: 1, "\U0001f600x": 3, "\U0001f600": 30}
    rows = spellings.spelling_variants(spark.createDataFrame([*words.items()], "word string, n long")).collect()
    assert len(rows) == len(words) and {tuple(r) for r in rows} == plain_variants(words)


def test_word_counts_and_no_words(spark):
    words = spark.createDataFrame([(w,) for w in [None, None, "", "", "short", "short", "longenough", "longenough", "onlyonce"]], "word string")
    assert [tuple(r) for r in spellings.word_counts(words).collect()] == [("longenough", 2)]
    assert spellings.spelling_variants(spellings.word_counts(words.limit(0))).count() == 0
