"""Corpus jobs on the sample tables, against plain Python versions and held-out labels."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardlens.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def accuracy(pairs):
    return np.mean([a == b for a, b in pairs])


@pytest.mark.parametrize("job, label, least", [(queries.toxicity_scores, "toxic", 0.85), (queries.quality_scores, "quality", 0.9)])
def test_label_models_do_well_on_held_out_documents(spark, folder, texts, job, label, least):
    rows = job(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(texts) and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    known = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [(r["predicted"], known[r["doc_id"]]) for r in rows if r["held_out"] and known.get(r["doc_id"]) is not None]
    assert accuracy(held) >= least


def test_toxic_documents_are_caught_and_clean_ones_left_alone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    share = lambda label: np.mean([r["predicted"] for r in rows if r["toxic"] == label])
    assert share(1) >= 0.7 and share(0) <= 0.03


def test_languages_of_held_out_documents(spark, folder):
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.languages(spark, folder).collect()
    assert accuracy([(r["lang_pred"], known[r["doc_id"]]) for r in rows if r["held_out"]]) >= 0.97


def test_near_duplicate_groups_equal_all_pairs(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        w = text.encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    holders, shared = defaultdict(list), Counter()
    for i, s in sets.items():
        for g in s:
            shared.update((i, j) for j in holders[g])
            holders[g].append(i)
    group = {i: i for i in sets}
    for (i, j), n in shared.items():
        if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    rows = queries.near_duplicate_groups(spark, folder).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}


def test_shards_are_even_and_slots_have_no_gaps(spark, folder, texts):
    rows = queries.curve_shards(spark, folder).collect()
    slots = defaultdict(list)
    for r in rows:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(8)) and len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_secret_findings_equal_a_plain_search(spark, folder, texts):
    patterns = {
        "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
        "hex": (re.compile("[0-9a-f]+"), 0, 24),
    }
    for r in queries.secret_findings(spark, folder).collect():
        found = [(m.start(), k, m.end(), name) for k, (name, (p, g, n)) in enumerate(patterns.items()) for m in p.finditer(texts[r["doc_id"]]) if len(m[g]) >= n]
        spans = [f"{name}:{start}:{end}" for start, _, end, name in sorted(found)]
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(sum(f[3] == k for f in found) for k in patterns)
        assert set(spans) <= set(r["spans"].split(",")) | {""}


def test_token_files_equal_whole_text_encoding(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in queries.token_file_digests(spark, folder).collect()}
    start = 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, queries.END_ID]
        assert rows[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_rule_measures_equal_a_plain_count(spark, folder, texts):
    for r in queries.rule_verdicts(spark, folder).collect():
        text = texts[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        repeated = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_batches_keep_to_the_budget(spark, folder, texts):
    rows = queries.length_batches(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(r["length"] == len(tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids) + 1 for r in rows)
    sizes = Counter((r["bucket"], r["batch"], r["padded_length"]) for r in rows)
    assert all(n == 1 or n * padded <= 65_536 for (_, _, padded), n in sizes.items())
    assert all(r["length"] <= r["padded_length"] for r in rows)


def test_documents_holding_a_whole_benchmark_item_are_found(spark, folder, texts):
    items = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    holders = {i for i, t in texts.items() if any(item in t for item in items)}
    assert holders <= {r["doc_id"] for r in queries.benchmark_overlaps(spark, folder).collect()}
