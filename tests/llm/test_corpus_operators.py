"""Corpus operators on small rows made up for the tests: nulls, empty texts, ties, repeated rows and empty tables."""

import base64
import gzip
import itertools
import resource
import os
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardlens.llm import chunk_table, corpus, decontamination, hilbert, language, packing, quality_model, quality_rules, secrets, similarity, token_files, toxicity

FORM = "doc_id long, text string, lang string, id string, token string, component long, bucket int"
LONG = " ".join(f"word{i}" for i in range(30_000))
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, LONG), (4, LONG), (5, "one two"), (6, "ONE two"), (None, "one two"), (7, "é\U0001f600 x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, None, "x", "y", 1, 2) for i, t in ODD], FORM)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], FORM)


def test_groups_of_odd_rows(odd, empty):
    found = {(r["doc_id"], r["component_id"]) for r in similarity.near_duplicates(odd).collect()}
    assert found == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (None, None), (7, 7)}
    assert similarity.near_duplicates(empty).count() == 0


def test_bitmaps_rule_out_edited_texts_but_no_similar_ones(spark):
    """Made-up texts of 400 words, of which the first ones are replaced."""
    edits = [0, 1, 20, 50, 56, 57, 58, 120, 150, 200]
    texts = [(i, " ".join(f"new{i}x{k}" if k < n else f"word{k}" for k in range(400))) for i, n in enumerate(edits)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    signed = similarity.signatures(docs, similarity.shingle_counts(docs), "doc_id", "text", 5, 75)
    side = lambda name: signed.select(*(F.col(c).alias(n + name) for c, n in {"id": "id", "n_shingles": "n", "taken": "taken", "bits": "bits", "sketch": "sketch"}.items()))
    left = {(r["id_a"], r["id_b"]) for r in side("_a").join(side("_b"), F.col("id_a") < F.col("id_b")).where(similarity.may_be_similar(75)).collect()}
    sets = {i: corpus.shingles(t) for i, t in texts}
    share = {(a, b): len(np.intersect1d(sets[a], sets[b])) / len(np.union1d(sets[a], sets[b])) for a, b in itertools.combinations(sets, 2)}
    assert {p for p, s in share.items() if s >= 0.75} <= left <= {p for p, s in share.items() if s >= 0.65}


def test_edited_copies_are_compared_with_their_original_whatever_its_id(spark):
    """Made-up copies of one text, each with two words of its own; the original has the largest id."""
    original = [f"word{k}" for k in range(100)]
    copies = [[f"new{i}x{k}" if k in (9 * i, 9 * i + 5) else w for k, w in enumerate(original)] for i in range(10)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*copies, original])], "doc_id long, text string")
    signed = similarity.signatures(docs, similarity.shingle_counts(docs), "doc_id", "text", 5, 75)
    rows = signed.select(F.explode("prefix").alias("token"), "id")
    shared = rows.join(rows.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1"), "token")
    held = {r["token"] for r in shared.where("id = 10").collect()}
    assert held and {r["hub"] for r in similarity.hubs(shared).collect() if r["token"] in held} == {10}


def test_documents_meet_where_enough_shared_shingles_are_left(spark):
    """Three documents of 100 shingles hold 10, 11 and 11 of a common passage in their prefixes; similar ones share 11."""
    sizes = spark.createDataFrame([(i, 100, 1, 75) for i in (1, 2, 3)], "id long, n long, matches int, rest long")
    held = [(1, 1, 3, 7, 10), (2, 2, 3, 7, 10), (3, 3, 3, 7, 10), (2, 2, 2, 5, 1), (3, 3, 2, 5, 1)]
    met = similarity.meetings(spark.createDataFrame(held, "id long, component long, crowd long, holders long, held long"), sizes, 75)
    assert [(r["id_a"], r["id_b"], r["crowd"]) for r in met.collect()] == [(2, 3, 2)]


def test_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(101, 100), (100, 101)], "a long, b long")
    groups = {r["id"]: r["component"] for r in similarity.components(links).collect()}
    assert groups == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_models_without_labels(spark, odd, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for docs in (odd, empty):
        for model in (toxicity, quality_model):
            rows = docs.select(model.score(docs, model.fit(docs, labels, F.lit(True))).alias("s")).collect()
            assert len(rows) == docs.count() and all(0 <= r["s"] <= 1 for r in rows)
        said = docs.select(language.identify(docs, language.fit(docs, F.lit(True))).alias("s")).collect()
        assert all(r["s"]["lang_pred"] == "und" for r in said)


def test_toxic_phrases_of_ordinary_words(spark):
    """Invented texts: every word is as common in ordinary texts, only the phrase is particular to toxic ones."""
    rng = np.random.default_rng(5)
    words = [f"{a}{b}{c}" for a in ("ba", "ke", "mi", "to", "lu") for b in ("ran", "sel", "dor", "vin") for c in ("ta", "gor", "pel")]
    phrase = words[:3]
    texts = [list(rng.permutation(words)[:40]) for _ in range(600)]
    toxic = [int(i % 3 == 0) for i in range(600)]
    rows = [(i, " ".join(t[:16] + phrase * 2 + t[16:] if bad else t + phrase[::-1])) for i, (t, bad) in enumerate(zip(texts, toxic))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.col("doc_id") < 450)
    said = {r["doc_id"]: r["s"] >= 0.5 for r in docs.where("doc_id >= 450").select("doc_id", toxicity.score(docs, model).alias("s")).collect()}
    assert np.mean([said[i] for i in said if toxic[i]]) >= 0.9
    assert np.mean([said[i] for i in said if not toxic[i]]) <= 0.05


def test_class_samples_are_the_lowest_hashes(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 5 == 0).cast("int").alias("label"), F.xxhash64("id").alias("hash"))
    found = {(r["id"], r["label"]) for r in corpus.sample_by_class(rows, "id", "label", 70).collect()}
    every = sorted((r["hash"], r["id"], r["label"]) for r in rows.collect())
    assert found == {(i, label) for kind in (0, 1) for _, i, label in [r for r in every if r[2] == kind][:70]}


def test_rules_shards_and_batches_of_odd_rows(spark, odd, empty):
    for docs in (odd, empty):
        n = docs.count()
        assert quality_rules.measure(docs).count() == n
        sized = docs.withColumn("length", token_files.token_count(F.col("text"), spark, token_files.default_tokenizer()))
        assert packing.pack(sized).count() == n
        assert hilbert.assign_shards(sized.select("doc_id", "length"), "doc_id", {"length": F.col("length")}, 3).count() == n


def test_shards_hold_every_document_whole(spark, odd, empty, tmp_path):
    for name, docs in (("odd", odd), ("empty", empty)):
        placed = hilbert.assign_shards(docs, "doc_id", {"lang": F.col("lang"), "size": F.length("text")}, 3)
        hilbert.write_shards(placed, str(tmp_path / name))
        rows = hilbert.read_shards(placed, str(tmp_path / name)).collect()
        assert sorted(((r["doc_id"], r["text"]) for r in rows), key=str) == sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)
        assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)


def test_sources_that_start_alike_are_kept_apart(spark):
    docs = spark.range(64).select(F.col("id").alias("doc_id"), F.concat(F.lit("https://example.org/"), F.col("id") % 4).alias("source"))
    rows = hilbert.assign_shards(docs, "doc_id", {"source": F.col("source")}, 4).collect()
    assert len({(r["shard"], r["source"]) for r in rows}) == 4


def test_hilbert_neighbours_differ_by_one_step(spark):
    cells = spark.createDataFrame(list(itertools.product(range(8), range(8))), "x int, y int")
    path = [(r["x"], r["y"]) for r in cells.orderBy(hilbert.hilbert_index([F.col("x"), F.col("y")], 3)).collect()]
    assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in itertools.pairwise(path))


def test_bucket_ends_have_the_least_padding():
    longest, count = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 2, 7, 1, 4, 2])
    padded = lambda ends: sum(n * min(e for e in ends if e >= x) for x, n in zip(longest, count, strict=True))
    best = min(padded([*ends, 30]) for ends in itertools.combinations(longest[:-1], 2))
    assert padded(packing.bucket_ends(longest, count, 3)) == best


def test_secrets_in_nested_layers():
    secret = "password=hunter2hunter2"  # made up for the test
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for wrapped in ("password%3Dhunter2hunter2", r"password\u003Dhunter2hunter2", base64.b64encode(secret.encode()).decode(), packed, packed.replace("=", "%3D"), "password%253Dhunter2hunter2"):
        spans = secrets.scan(f"see {wrapped} end")
        assert any(k == "assign" and 4 <= s < e <= 4 + len(wrapped) for k, s, e in spans), wrapped
    assert secrets.scan(None) == [] and secrets.scan("%41%zz \\u12 plain") == []


def test_secrets_in_all_forms_of_base64():
    secret = "password=hunter2hunter2"  # made up for the test, like the texts around it
    filler = " ".join(str(i * i) for i in range(99))
    url_safe = lambda data: base64.urlsafe_b64encode(data).decode()
    lines = lambda data: "\n".join(textwrap.wrap(base64.b64encode(data).decode(), 76))
    late = next(e for i in range(999) if (e := url_safe(zlib.compress(f"{i} {secret} {filler}".encode()))) and min(e.find(c) % 9999 for c in "-_") >= 16)
    forms = {
        "URL-safe, compressed": late,
        "URL-safe, separators before the secret": url_safe(f"is this plain text??? ~~~>>> {secret}".encode()),
        "lines": lines(f"{filler} {secret} {filler}".encode()),
        "lines, compressed": lines(zlib.compress(f"{filler} {secret}".encode())),
        "CRLF lines": lines(f"{filler} {secret}".encode()).replace("\n", "\r\n"),
        "non-breaking space": base64.b64encode(f"a\u00a0b {secret}".encode()).decode(),
        "behind a path": "files/of-the/" + base64.b64encode(secret.encode()).decode(),
    }
    for name, wrapped in forms.items():
        spans = secrets.scan(f"see {wrapped} end")
        assert any(k == "assign" and 4 <= s < e <= 4 + len(wrapped) for k, s, e in spans), name


def test_redaction(odd):
    rows = odd.select("text", secrets.redacted(F.col("text"), secrets.secret_spans(F.col("text"))["all"]).alias("clean")).collect()
    assert all(r["text"] == r["clean"] for r in rows)


def test_benchmark_passage_with_replaced_words(spark, odd, empty):
    item = [f"term{i}" for i in range(30)]
    changed = ["other" if i in (9, 20) else w for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, "before " + " ".join(changed).upper() + "! after"), (2, " ".join(item[:8])), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.contaminated(docs, bench).collect()
    assert [tuple(r) for r in found] == [(1, 7, 28, 1, 31)]
    assert decontamination.contaminated(odd, bench).count() == decontamination.contaminated(empty, bench).count() == 0
    assert decontamination.contaminated(docs, bench.limit(0)).count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    docs = spark.createDataFrame([(1, "Well: who wrote the first atlas? Nobody knows."), (2, "who wrote the second atlas"), (3, "wrote the first")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "Who wrote the first atlas?"), (8, " ".join(f"term{i}" for i in range(30)))], "item_id long, text string")
    assert [tuple(r) for r in decontamination.contaminated(docs, bench).collect()] == [(1, 7, 5, 1, 6)]


def test_token_files_of_odd_rows(spark, odd, empty, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for name, docs in (("odd", odd), ("empty", empty)):
        token_files.write_token_files(docs, str(tmp_path / name), tokenizer, 2)
        rows = token_files.token_digests(spark, str(tmp_path / name)).orderBy("start").collect()
        assert len(rows) == docs.count()
        assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in itertools.pairwise(rows))


def test_few_texts_are_unpacked_at_a_time(monkeypatch):
    table, sizes = chunk_table.ChunkTable(str.split, lambda words: [[len(w)] for w in words]), []
    blocks = table.blocks
    monkeypatch.setattr(table, "blocks", lambda texts: sizes.append(len(texts)) or blocks(texts))
    assert table.id_lists(pa.array(["a bb", None, "", "ccc"] * 2), 9, 3).to_pylist() == [[1, 2, 9], [9], [9], [3, 9]] * 2
    assert sizes == [3, 3, 2]


def test_secrets_in_much_unpacked_text():
    secret = "password=hunter2hunter2"  # made up for the test
    big = b"plain text " * 20_000_000 + secret.encode()
    packed = base64.b64encode(zlib.compress(big, 9)).decode()
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    del big
    assert secrets.scan(f"see {packed} end") == [("assign", 4, 4 + len(packed))]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 150_000  # KB


def test_items_of_a_word_or_in_unspaced_scripts(spark):
    passage = "今天的天气非常好我们一起去公园散步然后回家吃晚饭"
    docs = spark.createDataFrame([(1, "We flew to Paris in spring"), (2, f"他说{passage}。"), (3, "今天很好")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "Paris"), (8, passage), (9, "今天")], "item_id long, text string")
    assert [tuple(r)[:2] for r in decontamination.contaminated(docs, bench).collect()] == [(2, 8)]


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate([("one two", "en"), ("un deux", "fr")] * 5 + [("½ ² 3", None)])], "doc_id long, text string, lang string")
    said = docs.select("doc_id", language.identify(docs, language.fit(docs, F.lit(True))).alias("s")).collect()
    assert {r["doc_id"] for r in said if r["s"]["lang_pred"] == "und"} == {10}
