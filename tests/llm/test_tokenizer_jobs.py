"""Encoding, decoding and alignment on small rows made up for the tests, against the tokenizer libraries."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlens.llm import alignment, chunk_table, pieces, queries, token_files

TEXTS = [None, "", " ", "  ", " a  b\n\nc ", "J̌̌ Ká", "<|endoftext|> <|ENDOFTEXT|> It'S </s>", "ΑΣ ΣΑΣ", "a▁▁b ▁", "\x00a \x1c b", "　é ﬁ", "\U0001f600 İI ı", "one two " * 5000, "x" * 20_000, "one two", "one two"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i % 15, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, copies int")


def plain_pieces(folder):
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def test_pieces_equal_the_library(spark, docs, folder):
    library = plain_pieces(folder)
    ids = pieces.encode(F.col("text"), spark, pieces.default_model())
    rows = docs.select("text", ids.alias("found")).withColumn("back", pieces.decode(F.col("found"), spark, pieces.default_model())).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        expected = [*library.encode(r["text"] or ""), 2]
        assert (r["found"], r["back"]) == (expected, library.decode(expected))
    assert docs.limit(0).select(ids).count() == 0


def test_pieces_are_stored_before_they_are_decoded(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.piece_digests(spark, str(tmp_path))
    assert found.count() == len(TEXTS)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_words_equal_the_library(spark, docs, folder):
    library = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    ids, count = token_files.token_ids(F.col("text"), spark, token_files.default_tokenizer(), 2), token_files.token_count(F.col("text"), spark, token_files.default_tokenizer())
    for r in docs.select("text", ids.alias("found"), count.alias("n")).collect():
        expected = [*library.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        assert (r["found"], r["n"]) == (expected, len(expected))


def test_a_full_table_keeps_its_ids_right(monkeypatch):
    monkeypatch.setattr(chunk_table, "MOST_CHUNKS", 50)
    monkeypatch.setattr(chunk_table, "BLOCK_BYTES", 40)
    table = chunk_table.ChunkTable(str.split, lambda words: [[*map(ord, w)] for w in words])
    texts = [f"often again w{i} w{i * i} " * (i % 3) for i in range(200)]
    assert [i.tolist() for i in table.token_ids(texts, 0)] == [[*map(ord, t.replace(" ", "")), 0] for t in texts]
    assert len(table.slots) <= 50


@pytest.mark.parametrize("name, before", [("word_bpe_49k.json", ""), ("byte_bpe_50k.json", " ")])
def test_letters_with_punctuation_skip_the_way_of_whole_texts(folder, name, before):
    """Made-up words. Accented letters and stops are the model's own work; only the last four words need the whole way."""
    library = Tokenizer.from_file(os.path.join(folder, name))
    encode = chunk_table.word_encoder(library, before)
    words = ["plain", "déjà,", "größe!!!", "señor.'", "don't", "x1", "(see", "中文"]
    ids, sizes = encode(words)
    expected = [library.encode(before + w, add_special_tokens=False).ids for w in words]
    assert (ids.tolist(), sizes.tolist()) == (sum(expected, []), [*map(len, expected)])


def plain_alignments(texts, folder):
    """Groups and links of every text, and how many links each pair of ids has in all."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second, letters = plain_pieces(folder), alignment.byte_letters()
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        name = second.id_to_piece
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(name(i)[3:5], 16)]) if second.is_byte(i) else name(i).replace("▁", " ").encode() for i in b]
        if not text or any(b"".join(part) != f" {text}".encode() for part in (bytes_a, bytes_b)):
            found.append((0, 0, "", []))
            continue
        ends_a, ends_b = ([sum(map(len, part[: i + 1])) for i in range(len(part))] for part in (bytes_a, bytes_b))
        groups, links, last = [], [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            inside = lambda ids, ends, last=last, end=end: [str(i) for i, e in zip(ids, ends, strict=True) if last < e <= end]
            groups.append(f"{','.join(inside(a, ends_a))}|{','.join(inside(b, ends_b))}")
            links.append((a[ends_a.index(end)], b[ends_b.index(end)]))
            last = end
        counts.update(links)
        found.append((len(a), len(b), ";".join(groups), links))
    return found, counts


def test_alignments_equal_a_plain_version(spark, tmp_path, folder):
    texts = [t for t in TEXTS if not t or len(t) < 1000] + ["one two three", "tokenization, détokenisation"]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found, counts = plain_alignments(texts, folder)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = {r["doc_id"]: tuple(r)[1:] for r in queries.token_alignments(spark, str(tmp_path)).collect()}
    for i, (a, b, groups, links) in enumerate(found):
        sums = len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links)
        assert rows[i] == (a, b, groups.count(";") + bool(groups), *sums, hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    assert len(rows) == len(texts)


def test_alignment_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.token_alignments(spark, str(tmp_path)).count() == queries.piece_digests(spark, str(tmp_path)).count() == 0
