"""Encoding, token counts, licences, languages, pages, archives, vectors and benchmark passages."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from geoweave.llm import archives, bpe, decontaminate, language, licences, neighbours, style_tree, token_counts

# Odd texts, made up for the tests.
ODD = [None, "", "  ", "Hello  World's <|endoftext|> 123", "é É́ ß\n\tx", "aaaaaaaaaaaaa haha", "日本語 ΣΑΣ ﬁ ½", "Ⱥ x\x85y\xa0z", "x" * 3000]


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_ids_and_decoding_equal_the_library(spark, tokenizers):
    path = os.path.join(tokenizers, bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    found = {r["id"]: r["ids"] for r in bpe.encode(_docs(spark, ODD), "doc_id", "text", path).collect()}
    assert found == {i: library.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(ODD)}


def test_lexicon_finds_exactly_its_words():
    words = sorted({bytes(random.Random(i).choices(b"abc", k=1 + i % 7)) for i in range(300)})
    lexicon = bpe.compile_lexicon(words)
    assert bpe.find_words([*words, b"abcabcabc", b"d"], lexicon).tolist() == [*range(len(words)), -1, -1]


def test_token_counts_equal_greedy_matching(spark, tokenizers):
    path = os.path.join(tokenizers, token_counts.VOCABULARY)
    vocabulary = set(token_counts.vocabulary_tokens(path))

    def greedy(word: bytes) -> int:
        count = 0
        while word:
            word = word[next(n for n in range(len(word), 0, -1) if word[:n] in vocabulary) :]
            count += 1
        return count

    found = token_counts.text_lengths(_docs(spark, ODD), "doc_id", "text", path).collect()
    assert {r["id"]: (r["words"], r["tokens"]) for r in found} == {
        i: (len(w := (text or "").encode().split()), sum(greedy(b" " + x) for x in w)) for i, text in enumerate(ODD)
    }


def test_licence_notices_tags_and_expressions(spark):
    text = "CC BY, cc-by 4.0\nThe MIT License.\n// SPDX-License-Identifier: GPL-3.0 OR (MIT AND BSD-3-Clause)"
    row, empty = licences.scan_licences(_docs(spark, [text, None]), "doc_id", "text").orderBy("id").collect()
    assert (row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (3, 0, 7, "cc-by,mit")
    assert row["expressions"] == ["gpl-3.0 mit bsd-3-clause and or"] and row["permissive"]
    assert (empty["n_words"], empty["n_base"], empty["first_word"], empty["labels"]) == (0, 0, None, "")


def test_language_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null and text is not null")
    rows = language.document_languages(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and sum(r["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows)
    assert language.LanguageModel(["en"], np.zeros((language.BUCKETS, 1)), np.ones(language.BUCKETS)).predict("12 !") == ("und", 0.0)


def test_each_text_is_predicted_once_under_a_filter(spark):
    model = language.LanguageModel(["en"], np.zeros((language.BUCKETS, 1)), np.ones(language.BUCKETS))
    found = _docs(spark, ODD).withColumn("found", language.predicted("text", model))
    kept = found.where("found.lang <> 'und' and found.score >= 0.3").select("doc_id", "found.lang")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r["doc_id"] for r in kept.collect()} == {3, 4, 5, 6, 7, 8}


def test_letters_beyond_the_basic_plane():
    # Emoji are no letters; Gothic and Deseret letters are.
    model = language.LanguageModel(["en"], np.zeros((language.BUCKETS, 1)), np.ones(language.BUCKETS))
    assert model.predict("😀🎉 🚀") == ("und", 0.0)
    assert model.predict("𐌰𐌱")[0] == "en" and language.ngrams("𐐀")[0].tolist() == language.ngrams("𐐨😀")[0].tolist()


def test_article_without_its_surroundings(spark):
    # An invented site: the box around "offer" repeats on every page and has no telling name.
    page = "<nav>menu</nav><div class=x7><p>offer</div><div class=y><h1>T{0}</h1><p>a&amp;b  {0} <b>c</b><br>d</div><footer>f"
    rows = [(i, "http://h.example.org/", page.format(i), "x") for i in range(6)] + [(6, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["id"]: r["text"] for r in style_tree.extract_articles(pages, "page_id", "url", "html").collect()}
    assert found == {i: f"T{i}\na&b {i} c d" for i in range(6)} | {6: ""}


def test_few_authors_stay_on_a_large_site(spark):
    # An invented site whose articles have one of two authors.
    page = "<article><div class=a>By A{0}</div><div class=b>text {1} of its own</div><div class=c>same</div></article>"
    rows = [(i, "http://h.example.org/", page.format(i % 2, i)) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["id"]: r["text"] for r in style_tree.extract_articles(pages, "page_id", "url", "html").collect()}
    assert found == {i: f"By A{i % 2}\ntext {i} of its own" for i in range(60)}


def test_both_arc_versions_and_warc_records():
    for version, more in ((1, b""), (2, b"200 - - 0 f ")):
        about = b"%d 0 x\nfields\n" % version
        parts = [b"filedesc://f 0.0.0.0 20200101000000 text/plain " + more + b"%d\n" % len(about) + about]
        blocks = [b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nx\n\r\n\r\ny", b"", b"plain"]
        parts += [b"http://a b/ 1.1.1.1 20200102030405 text/html " + more + b"%d\n" % len(b) + b for b in blocks]
        content = b"\n".join(parts) + b"\n"
        for stored in (content, zlib.compress(content, wbits=31)):
            found = list(archives.arc_records(stored))
            assert [block for *_, block in found] == blocks and found[0][1]["url"] == "http://a b/"
    row = {"record_id": "<urn:uuid:1>", "url": "u", "ip": "i", "date": "20200102030405", "mime": "m", "payload_bytes": 6}
    row |= {"payload_digest": "D", "block": blocks[0], "first_id": None}
    (fields, block), (again, head) = archives.warc_records(
        b"".join(archives.warc_record(r) + b"\r\n\r\n" for r in (row, row | {"first_id": "<urn:uuid:0>"}))
    )
    assert block == blocks[0] and fields["warc-date"] == "2020-01-02T03:04:05Z" and fields["warc-type"] == "response"
    assert again["warc-refers-to"] == "<urn:uuid:0>" and head.endswith(b"\r\n\r\n") and again["warc-type"] == "revisit"


def test_nearest_vectors_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None), (650, [0.0] * 16), (700, [float("nan")] * 16), (750, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = neighbours.nearest_vectors(table, "vec_id", "v", "vec_id % 50 = 0").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(600), -scores))[:5].tolist()
        hits += len(set(best) & {r["vec_id"] for r in found if r["query_id"] == query})
    assert len(found) == 60 and hits >= 54


def test_benchmark_passages_exact_and_edited(spark):
    words = [f"word{i}" for i in range(40)]
    edited = [words[0], "other", *words[2:]]
    clean = [f"else{i}" for i in range(200)]
    texts = [" ".join(clean), " ".join([*clean, *words, *clean]), " ".join([*clean, *edited]).upper(), None, "", "a b"]
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "A, b.")], "item_id long, text string")
    docs = _docs(spark, texts)
    found = decontaminate.benchmark_passages(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert {(r["id"], r["item_id"], r["first_word"]) for r in found} == {(1, 7, 200), (2, 7, 200), (5, 9, 0)}
    kept = decontaminate.without_benchmark(docs, "text", items, "item_id", "text")
    assert {r["doc_id"] for r in kept.collect()} == {0, 3, 4}
