"""Held-out accuracy on the test tables, and defined results for odd texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import functions as F

from watchkit.llm import decontamination, language, membership, toxicity, word_model
from watchkit.llm.membership import possible
from watchkit.llm.storage import MERGED_BYTES, bounded_batches


def test_language_of_held_out_documents(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    network = language.fit_language(docs, texts_per_language=80)
    found = language.with_language(docs.where(~toxicity.in_training()), network)
    right = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.97
    odd = {r.doc_id: r.lang_pred for r in language.with_language(odd_docs, network).collect()}
    assert odd[0] == odd[1] == odd[7] == "und" and odd[3] != "und"
    assert language.with_language(no_docs, network).count() == 0


def test_languages_of_short_texts_and_late_passages_are_learned(spark):
    # Made-up languages: each has letters of its own; b has short texts only, c and d begin with the same long line.
    letters, front = {"a": "abcde ", "b": "fghij ", "c": "klmno ", "d": "pqrst "}, {"c": "=" * 5000, "d": "=" * 5000}
    text = lambda lang, i, n: "".join(letters[lang][(i * k * k + k) % 6] for k in range(n))
    rows = [(4 * i + j, lang, front.get(lang, "") + text(lang, i, 30 + i % 9 if lang == "b" else 5000)) for i in range(40) for j, lang in enumerate(letters)]
    network = language.fit_language(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert network.languages == list(letters)
    for size in (40, 600):
        found = network.predict([text(lang, 5, size).encode() for lang in letters])
        assert found.argmax(1).tolist() == [0, 1, 2, 3]


def test_toxicity_of_held_out_documents(spark, data_root, odd_docs):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels)
    found = toxicity.with_toxicity(docs.join(labels, "doc_id").where(~toxicity.in_training()), model).toPandas()
    caught = found.toxicity >= 0.3
    assert (caught == (found.toxic == 1)).mean() > 0.97
    assert toxicity.with_toxicity(odd_docs, model).where("toxicity between 0 and 1").count() == odd_docs.count()


def test_toxicity_is_learned_from_every_labelled_document(spark):
    # Made-up insults: each occurs in few of many toxic texts, so any sample of them would miss some.
    words = ["".join(chr(97 + (i // 26**k + 7 * k) % 26) for k in range(3)) + "grumph" for i in range(180)]
    texts = [(i, f"you {words[i % 180]} there", 1) for i in range(9000)] + [(i, "you are welcome there", 0) for i in range(9000, 18000)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    spelling = toxicity.fit_spelling(rows)
    assert spelling.trigrams["elc"] == 9000
    found = toxicity.telling_beginnings(rows, spelling, 9000, 9000, 1000)
    assert {w + " " for w in words} <= set(found)


def test_disguised_words_are_restored():
    spelling = toxicity.SpellingModel(Counter({"loser": 5, "hello": 9, "there": 9}))  # made-up disguises follow
    assert [spelling.restore(w) for w in ("l0s3r", "looooser", "l.o.s.e.r", "hello")] == ["loser", "loser", "loser", "hello"]
    assert toxicity.plain_words("you l o s e r there") == ["you", "loser", "there"]


def test_long_disguises_are_restored():
    spelling = toxicity.SpellingModel(Counter({"loser": 5, "troublemakers": 5, "idiot": 5}))  # made-up disguises follow
    assert spelling.restore("l" + "o" * 40 + "ser") == "loser"
    assert spelling.restore(".".join("troublemakers")) == "troublemakers"
    assert spelling.restore("l0ser" * 40) == "loser" * 40
    assert [spelling.restore(w) for w in toxicity.plain_words("you i d ! o t")] == ["you", "idiot"]


def test_benchmark_items_are_found_with_edits(spark, odd_docs):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from the old stone bridge"
    edited = item.replace("quick", "quik").replace("seven", "sevens")
    texts = [f"x {item} y", f"X {edited.upper()}", item[: len(item) // 2], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, None), (7, " ")], "item_id long, text string")
    found = decontamination.with_found_items(docs, items).orderBy("doc_id").collect()
    assert [[(f.item_id, f.edits) for f in r.found_items] for r in found] == [[(5, 0)], [(5, 2)], [], [], []]
    assert decontamination.drop_contaminated(odd_docs, items).count() == odd_docs.count()
    assert decontamination.drop_contaminated(docs, items.where("false")).count() == 5


def test_word_scores(spark, odd_docs, no_docs):
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) + ["\0"] for r in odd_docs.collect()}
    train = Counter(w for i, words in texts.items() if i % 3 for w in words)
    n, size = sum(train.values()), len(train)
    found = word_model.with_word_scores(odd_docs, F.col("doc_id") % 3 == 0).collect()
    assert len(found) == len(texts)
    for r in found:
        words = texts[r.doc_id]
        base = sum(math.log10((train[w] + 0.5) / (n + 0.5 * (size + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(train[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert word_model.with_word_scores(no_docs, F.lit(False)).count() == 0


def test_common_words_are_not_gathered_in_one_task(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"the cat{i % 7} saw the dog{i % 5} and the end") for i in range(60)], "doc_id long, text string")
    held_out = F.col("doc_id") % 3 == 0
    plain = {r.doc_id: r for r in word_model.with_word_scores(docs, held_out).collect()}
    most, task = 50, word_model.partial_scores

    def watched(shared):
        def score(batches):
            held, uses = list(batches), Counter()
            for row in (r for b in held for r in b.to_pylist()):
                for word, n in zip(memoryview(row["words"]).cast("Q"), memoryview(row["uses"]).cast("I")):
                    uses[word] += n
            assert max(uses.values(), default=0) <= most
            yield from task(shared)(iter(held))

        return score

    monkeypatch.setattr(word_model, "COMMON_USES", most, raising=False)
    monkeypatch.setattr(word_model, "partial_scores", watched)
    found = word_model.with_word_scores(docs, held_out).collect()
    assert len(found) == len(plain) == 60
    for r in found:
        p = plain[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (p.n_tokens, p.n_known, p.train_tokens)
        assert math.isclose(r.base_score, p.base_score, rel_tol=1e-9) and abs(r.score - p.score) < 0.1 * r.n_tokens


def test_restaurants_start_from_exact_totals(spark):
    docs = spark.createDataFrame([(i, "cat dog cat dog", False) for i in range(5)], "doc_id long, text string, held_out boolean")
    pairs = docs.mapInArrow(word_model.pair_counts(24), word_model.PAIR_COUNTS).repartition(24, "part")
    totals = word_model.all_totals(pairs.mapInArrow(word_model.summed_pairs, word_model.PAIR_COUNTS), None)
    after = lambda end: totals[:, (ord(end[0]) << 8) + ord(end[1])].tolist()
    assert (after("at"), after("og"), after("\0\0")) == ([10, 1], [10, 2], [5, 1])
    assert totals[:, word_model.ROOT].tolist() == [4, 3]


def test_only_beginnings_of_several_toxic_texts_are_named(spark):
    # Made-up insults: five toxic texts share one of them, the other words occur once or in harmless texts.
    texts = [(f"blargface {'xyz'[i % 3]}once{i}", 1) for i in range(5)] + [(f"harmless word{i}", 0) for i in range(9)]
    rows = spark.createDataFrame(texts, "text string, toxic int")
    common = toxicity.common_beginnings(rows, spark.sparkContext.broadcast(toxicity.fit_spelling(rows)))
    assert possible(common.value, crc32(b"blargface ")) and possible(common.value, crc32(b"blar"))
    assert not any(possible(common.value, crc32(w)) for w in (b"xonce0 ", b"harmless ", b"harm"))


def test_labels_are_joined_exactly(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 900 if i < 990 else None, f"text {i}") for i in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 6 // 3) for i in range(0, 1200, 3)], "doc_id long, label int")
    expected = sorted(map(tuple, docs.join(labels, "doc_id").collect()))
    assert sorted(map(tuple, membership.labelled(docs, labels).collect())) == expected
    assert membership.labelled(docs, labels.where("doc_id < 0")).count() == 0
    monkeypatch.setattr(membership, "guessed_label", lambda *filters: F.lit(-1))  # leaves every document in doubt
    assert sorted(map(tuple, membership.labelled(docs, labels).collect())) == expected


def test_long_texts_reach_tasks_in_small_batches(spark):
    docs = spark.range(0, 200, 1, 1).select(F.expr("repeat('long text ', 10000)").alias("text"))
    bounded_batches(spark)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    assert docs.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] <= MERGED_BYTES
