from collections import Counter
from math import isclose, log10

from pyspark.sql import functions as F

from tidemark.llm import language_model


def test_counts_and_base_scores_match_a_plain_version(odd_docs):
    training = F.coalesce(F.col("doc_id") < 6, F.lit(False))
    model, corpus = language_model.train(odd_docs, training, vocabulary_words=6)
    rows = language_model.score(model, corpus, "training").collect()
    texts = [((r["text"] or "").encode().lower().split() + [None], (r["doc_id"] or 9) < 6) for r in odd_docs.collect()]
    counts = Counter(w for words, known in texts if known for w in words)
    total = log10(counts.total() + len(counts) + 1)
    expected = sorted((len(words), sum(counts[w] > 0 for w in words), sum(log10(counts[w] + 1) - total for w in words)) for words, _ in texts)
    found = sorted((r["n_tokens"], r["n_known"], r["base_score"]) for r in rows)
    for a, b in zip(found, expected, strict=True):
        assert a[:2] == b[:2] and isclose(a[2], b[2], rel_tol=1e-8)
    assert {r["train_tokens"] for r in rows} == {counts.total()}
    assert all(r["score"] <= 0 for r in rows)


def test_context_helps_on_held_out_text(spark):
    """Two made-up languages that share no words: the words before tell which one continues."""
    lines = [" ".join(f"{'ab'[i % 2]}{(i * 7 + k * k) % 20}" for k in range(60)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    model, corpus = language_model.train(docs, F.col("doc_id") % 5 != 0)
    rows = language_model.score(model, corpus, "training").where("NOT training").collect()
    assert len(rows) == 80
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows) + 80 * 60 * 0.03


def test_context_tells_words_of_one_class_apart(spark):
    """A made-up language in which every word names the next one, while all words keep like company."""
    after = [(i * 37 + 11) % 400 for i in range(400)]
    lines = []
    for i in range(1500):
        word, line = (i * 13) % 400, []
        for _ in range(60):
            line.append(f"w{word}")
            word = after[word]
        lines.append(" ".join(line))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    model, corpus = language_model.train(docs, F.col("doc_id") % 5 != 0)
    rows = language_model.score(model, corpus, "training").where("NOT training").collect()
    gain = sum(r["score"] - r["base_score"] for r in rows) / sum(r["n_tokens"] for r in rows)
    assert gain > 1.0


def test_no_documents(no_docs):
    model, corpus = language_model.train(no_docs, F.lit(True))
    assert language_model.score(model, corpus).count() == 0
