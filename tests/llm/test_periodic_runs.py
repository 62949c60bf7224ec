import hashlib
import random

import pandas as pd
from pyspark.sql import functions as F

from tidemark.llm import periodic_runs
from tidemark.llm.periodic_runs import find_in_batch, periodic_run_report, runs_in_texts


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            whole = words[i : j + period]
            shorter = any(whole[p:] == whole[:-p] for p in range(1, period))
            if len(whole) >= max(6, 4 * period) and not shorter:
                found.append((i, len(whole), period))
            i = max(i + 1, j)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_text(rng):
    """Made-up words with stretches that repeat some of them."""
    words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([0, 1, 5, 7, 20, 120]))]
    for _ in range(rng.randint(0, 3) if words else 0):
        at, period = rng.randrange(len(words)), rng.randint(1, 9)
        words[at:at] = [words[(at + i % period) % len(words)] for i in range(rng.randint(0, 60))]
    return [w.encode() for w in words]


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(400):
        texts = [looping_text(rng) for _ in range(rng.randint(1, 4))]
        found = [[(r["start"], r["length"], r["period"]) for r in runs] for runs, _ in find_in_batch(texts)]
        assert found == [plain_runs(t) for t in texts]


def test_collapsed_text_keeps_the_first_period():
    text = "see the dog " * 5 + "and then no no no no no no more"
    found = runs_in_texts(pd.Series([text])).iloc[0]
    assert found["collapsed"] == "see the dog and then no more"


def test_batches_do_not_change_results(monkeypatch):
    rng = random.Random(4)
    texts = pd.Series([b" ".join(looping_text(rng)).decode() for _ in range(50)])
    whole = runs_in_texts(texts)
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", 40)
    assert runs_in_texts(texts).equals(whole)


def test_odd_rows_and_report(spark, odd_docs, no_docs):
    rows = periodic_run_report(odd_docs).collect()
    assert len(rows) == 10 and periodic_run_report(no_docs).count() == 0
    long = next(r for r in rows if r["n_runs"])
    assert (long["doc_id"], long["start"], long["length"], long["period"], long["exponent_milli"]) == (5, 0, 40_000, 1, 40_000_000)
    assert long["runs_sha256"] == hashlib.sha256(b"0,40000,1\n").hexdigest()
    assert long["collapsed_sha256"] == hashlib.sha256(b"word").hexdigest()
    blank = next(r for r in rows if r["doc_id"] == 2)
    assert (blank["n_runs"], blank["start"], blank["exponent_milli"]) == (0, None, None)
    assert blank["runs_sha256"] == blank["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_strongest_run_prefers_first_start_on_ties(spark):
    text = "a b a b a b a b . c d c d c d c d"
    row = periodic_run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).select(F.struct("n_runs", "start", "period")).first()[0]
    assert tuple(row) == (2, 0, 2)
