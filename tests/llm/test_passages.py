import random
import re

from pyspark.sql import functions as F

from tidemark.llm import personal_data as pd_
from tidemark.llm.decontaminate import ItemIndex, contaminated, item_matches, without_contaminated
from tidemark.llm.winnowing import fingerprint_text, likeness, winnow


def test_winnowing_keeps_rightmost_minima_of_every_window(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("abc") for _ in range(n)) for n in (0, 1, 2, 3, 9, 10, 11, 60)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    every = docs.select("text", winnow(F.col("text"), 3, 1).alias("all"), winnow(F.col("text"), 3, 4).alias("kept")).collect()
    last = (1 << 31) - 1
    for r in every:
        hashes = [(e >> 31, last - (e & last)) for e in r["all"]]
        windows = [hashes[i : i + 4] for i in range(max(1, len(hashes) - 3))] if hashes else []
        expected = sorted({min(w, key=lambda e: (e[0], -e[1])) for w in windows}, key=lambda e: e[1])
        assert [(e >> 31, last - (e & last)) for e in r["kept"]] == expected


def test_shared_runs_share_a_hash_and_likeness(spark):
    shared = " ".join(f"w{i}" for i in range(10))
    rows = [(f"x1 x2 {shared} x3", f"{shared} y1 y2 y3 y4"), ("a b", "a b"), (None, ""), ("a b c d", "")]
    found = spark.createDataFrame(rows, "a string, b string").select(likeness(winnow(F.col("a")), winnow(F.col("b"))).alias("l"), fingerprint_text(winnow(F.col("a"))).alias("f")).collect()
    assert 0 < found[0]["l"] < 1 and [r["l"] for r in found[1:]] == [1.0, 1.0, 0.0] and found[2]["f"] == ""


ITEMS = [(1, "What is the tallest mountain on the island of green birds? It is the old volcano in the north"), (2, "short item"), (3, None), (4, " ".join(f"t{i}" for i in range(150)))]


def test_leaks_are_found_in_any_case_and_partial_ones_are_not(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    filler = " ".join(f"f{i}" for i in range(300))
    texts = [f"{filler} {ITEMS[0][1].upper()}!!! {filler}", ITEMS[0][1].split("?")[0], f"{filler} a SHORT item", ITEMS[3][1] + " end", "item short", None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    assert {(r["doc_id"], r["item_id"]) for r in contaminated(docs, items).collect()} == {(0, 1), (2, 2), (3, 4)}
    kept = without_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6]
    assert contaminated(docs, items.limit(0)).count() == contaminated(docs.limit(0), items).count() == 0


def test_bounds_never_lose_a_unit():
    rng = random.Random(9)
    vocabulary = [f"v{i}" for i in range(60)]
    index = ItemIndex([(i, " ".join(rng.choices(vocabulary, k=rng.randint(3, 20)))) for i in range(40)], threshold=0.5)
    for _ in range(50):
        words = [w.encode() for w in rng.choices(vocabulary, k=40)]
        terms = {index.terms[w] for w in words if w in index.terms}
        full = {}
        for t in terms:
            for at in range(index.first[t], index.first[t + 1]):
                full[index.unit[at]] = full.get(index.unit[at], 0) + index.score[at]
        assert {u for _, u, _ in index.candidates(words)} == {u for u, s in full.items() if s >= 0.5}


def test_patterns_match_the_plain_expressions():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda s: re.sub("[^0-9]", "", s)
    valid = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")), "card": lambda s: 12 <= len(digits(s)) <= 19 and pd_.luhn(digits(s)), "phone": lambda s: 9 <= len(digits(s)) <= 15}
    rng = random.Random(10)
    for _ in range(30_000):
        text = "".join(rng.choice("ab@.1+ -90(") for _ in range(rng.randint(0, 30)))
        expected = pd_.in_order([(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if valid[k](m.group())])
        assert pd_.pattern_spans(text) == expected


def test_field_adds_looser_forms_and_keeps_exact_ones(spark):
    """All addresses and numbers are made up for the test."""
    rng = random.Random(11)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = [f"note {i} call +1 ({number(3)}) 555-{number(4)} or u{i}.x@mail{i % 9}.example.com at 10.{i % 200}.3.7 in {number(4)} rooms {number(16)}" for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = pd_.learn_field(docs)
    text = "ask ann at mail dot example dot com or bob@mail.example.com in 2024"
    rows = spark.createDataFrame([(text,), (None,), ("",), ("no data here",)], "text string").select(pd_.find_personal_data(F.col("text"), field).alias("f")).collect()
    assert [text[s["start"] : s["end"]] for s in rows[0]["f"]["exact"]] == ["bob@mail.example.com"]
    assert len(rows[0]["f"]["spans"]) == 2 and "ann at mail" in text[rows[0]["f"]["spans"][0]["start"] : rows[0]["f"]["spans"][0]["end"]]
    assert all(r["f"]["spans"] == [] for r in rows[1:])
    assert pd_.learn_field(docs.limit(0)).best("call 555") == []


def test_odd_rows(odd_docs, no_docs):
    index = ItemIndex([(1, "The cat sat on the mat and looked at the dog")])
    found = odd_docs.select("doc_id", F.size(item_matches(F.col("text"), index)).alias("n"), fingerprint_text(winnow(F.col("text"))).alias("f")).collect()
    assert sum(r["n"] for r in found) == 3 and len(found) == 10
    assert no_docs.select(winnow(F.col("text"))).count() == 0
