import random

from tidemark.llm.passage_dedup import without_repeats
from tidemark.llm.rows import marked


def test_passages_go_wherever_their_lines_break(spark):
    """A repeated passage goes if it is wrapped anew or starts inside a line, and so do short lines that recur."""
    rng = random.Random(8)
    # made-up words for the test
    words = lambda n: ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n)]
    passage, short = words(60), words(49)
    wrap = lambda w, n: "\n".join(" ".join(w[i : i + n]) for i in range(0, len(w), n))
    heads = [" ".join(words(9)) for _ in range(5)]
    rows = [
        (1, f"Read more\n{heads[0]}\n{' '.join(passage)}"),
        (2, f"Read more\n{heads[1]}\n{wrap(passage, 7)}"),
        (3, f"Read more\n{heads[2]} {' '.join(passage)} {heads[3]}"),
        (4, f"{heads[4]}\n{wrap(short, 8)}"),
        (5, f"{heads[3]}\n{wrap(short, 8)}"),
        (6, wrap(["so"] * 120, 10)),
        (7, None),
    ]
    found = {r["doc_id"]: r for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == 7
    assert all(found[i]["text"] == dict(rows)[i] and found[i]["dropped_lines"] == 0 for i in (1, 4, 7))
    assert found[2]["text"] == heads[1] and found[2]["dropped_lines"] == 10
    assert found[3]["text"] == f"{heads[2]} {heads[3]}" and found[3]["dropped_lines"] == 2
    assert found[5]["text"] == heads[3] and found[5]["dropped_lines"] == 7
    assert found[6]["text"] == wrap(["so"] * 10, 10) and found[6]["dropped_lines"] == 11


def test_odd_rows(odd_docs, no_docs):
    found = without_repeats(odd_docs)
    assert found.columns == [*odd_docs.columns, "dropped_lines"] and found.count() == odd_docs.count()
    assert without_repeats(no_docs).count() == 0


def test_other_columns_stay_whatever_their_names(spark):
    text = " ".join(f"w{i}" for i in range(70))
    names = ["key", "_key", "near", "_near", "row", "spans", "cut", "_cut", "map", "bits", "dropped"]
    rows = [(i, f"{text}{end}", *[f"{n}{i}" for n in names]) for i, end in enumerate(("", " more words", "\nnext line"))]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {', '.join(f'`{n}` string' for n in names)}")
    found = {r["doc_id"]: r for r in without_repeats(docs).collect()}
    assert [found[i]["text"] for i in range(3)] == [text, "more words", "next line"]
    assert all(found[i][n] == f"{n}{i}" for i in range(3) for n in names)


def test_marks_all_rows_whose_key_is_there_and_few_others(spark):
    keys = spark.range(3000).selectExpr("xxhash64(id * 7) AS k").checkpoint()
    rows = spark.range(21000).selectExpr("id % 7 = 0 AS there", "xxhash64(id) AS k")
    counts = {(r["there"], r["near"]): r["count"] for r in marked(rows, "k", keys).groupBy("there", "near").count().collect()}
    assert counts[True, True] == 3000 and (True, False) not in counts and counts[False, True] < 1800
    assert not marked(rows, "k", keys.limit(0)).where("near").count()
