import random

import numpy as np
import xxhash

from tidemark.llm.components import connected_components
from tidemark.llm.simhash import fingerprint, fingerprint_links, keep_first_of_groups, near_duplicate_groups


def plain_fingerprint(text, size):
    words = text.encode().lower().split()
    grams = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(nodes, links):
    at = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(at[a], at[b])
            changed = changed or at[a] != low or at[b] != low
            at[a] = at[b] = low
    return at


def test_fingerprint_is_majority_of_shingle_hashes():
    rng = random.Random(1)
    for n in (0, 1, 3, 4, 5, 40):
        text = " ".join(rng.choice("ab cd EF gh é".split()) for _ in range(n))
        assert fingerprint(text, 4) % (1 << 64) == plain_fingerprint(text, 4)
    assert fingerprint(None, 4) == 0


def test_links_connect_exactly_what_brute_force_connects(spark):
    rng = random.Random(2)
    prints = set()
    for _ in range(60):
        seed = rng.getrandbits(64)
        for _ in range(6):
            prints.add(seed)
            for _ in range(rng.randint(1, 5)):
                seed ^= 1 << rng.randrange(64)
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    found = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"), 4).collect()
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    assert least_reachable(signed, [(r["a"], r["b"]) for r in found]) == least_reachable(signed, near)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 201), (201, 200), (300, 300)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {len({found[n] for n in part}) for part in (range(1, 41), range(100, 140), (200, 201))} == {1}
    assert len(set(found.values())) == 3 and 300 not in found
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == 10
    group = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] not in (None, 5)}
    assert group == {1: 1, 2: 2, 3: 2, 4: 2, 6: 5, 7: 7}
    assert next(r for r in rows if r["doc_id"] is None)["component_id"] == 1
    kept = keep_first_of_groups(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["score"] for r in kept.collect()) == [1, 2, 5, 6, 8]
    assert near_duplicate_groups(no_docs).count() == keep_first_of_groups(no_docs).count() == 0
