"""A hashed maximum-entropy language model over distributed text.

The probability of a token is that of its class given the words before it,
times that of the word among its class, also given the words before it.
Classes are groups of words found in like company. A class with many words is
split into branches, and these again, so each choice is a softmax over at most
``CLASSES`` outcomes. All choices use hashed features of the history (the last
word, the one before it skipping a word, and both together), trained by
stochastic gradient updates on all executors whose results are averaged.

Frequent words are known to every task. All others share one class, in which
each has its plain share of the counts. These grow with the corpus and stay in
a distributed table that rare words are joined to.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tidemark.llm.rows import id_and_text, stored

VOCABULARY = 60_000
CLASSES = 32
BUCKETS = 8192
WORD_BUCKETS = 24_576
# Choices within a class start with far shorter steps: their contexts are rarer, and a few examples mislead.
# Set on two small invented languages; not tuned on real text.
WORD_CAUTION = 3000.0
COMPANY = 16
MARKERS = 256
ROUNDS = 2
TOKENS_AT_ONCE = 1 << 18
STEP_TOKENS = 1024
RARE, START = 65_535, 65_534


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, ASCII letters lower-cased."""
    return text.encode().lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """(``word``, ``n``) over all of ``texts``; the end of a text is not a word here."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(words_of(text.as_py()))
                if len(total) > 300_000:
                    yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])
                    total.clear()
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """At most ``most`` words with their counts, most frequent first: all that occur more often than some count.

    That count is read off the number of words with each count, so nothing
    but the words themselves comes to the driver.
    """
    least, room = 0, most
    for r in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        room -= r["count"]
        if room < 0:
            least = r["n"]
            break
    rows = counts.where(F.col("n") > least).collect()
    return sorted(((bytes(r["word"]), r["n"]) for r in rows), key=lambda w: (-w[1], w[0]))


def encoded(docs: DataFrame, vocabulary: dict[bytes, int], *extra: str) -> DataFrame:
    """Documents as 16-bit word numbers (``ids``) with the hashes of words outside the ``vocabulary`` (``rare``)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = docs.select("doc_id", *extra).schema.add("row", "long").add("n_words", "long").add("ids", "binary").add("rare", ArrayType(LongType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.get
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sizes, ids, rare = [], [], []
                for text in part["text"]:
                    words = words_of(text.as_py())
                    own = np.fromiter(map(known, words, repeat(RARE)), np.uint16, len(words))
                    sizes.append(len(words))
                    ids.append(own.tobytes())
                    rare.append(np.array([xxhash.xxh64_intdigest(words[i]) for i in np.flatnonzero(own == RARE)], np.uint64).view(np.int64))
                kept = [part[c] for c in ("doc_id", *extra, "row")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(rare, pa.list_(pa.int64()))], schema.names)

    return docs.select("doc_id", *extra, F.monotonically_increasing_id().alias("row"), "text").mapInArrow(encode, schema)


def _histories(ids: list[bytes], end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens of several documents in a row, each document with its end, as (document, token, its three feature buckets)."""
    group: list[np.ndarray] = []
    first = size = 0

    def flat(first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        of = np.repeat(np.arange(first, first + len(group)), [len(g) for g in group])
        all_ids = np.concatenate(group)
        real = all_ids != START
        last, skip = np.roll(all_ids, 1), np.roll(all_ids, 2)
        both = (last * 40_503 + skip * 2_654_435 + 12_345) >> 5
        features = np.stack([last % (BUCKETS // 4), BUCKETS // 4 + skip % (BUCKETS // 4), BUCKETS // 2 + both % (BUCKETS // 2)], 1)
        return of[real], all_ids[real], features[real]

    for k, own in enumerate(ids):
        group.append(np.concatenate(([START, START], np.frombuffer(own, "<u2").astype(np.int64), [end])))
        size += len(group[-1])
        if size > TOKENS_AT_ONCE:
            yield flat(first)
            first, size = k + 1, 0
            group.clear()
    if group:
        yield flat(first)


def _binary_column(batch: pa.RecordBatch) -> list[bytes]:
    return batch["ids"].to_pylist()


def word_classes(corpus: DataFrame, words: int, end: int) -> np.ndarray:
    """A class for each vocabulary word: k-means over the frequent words found next to it.

    The end of a text and the rare words have classes of their own.
    """
    markers = np.zeros((START + 2, COMPANY), np.float32)
    markers[:MARKERS] = np.random.default_rng(3).standard_normal((MARKERS, COMPANY))
    names = [f"c{k}" for k in range(COMPANY)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((START + 2, COMPANY))
        for batch in batches:
            for _, tokens, _ in _histories(_binary_column(batch), end):
                near = markers[np.roll(tokens, 1)] + markers[np.roll(tokens, -1)]
                for k in range(COMPANY):
                    total[:, k] += np.bincount(tokens, near[:, k], START + 2)
        at = np.flatnonzero(total[:words].any(1))
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), *[pa.array(total[at, k].astype(np.float32)) for k in range(COMPANY)]], ["word", *names])

    sums = corpus.select("ids").mapInArrow(gather, "word long, " + ", ".join(f"{n} float" for n in names)).groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    company = np.zeros((words, COMPANY))
    company[sums["word"]] = sums[names]
    company /= np.maximum(np.linalg.norm(company, axis=1, keepdims=True), 1e-9)
    centres = company[np.linspace(0, max(0, min(words, 4 * MARKERS) - 1), CLASSES - 2).astype(int)] if words else company
    for _ in range(15 if words else 0):
        near = (company @ centres.T).argmax(1)
        for k in range(len(centres)):
            if (near == k).any():
                centres[k] = company[near == k].mean(0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    classes = np.full(START + 2, CLASSES - 1)
    classes[:words] = (company @ centres.T).argmax(1) if words else 0
    classes[end] = CLASSES - 2
    return classes


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


@dataclass
class Choices:
    """The choices that lead to each token: first its class, then branches of the class until the word is alone.

    ``nodes`` and ``outcomes`` have a row for each choice in turn and a column
    for each token; a node of -1 means that nothing is left to choose. ``prior``
    has the log share of every outcome of a node.
    """

    nodes: np.ndarray
    outcomes: np.ndarray
    prior: np.ndarray

    def of(self, tokens: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All choices for ``tokens``: (place in ``tokens``, node, outcome, the three feature buckets)."""
        found = [(np.arange(len(tokens)), np.zeros(len(tokens), int), self.outcomes[0][tokens], features)]
        for nodes, outcomes in zip(self.nodes[1:], self.outcomes[1:], strict=True):
            at = np.flatnonzero(nodes[tokens] >= 0)
            node = nodes[tokens[at]]
            mixed = (features[at] * 2_654_435_761 + node[:, None] * 97_531_357) >> 9
            found.append((at, node, outcomes[tokens[at]], BUCKETS + mixed % WORD_BUCKETS))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def word_choices(classes: np.ndarray, known: np.ndarray, class_counts: np.ndarray, end: int) -> Choices:
    """Splits every class into branches of about equal counts, so that frequent words need few choices."""
    nodes, outcomes = [np.zeros(START + 2, int)], [classes]
    priors = [np.log(class_counts / class_counts.sum())]
    open_ = [(1, np.flatnonzero(classes[:end] == c)) for c in range(CLASSES - 2)]
    while open_:
        level, words = open_.pop()
        if len(words) < 2:
            continue
        if level == len(nodes):
            nodes.append(np.full(START + 2, -1))
            outcomes.append(np.zeros(START + 2, int))
        n = known[words].astype(float)
        branch = ((np.cumsum(n) - n / 2) / n.sum() * CLASSES).astype(int)
        nodes[level][words], outcomes[level][words] = len(priors), branch
        share = np.bincount(branch, n, CLASSES) / n.sum()
        priors.append(np.log(share, out=np.full(CLASSES, -np.inf), where=share > 0))
        open_ += [(level + 1, words[branch == k]) for k in np.unique(branch)]
    return Choices(np.stack(nodes), np.stack(outcomes), np.stack(priors).astype(np.float32))


def train_choices(corpus: DataFrame, choices: Choices, end: int, rate: float = 0.15) -> np.ndarray:
    """Weights of all outcomes for every feature bucket, from one pass over all of ``corpus`` in ``ROUNDS`` parts.

    Each task takes gradient steps over its documents from the shared weights.
    Between the parts every bucket gets the average of the tasks that saw it.
    """
    size = BUCKETS + WORD_BUCKETS
    weights = np.zeros((size, CLASSES), np.float32)
    names = [f"w{k}" for k in range(CLASSES)]
    tree = corpus.sparkSession.sparkContext.broadcast(choices)
    for part in range(ROUNDS):
        shared = corpus.sparkSession.sparkContext.broadcast(weights)

        def descend(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, square = shared.value.copy(), np.full((size, CLASSES), 1.0, np.float32)
            square[BUCKETS:] = WORD_CAUTION
            seen = np.zeros(size, bool)
            for batch in batches:
                for _, tokens, features in _histories(_binary_column(batch), end):
                    for at in range(0, len(tokens), STEP_TOKENS):
                        _, node, y, f = tree.value.of(tokens[at : at + STEP_TOKENS], features[at : at + STEP_TOKENS])
                        miss = own[f[:, 0]] + own[f[:, 1]] + own[f[:, 2]] + tree.value.prior[node]
                        miss = np.exp(miss - miss.max(1, keepdims=True))
                        miss /= miss.sum(1, keepdims=True)
                        miss[np.arange(len(y)), y] -= 1
                        for k in range(f.shape[1]):
                            order = np.argsort(f[:, k].astype(np.uint16), kind="stable")
                            bucket = f[order, k]
                            first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
                            bucket, slope = bucket[first], np.add.reduceat(miss[order], first)
                            total = square[bucket] + slope * slope
                            square[bucket] = total
                            own[bucket] -= rate * slope / np.sqrt(total)
                            seen[bucket] = True
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), *[pa.array(own[at, k]) for k in range(CLASSES)]], ["bucket", *names])

        rows = corpus.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == part).select("ids")
        means = rows.mapInArrow(descend, "bucket long, " + ", ".join(f"{n} float" for n in names)).groupBy("bucket").agg(*[F.avg(n).alias(n) for n in names]).toPandas()
        weights = weights.copy()
        weights[means["bucket"]] = means[names]
    return weights


@dataclass
class LanguageModel:
    """Counts and weights learned from a corpus. ``counts`` has the hash and count of every word outside the vocabulary."""

    vocabulary: dict[bytes, int]
    end: int
    known: np.ndarray
    counts: DataFrame
    tokens: int
    types: int
    rare_mass: int
    choices: Choices
    weights: np.ndarray


def train(docs: DataFrame, training: Column, vocabulary_words: int = VOCABULARY) -> tuple[LanguageModel, DataFrame]:
    """A model learned from the rows of ``docs`` for which ``training`` holds, and all rows encoded for :func:`score`."""
    texts = id_and_text(docs.withColumn("text", F.coalesce("text", F.lit(""))).select("doc_id", "text", training.alias("training")), "training")
    counts = stored(word_counts(texts.where("training")))
    top = frequent_words(counts, vocabulary_words)
    vocabulary = {word: i for i, (word, _) in enumerate(top)}
    end = len(vocabulary)
    corpus = stored(encoded(texts, vocabulary, "training"))
    learned = corpus.where("training")
    texts_seen = learned.count()
    total = counts.agg(F.count("*").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    known = np.zeros(START + 2, np.int64)
    known[:end], known[end] = [n for _, n in top], texts_seen
    rare_count = total["n"] - int(known[:end].sum())
    rare_mass = rare_count + total["v"] - end + 1
    classes = word_classes(learned, end, end)
    class_counts = np.bincount(classes, known, CLASSES) + 0.5
    class_counts[CLASSES - 1] += rare_mass
    choices = word_choices(classes, known, class_counts, end)
    weights = train_choices(learned, choices, end)
    hashed = _hashed(counts.where(F.col("n") < top[-1][1]) if top else counts)
    return LanguageModel(vocabulary, end, known, hashed, total["n"] + texts_seen, total["v"] + (texts_seen > 0), rare_mass, choices, weights), corpus


def _hashed(counts: DataFrame) -> DataFrame:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array([xxhash.xxh64_intdigest(w) for w in batch["word"].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch["n"]], ["word", "n"])

    return counts.mapInArrow(digest, "word long, n long")


def score(model: LanguageModel, corpus: DataFrame, *extra: str) -> DataFrame:
    """Log10 probabilities of encoded documents.

    One row for each: ``doc_id``, ``extra``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (single-token counts plus one) and ``score`` (the model's).
    """
    m = model
    rare_share = float(np.log10(m.rare_mass))
    total = float(np.log10(m.tokens + m.types + 1))
    base = np.log10(m.known + 1.0) - total
    base[RARE] = -total
    kept = ["doc_id", *extra, "row", "n_words"]
    schema = corpus.select(*kept).schema.add("n_seen", "long").add("base", "double").add("model", "double")
    end = m.end
    shared = corpus.sparkSession.sparkContext.broadcast((m.choices, m.weights))
    counted = m.known > 0

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choices, weights = shared.value
        for batch in batches:
            n, b, s = (np.zeros(batch.num_rows) for _ in range(3))
            for of, tokens, features in _histories(_binary_column(batch), end):
                n += np.bincount(of, counted[tokens], batch.num_rows)
                b += np.bincount(of, base[tokens], batch.num_rows)
                for at in range(0, len(tokens), STEP_TOKENS):
                    t = tokens[at : at + STEP_TOKENS]
                    place, node, y, f = choices.of(t, features[at : at + STEP_TOKENS])
                    logs = _log_softmax(weights[f[:, 0]] + weights[f[:, 1]] + weights[f[:, 2]] + choices.prior[node])[np.arange(len(y)), y]
                    logs = np.bincount(place, logs, len(t)) / np.log(10) - rare_share * (t == RARE)
                    s += np.bincount(of[at : at + STEP_TOKENS], logs, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(n.astype(np.int64)), pa.array(b), pa.array(s)], schema.names)

    dense = corpus.select(*kept, "ids").mapInArrow(scores, schema)
    rare = corpus.select("row", F.explode("rare").alias("word")).join(m.counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_seen"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    n_tokens = F.col("n_words") + 1
    return dense.join(rare, "row", "left").select(
        "doc_id",
        *extra,
        n_tokens.alias("n_tokens"),
        (F.col("n_seen") + F.coalesce("rare_seen", F.lit(0))).alias("n_known"),
        F.lit(m.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log).alias("base_score"),
        (F.col("model") + rare_log).alias("score"),
    )
