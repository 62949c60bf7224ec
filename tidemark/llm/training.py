"""Bounded samples of labelled texts for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_CLASS = 2000
SAMPLE_TEXT_BYTES = 32_768


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS, longest: int = SAMPLE_TEXT_BYTES
) -> list[tuple[str, int]]:
    """Up to ``per_class`` whole texts for each of the labels 0 and 1, in a stable order.

    Rows are drawn by a hash of ``doc_id``, so the sample doesn't depend on
    file layout. Texts over ``longest`` bytes are left to prediction, which
    bounds what comes to the driver by ``2 * per_class * longest`` bytes. An
    id labelled both ways counts as 1; NULL labels, ids and texts are skipped.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    order = F.xxhash64("doc_id")
    drawn = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class)
        drawn = part if drawn is None else drawn.union(part)
    texts = docs.where(F.octet_length("text") <= longest).select("doc_id", "text")
    rows = texts.join(F.broadcast(drawn), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
    return [(r["text"], r["label"]) for r in sorted(rows.collect(), key=lambda r: hash(r["doc_id"]))]
