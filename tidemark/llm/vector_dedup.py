"""Near-duplicate vectors found by counting collisions of one-dimensional projections.

Two vectors of one label link when their cosine reaches a threshold, which
bounds the distance between them. They then lie close in most random
projections. So every projection is sorted, a window is laid around each
vector's place in it, and partners are counted over all projections; pairs
that share enough windows are verified. The projections are at right angles,
so the squares of two vectors' distances in them add up to the square of their
distance at most. That limits how many windows a linked pair can miss, and no
link is lost.

* **Copies** are gathered first, wherever a batch holds several vectors
  within half the angle of their mean: such a ball's members all link, and it
  takes part as one vector with a radius. What the radii leave open between
  two balls is verified member by member.
* **Large labels** are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.rows import stored

PROJECTIONS = 32
BLOCK = 2048
BALL_MEMBERS = 512
SMALL_TABLE_ROWS = 100_000
MARGIN = 1e-9

BALLS = "ball long, label string, members array<long>, vectors binary, centre binary, radius double"


@lru_cache(maxsize=8)
def directions(size: int) -> np.ndarray:
    """Random directions at right angles, as columns, for vectors of ``size`` numbers."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, min(size, PROJECTIONS))))[0]


def collisions_needed(projections: int = PROJECTIONS) -> int:
    """How many windows every linked pair shares; the windows' width follows from it."""
    return projections - projections // 8


def gathered(unit: np.ndarray, angle: float) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Balls of rows of ``unit`` as (members, centre, radius); within a ball all pairs are less than ``angle`` apart."""
    near = unit @ unit.T >= np.cos(angle * 0.7)
    free = np.ones(len(unit), bool)
    for i in np.flatnonzero(near.sum(1) > 1):
        members = np.flatnonzero(near[i] & free)[:BALL_MEMBERS]
        if not free[i] or len(members) < 2:
            continue
        centre = unit[members].mean(0)
        centre /= np.linalg.norm(centre)
        away = np.arccos(np.clip(unit[members] @ centre, -1, 1))
        members, away = members[away < angle * 0.49], away[away < angle * 0.49]
        if len(members) > 1:
            free[members] = False
            yield members, centre, float(away.max())
    for i in np.flatnonzero(free):
        yield np.array([i]), unit[i], 0.0


def balls_of(rows: DataFrame, angle: float) -> DataFrame:
    """Vectors (``row``, ``label``, ``vector``) as balls of copies; zero vectors and those with gaps are left out."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            batch = batch.assign(size=[len(v) for v in batch["vector"]])
            for (label, _), part in batch.groupby(["label", "size"]):
                for at in range(0, len(part), BLOCK):
                    row = part["row"].to_numpy()[at : at + BLOCK]
                    vectors = np.stack(part["vector"].to_numpy()[at : at + BLOCK]).astype(float)
                    greatest = np.abs(vectors).max(1, initial=0)
                    good = np.isfinite(greatest) & (greatest > 0)
                    row, unit = row[good], vectors[good] / greatest[good, None]
                    unit /= np.linalg.norm(unit, axis=1)[:, None]
                    for members, centre, radius in gathered(unit, angle):
                        out.append((row[members].min(), label, row[members], unit[members].tobytes(), centre.tobytes(), radius))
            yield pd.DataFrame(out, columns=["ball", "label", "members", "vectors", "centre", "radius"])

    return rows.where("size(vector) > 0").mapInPandas(gather, BALLS)


def small(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if its rows are few; else left to a shuffled join."""
    return F.broadcast(table) if table.count() <= SMALL_TABLE_ROWS else table


def candidates(one: np.ndarray, two: np.ndarray, radius_one: np.ndarray, radius_two: np.ndarray, angle: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``one``, row of ``two``) that share enough windows around the rows of ``one``: all that can link, and some others."""
    found = [(np.zeros(0, int), np.zeros(0, int))]
    axes = directions(one.shape[1])
    projections = axes.shape[1]
    needed = collisions_needed(projections)
    place = one @ axes
    for single in (True, False):
        rows = np.flatnonzero((radius_two == 0) == single)
        if not len(rows):
            continue
        other = two[rows] @ axes
        order = np.argsort(other, axis=0)
        apart = 2 * np.sin(np.minimum(angle + radius_one + radius_two[rows].max(), np.pi) / 2)
        width = apart / sqrt(projections - needed + 1) + MARGIN
        sides = [(np.searchsorted(other[order[:, k], k], place[:, k] - width), np.searchsorted(other[order[:, k], k], place[:, k] + width, "right")) for k in range(projections)]
        edges = np.array(sides).transpose(2, 0, 1).tolist()
        columns = list(order.T)
        for i, windows in enumerate(edges):
            count = np.bincount(np.concatenate([c[lo:hi] for c, (lo, hi) in zip(columns, windows, strict=True)]), minlength=len(rows))
            hit = rows[count >= needed]
            found.append((np.full(len(hit), i), hit))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def stars(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest one that links between ``a`` and ``b`` reach."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            return least


def compared(balls: DataFrame, angle: float) -> DataFrame:
    """What comparing all balls of a label shows, as rows (``kind``, ``a``, ``b``, ``n``).

    ``count``: every member of ball ``a`` links with ``n`` more vectors.
    ``link``: the balls belong together. ``open``: the members must be verified.
    """
    key = ["label", "size"]
    rows = balls.select("ball", "label", F.size("members").alias("weight"), "centre", "radius", F.length("centre").alias("size"))
    blocks = stored(rows.groupBy(key).agg(F.ceil(F.count("*") / (4 * BLOCK)).cast("int").alias("blocks")))
    rows = rows.join(small(blocks), key).withColumn("own", F.pmod(F.xxhash64("ball"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
    groups = rows.groupBy(*key, "i", "j").agg(F.collect_list(F.struct("ball", "weight", "centre", "radius", "own")).alias("rows"))
    groups = groups.where("size(rows) > 1").select("i", "j", *[F.col(f"rows.{c}").alias(c) for c in ("ball", "weight", "centre", "radius", "own")])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for g in batch.itertuples():
                ball, weight, radius, own = (np.asarray(x) for x in (g.ball, g.weight, g.radius, g.own))
                centre = np.frombuffer(b"".join(g.centre)).reshape(len(ball), -1)
                first, second = np.flatnonzero(own == g.i), np.flatnonzero(own == g.j)
                a, b = candidates(centre[first], centre[second], radius[first], radius[second], angle)
                a, b = first[a], second[b]
                once = (a < b) | (g.i != g.j)
                a, b = a[once], b[once]
                cosine = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", centre[a[k : k + 65536]], centre[b[k : k + 65536]]) for k in range(0, len(a), 65536))])
                apart, slack = np.arccos(np.clip(cosine, -1, 1)), radius[a] + radius[b]
                single = slack == 0
                sure = np.where(single, cosine >= np.cos(angle), apart + slack < angle - MARGIN)
                maybe = ~single & ~sure & (apart - slack <= angle + MARGIN)
                more = np.bincount(a[sure], weight[b[sure]], len(ball)) + np.bincount(b[sure], weight[a[sure]], len(ball))
                least = stars(len(ball), a[sure], b[sure])
                n, l = np.flatnonzero(more), np.flatnonzero(least != np.arange(len(ball)))
                yield pd.DataFrame({"kind": "count", "a": ball[n], "b": ball[n], "n": more[n].astype(np.int64)})
                yield pd.DataFrame({"kind": "link", "a": ball[l], "b": ball[least[l]], "n": 0})
                yield pd.DataFrame({"kind": "open", "a": ball[a[maybe]], "b": ball[b[maybe]], "n": 0})

    return groups.mapInPandas(compare, "kind string, a long, b long, n long")


def verified(pairs: DataFrame, balls: DataFrame, angle: float) -> DataFrame:
    """Balls ``a`` and ``b`` compared member by member: ``linked`` vectors, how many partners each has, and the two balls."""
    side = lambda s: balls.select(F.col("ball").alias(s), F.col("members").alias(f"members_{s}"), F.col("vectors").alias(f"vectors_{s}"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                one, two = (np.frombuffer(v).reshape(len(m), -1) for v, m in ((p.vectors_a, p.members_a), (p.vectors_b, p.members_b)))
                near = one @ two.T >= np.cos(angle)
                row, n = np.append(p.members_a, p.members_b), np.append(near.sum(1), near.sum(0))
                yield pd.DataFrame({"row": row[n > 0], "n": n[n > 0], "a": p.a, "b": p.b})

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(verify, "row long, n long, a long, b long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Reads ``vec_id``, ``embedding`` and ``label``. Vectors link when their
    labels are equal and their cosine is at least ``cosine``. ``n_links``
    counts the vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable over links, and ``kept`` marks the vector of that id.
    Vectors without a label, without numbers, of length zero or with missing
    or infinite numbers link with nothing. Repeated rows are vectors of their
    own. A NULL id never lends a group its id unless it has no other.
    """
    angle = float(np.arccos(cosine))
    whole = F.when(~F.exists("embedding", lambda x: x.isNull()), F.col("embedding").cast("array<double>"))
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", F.col("label").cast("string").alias("label"), whole.alias("vector")))
    balls = stored(balls_of(rows.where("label IS NOT NULL").select("row", "label", "vector"), angle))
    found = stored(compared(balls, angle))
    checked = stored(verified(found.where("kind = 'open'").select("a", "b"), balls, angle))
    parts = connected_components(found.where("kind = 'link'").select("a", "b").union(checked.select("a", "b").distinct()))
    per_ball = found.where("kind = 'count'").groupBy(F.col("a").alias("ball")).agg(F.sum("n").alias("outside"))
    per_row = checked.groupBy("row").agg(F.sum("n").alias("checked"))
    members = balls.select("ball", (F.size("members") - 1).alias("inside"), F.explode("members").alias("row"))
    members = members.join(per_ball, "ball", "left").join(parts.withColumnRenamed("node", "ball"), "ball", "left")
    every = rows.select("row", "vec_id").join(members, "row", "left").join(per_row, "row", "left")
    zero = F.lit(0).cast("long")
    n_links = F.coalesce("inside", zero) + F.coalesce("outside", zero) + F.coalesce("checked", zero)
    every = stored(every.select("vec_id", n_links.alias("n_links"), F.coalesce("component", "ball", "row").alias("component")))
    heads = every.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return every.join(heads, "component").select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
