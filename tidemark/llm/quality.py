"""Text quality by a small byte-level convolutional network in numpy.

Learned filters of eight bytes slide over the text in steps of four. Their
responses are max-pooled within overlapping chunks of 512 bytes that cover the
whole document, a hidden layer judges each chunk, and the strongest chunk
responses combine into one probability. The hidden layer sees which filters
stay silent in a chunk, so it also notices text that repeats itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

STEP = 4
HALF = 256
PIECE = 1 << 18
CUTOFF = 0.3

Params = dict[str, np.ndarray]


def _start(seed: int, embed: int, filters: int, hidden: int) -> Params:
    rng = np.random.default_rng(seed)
    shapes = {"bytes": (256, embed), "now": (STEP * embed, filters), "next": (STEP * embed, filters), "filter_bias": (filters,), "hidden": (filters, hidden), "hidden_bias": (hidden,), "out": (hidden,), "out_bias": (1,)}
    scale = {"bytes": 0.5, "now": 0.2, "next": 0.2, "hidden": 0.25, "out": 0.25}
    return {k: (rng.standard_normal(s) * scale.get(k, 0)).astype(np.float32) for k, s in shapes.items()}


def pieces(text: str | None) -> list[bytes]:
    """A text's bytes in pieces that overlap by half a chunk, each padded to whole half-chunks."""
    data = (text or "").encode("utf-8", "replace")
    cut = [data[i : i + PIECE + HALF] for i in range(0, max(1, len(data) - HALF), PIECE)]
    return [p + bytes(-len(p) % HALF or (HALF if not p else 0)) for p in cut]


def _forward(params: Params, parts: Sequence[bytes]) -> dict[str, np.ndarray]:
    data = np.frombuffer(b"".join(parts), np.uint8)
    halves = np.array([len(p) // HALF for p in parts])
    starts = np.concatenate(([0], np.cumsum(halves)[:-1]))
    x = params["bytes"][data].reshape(len(data) // STEP, -1)
    after = x @ params["next"]
    after[starts * (HALF // STEP)] = 0
    seen = x @ params["now"]
    seen[:-1] += after[1:]
    seen = seen.reshape(-1, HALF // STEP, seen.shape[1])
    top = seen.max(1)
    beside = np.arange(len(top)) + 1
    last = starts + halves - 1
    beside[last] = np.maximum(last - 1, starts)
    chunk = np.maximum(np.maximum(top, top[beside]) + params["filter_bias"], 0)
    judged = np.maximum(chunk @ params["hidden"] + params["hidden_bias"], 0)
    best = np.maximum.reduceat(judged, starts)
    return {"data": data, "x": x, "seen": seen, "top": top, "beside": beside, "chunk": chunk, "judged": judged, "best": best, "starts": starts, "halves": halves}


def _gradients(params: Params, parts: Sequence[bytes], label: np.ndarray) -> Params:
    f = _forward(params, parts)
    p = 1 / (1 + np.exp(-(f["best"] @ params["out"] + params["out_bias"])))
    miss = ((p - label) / len(label)).astype(np.float32)
    g: Params = {"out": f["best"].T @ miss, "out_bias": miss.sum(keepdims=True)}
    of = np.repeat(np.arange(len(parts)), f["halves"])
    strongest = (f["judged"] == f["best"][of]).astype(np.float32)  # chunks that tie share the slope, and so do places in a chunk
    strongest /= np.add.reduceat(strongest, f["starts"])[of]
    judged = (miss[:, None] * params["out"])[of] * strongest * (f["judged"] > 0)
    g["hidden"], g["hidden_bias"] = f["chunk"].T @ judged, judged.sum(0)
    chunk = judged @ params["hidden"].T * (f["chunk"] > 0)
    g["filter_bias"] = chunk.sum(0)
    own = f["top"] >= f["top"][f["beside"]]
    top = chunk * own
    np.add.at(top, f["beside"], chunk * ~own)
    places = f["seen"] == f["top"][:, None]
    seen = (places * (top / places.sum(1))[:, None]).reshape(-1, top.shape[1])
    later = np.concatenate((np.zeros((1, seen.shape[1]), np.float32), seen[:-1]))
    later[f["starts"] * (HALF // STEP)] = 0
    g["now"], g["next"] = f["x"].T @ seen, f["x"].T @ later
    x = (seen @ params["now"].T + later @ params["next"].T).reshape(len(f["data"]), -1)
    g["bytes"] = np.stack([np.bincount(f["data"], x[:, k], 256) for k in range(x.shape[1])], 1).astype(np.float32)
    return g


def train(examples: Sequence[tuple[str, int]], steps: int = 800, batch: int = 32, rate: float = 0.004, embed: int = 8, filters: int = 32, hidden: int = 16, seed: int = 7) -> Params | None:
    """Fit the network to (text, label) pairs with Adam; None if a label is missing from them.

    Both labels weigh as often as they occur in ``examples``.
    """
    if len({label for _, label in examples}) < 2:
        return None
    params = _start(seed, embed, filters, hidden)
    rng = np.random.default_rng(seed)
    data = [(pieces(t)[0], y) for t, y in examples]
    mean = {k: np.zeros_like(v) for k, v in params.items()}
    square = {k: np.zeros_like(v) for k, v in params.items()}
    order: list[int] = []
    for step in range(1, steps + 1):
        if len(order) < batch:
            order += rng.permutation(len(data)).tolist()
        chosen, order = [data[i] for i in order[:batch]], order[batch:]
        g = _gradients(params, [p for p, _ in chosen], np.array([y for _, y in chosen], np.float32))
        pace = rate * (1 - step / (steps + 1))
        for k, v in g.items():
            mean[k] += 0.1 * (v - mean[k])
            square[k] += 0.01 * (v * v - square[k])
            params[k] -= (pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return params


def probabilities(params: Params, texts: Sequence[str | None], group_bytes: int = 1 << 19) -> np.ndarray:
    """The probability of label 1 for each text, over all of its bytes."""
    best = np.zeros((len(texts), len(params["out"])), np.float32)
    parts: list[bytes] = []
    of: list[int] = []
    size = 0

    def flush() -> None:
        if parts:
            np.maximum.at(best, of, _forward(params, parts)["best"])
            parts.clear()
            of.clear()

    for i, text in enumerate(texts):
        for piece in pieces(text):
            parts.append(piece)
            of.append(i)
            size += len(piece)
            if size >= group_bytes:
                flush()
                size = 0
    flush()
    return 1 / (1 + np.exp(-(best @ params["out"] + params["out_bias"]).astype(np.float64)))


def quality_score(text: Column, params: Params | None) -> Column:
    """Probability (0 to 1) that each text is of good quality.

    NULL counts as the empty text. Without a trained model every text gets
    1, so that nothing is rejected for want of labels.
    """
    if params is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(probabilities(params, texts))

    return score(text)
