"""A small character tagger: a bidirectional LSTM with CRF transitions, in numpy.

Texts are arrays of symbols (see ``symbols``), cut into rows of one length. Arrays
are laid out with the rows of a batch last, so that every step works on whole blocks.
"""

from __future__ import annotations

import numpy as np

#: 0 fills rows up, 1 is any character outside ASCII, others have a symbol each.
SYMBOLS, FEATURES, HIDDEN = 130, 7, 12


def symbols(text: str) -> np.ndarray:
    """The symbol of every code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(points < 128, points + 2, 1).astype(np.int16)


def new_weights(tags: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Gates read the state, the features of a symbol and a constant; the state is kept at first."""
    gates = rng.normal(0, 0.15, (2, 4 * HIDDEN, HIDDEN + FEATURES + 1))
    gates[:, HIDDEN : 2 * HIDDEN, -1] = 0.5
    return {
        "symbols": rng.normal(0, 0.5, (SYMBOLS, FEATURES)).astype(np.float32), "gates": gates.astype(np.float32),
        "out": rng.normal(0, 0.1, (2, tags, HIDDEN)).astype(np.float32), "prior": np.zeros((tags, 1), np.float32), "moves": np.zeros((tags, tags), np.float32),
    }


def emissions(weights: dict[str, np.ndarray], rows: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Scores (length, tags, rows) of the tags at every place; ``trace`` gets what ``gradients`` needs.

    Input, forget and output gates are (tanh + 1) / 2, a logistic function of
    doubled input. The second direction runs over the reversed rows at the same time.
    """
    count, length = rows.shape
    features = np.ones((length, FEATURES + 1, count), np.float32)
    for k in range(FEATURES):
        features[:, k] = weights["symbols"][:, k][rows.T]
    state = np.zeros((2, HIDDEN + FEATURES + 1, count), np.float32)
    cell, gates = np.zeros((2, HIDDEN, count), np.float32), np.empty((2, 4 * HIDDEN, count), np.float32)
    found = np.empty((2, length, weights["prior"].shape[0], count), np.float32)
    h = HIDDEN
    for t in range(length):
        state[0, h:], state[1, h:] = features[t], features[length - 1 - t]
        np.matmul(weights["gates"], state, out=gates)
        np.tanh(gates, out=gates)
        gates[:, : 3 * h] *= 0.5
        gates[:, : 3 * h] += 0.5
        before = cell if trace is None else cell.copy()
        kept = gates[:, :h] * gates[:, 3 * h :]
        cell = np.multiply(before, gates[:, h : 2 * h], out=None if trace is not None else before)
        cell += kept
        bent = np.tanh(cell)
        if trace is not None:
            trace.append((state.copy(), gates.copy(), before, bent))
        np.multiply(gates[:, 2 * h : 3 * h], bent, out=state[:, :h])
        out = weights["out"] @ state[:, :h]
        found[0, t], found[1, length - 1 - t] = out[0], out[1]
    return found[0] + found[1] + weights["prior"]


def best_tags(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest tags (length, rows) under the scores of tags and of the ``moves`` between them."""
    length, _, count = scores.shape
    best = scores.copy()
    for t in range(1, length):
        best[t] += (best[t - 1][:, None] + moves[:, :, None]).max(axis=0)
    tags = np.empty((length, count), np.int8)
    tags[-1] = best[-1].argmax(axis=0)
    for t in range(length - 2, -1, -1):
        tags[t] = (best[t] + moves[:, tags[t + 1]]).argmax(axis=0)
    return tags


def may_hold_tags(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Rows whose best tags may be other than all 0: a run of others gains by some symbol, or by its moves."""
    inner = moves[1:, 1:].max() - moves[0, 0]
    around = moves[0, 1:].max() + moves[1:, 0].max() - 2 * moves[0, 0]
    gain = (scores[:, 1:].max(axis=1) - scores[:, 0]).max(axis=0)
    return gain + max(inner, 0) + max(around - max(inner, 0), 0) > 0


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def crf_gradients(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log likelihood of ``tags`` (length, rows), with its gradients by ``scores`` and ``moves``."""
    length, kinds, count = scores.shape
    ahead, back = scores.copy(), np.zeros_like(scores)
    for t in range(1, length):
        ahead[t] += _log_sum(ahead[t - 1][:, None] + moves[:, :, None], 0)
    for t in range(length - 2, -1, -1):
        back[t] = _log_sum(moves[:, :, None] + (scores[t + 1] + back[t + 1])[None], 1)
    total = _log_sum(ahead[-1], 0)
    by_score = np.exp(ahead + back - total)
    by_move = np.zeros_like(moves)
    for t in range(1, length):
        by_move += np.exp(ahead[t - 1][:, None] + moves[:, :, None] + (scores[t] + back[t])[None] - total).sum(axis=2)
    places = np.arange(length)[:, None], tags, np.arange(count)
    truth = scores[places].sum() + moves[tags[:-1], tags[1:]].sum()
    by_score[places] -= 1
    np.subtract.at(by_move, (tags[:-1], tags[1:]), 1)
    return float(total.sum() - truth) / count, by_score / count, by_move / count


def gradients(weights: dict[str, np.ndarray], rows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """The loss of a batch and its gradient by every weight."""
    trace: list = []
    scores = emissions(weights, rows, trace)
    loss, by_score, by_move = crf_gradients(scores, weights["moves"], tags.T)
    length, h, count = len(scores), HIDDEN, len(rows)
    found = {k: np.zeros_like(w) for k, w in weights.items()}
    found["moves"], found["prior"] = by_move, by_score.sum(axis=(0, 2))[:, None]
    by_state, by_cell = np.zeros((2, h, count), np.float32), np.zeros((2, h, count), np.float32)
    by_features = np.zeros((length, FEATURES, count), np.float32)
    for t in range(length - 1, -1, -1):
        state, gates, before, bent = trace[t]
        here = np.stack([by_score[t], by_score[length - 1 - t]])
        opened = gates[:, 2 * h : 3 * h]
        found["out"] += here @ (opened * bent).transpose(0, 2, 1)
        by_state = by_state + weights["out"].transpose(0, 2, 1) @ here
        by_cell = by_cell + by_state * opened * (1 - bent**2)
        by_gates = np.concatenate([by_cell * gates[:, 3 * h :], by_cell * before, by_state * bent, by_cell * gates[:, :h]], axis=1)
        by_gates[:, : 3 * h] *= 2 * gates[:, : 3 * h] * (1 - gates[:, : 3 * h])
        by_gates[:, 3 * h :] *= 1 - gates[:, 3 * h :] ** 2
        found["gates"] += by_gates @ state.transpose(0, 2, 1)
        by_input = weights["gates"].transpose(0, 2, 1) @ by_gates
        by_state, by_cell = by_input[:, :h], by_cell * gates[:, h : 2 * h]
        by_features[t] += by_input[0, h:-1]
        by_features[length - 1 - t] += by_input[1, h:-1]
    flat = rows.T.ravel()
    for k in range(FEATURES):
        found["symbols"][:, k] = np.bincount(flat, by_features[:, k].ravel(), SYMBOLS)
    return loss, found


def train(rows: np.ndarray, tags: np.ndarray, kinds: int, passes: int, batch: int = 64, rate: float = 0.01, seed: int = 1) -> dict[str, np.ndarray]:
    """Weights fitted to ``rows`` of symbols and their ``tags`` by Adam with a falling rate."""
    rng = np.random.default_rng(seed)
    weights = new_weights(kinds, rng)
    mean, spread = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    steps, step = passes * -(-len(rows) // batch), 0
    for _ in range(passes):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            picked = order[at : at + batch]
            _, found = gradients(weights, rows[picked], tags[picked])
            size = np.sqrt(sum(float((g**2).sum()) for g in found.values()))
            step += 1
            now = rate * (1 - (step - 1) / steps)
            for k, g in found.items():
                g = g * min(1.0, 5 / max(size, 1e-9))
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.001 * (g * g - spread[k])
                weights[k] -= (now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return weights
