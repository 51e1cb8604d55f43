"""A character tagger in numpy: a bidirectional LSTM whose tags are chosen jointly by a CRF."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 12
PUNCTUATION = " \n@.+-()_%,:;/='\""
CLASSES = 5 + len(PUNCTUATION)  # padding, digit, lower, upper, other, then single marks
BATCH, RATE = 64, 0.02


def char_classes(texts: list[str], length: int) -> np.ndarray:
    """Class of each character, texts padded or cut to ``length``."""
    out = np.zeros((len(texts), length), np.int64)
    table = np.full(128, 4)
    table[48:58], table[97:123], table[65:91] = 1, 2, 3
    for i, c in enumerate(PUNCTUATION):
        table[ord(c)] = 5 + i
    for row, text in zip(out, texts):
        codes = np.frombuffer(text[:length].encode("utf-32-le", "surrogatepass"), np.uint32)
        row[:len(codes)] = np.where(codes < 128, table[np.minimum(codes, 127)], 4)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _lstm(classes: np.ndarray, inputs: np.ndarray, inner: np.ndarray):
    """Hidden states over time, and what the backward pass needs."""
    h = c = np.zeros((len(classes), HIDDEN), inner.dtype)
    states, kept = [], []
    for t in range(classes.shape[1]):
        z = inputs[classes[:, t]] + h @ inner
        gates = _sigmoid(z[:, :3 * HIDDEN])
        i, f, o = np.split(gates, 3, axis=1)
        g = np.tanh(z[:, 3 * HIDDEN:])
        before = (h, c)
        c = f * c + i * g
        h = o * np.tanh(c)
        states.append(h)
        kept.append((i, f, o, g, c, before))
    return np.stack(states, 1), kept


def _lstm_slopes(classes, inner, kept, slope):
    d_inputs, d_inner = np.zeros((CLASSES, 4 * HIDDEN), inner.dtype), np.zeros_like(inner)
    dh = dc = np.zeros((len(classes), HIDDEN), inner.dtype)
    chosen = np.eye(CLASSES, dtype=inner.dtype)[classes]
    for t in reversed(range(classes.shape[1])):
        i, f, o, g, c, (h_before, c_before) = kept[t]
        dh = dh + slope[:, t]
        tanh_c = np.tanh(c)
        dc = dc + dh * o * (1 - tanh_c ** 2)
        dz = np.hstack([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g ** 2)])
        d_inputs += chosen[:, t].T @ dz
        d_inner += h_before.T @ dz
        dh, dc = dz @ inner.T, dc * f
    return d_inputs, d_inner


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class Tagger:
    """Weights by name; tags are small integers, 0 for characters outside any span."""

    weights: dict[str, np.ndarray]

    def _run(self, classes: np.ndarray):
        w = self.weights
        ahead, kept_a = _lstm(classes, w["in_a"], w["inner_a"])
        back, kept_b = _lstm(classes[:, ::-1], w["in_b"], w["inner_b"])
        states = np.concatenate([ahead, back[:, ::-1]], axis=2)
        return states @ w["out"] + w["bias"], states, kept_a, kept_b

    def decode(self, classes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row, by Viterbi."""
        scores, _, _, _ = self._run(classes)
        best, back = scores[:, 0], []
        for t in range(1, classes.shape[1]):
            paths = best[:, :, None] + self.weights["steps"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def slopes(self, classes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient."""
        w, (n, length) = self.weights, classes.shape
        scores, states, kept_a, kept_b = self._run(classes)
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + w["steps"], 1) + scores[:, t]
            u = length - 1 - t
            back[:, u] = _log_sum(w["steps"] + (scores[:, u + 1] + back[:, u + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        d_scores = np.exp(ahead + back - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + w["steps"] + (scores + back)[:, 1:, None, :] - total[:, None, None, None])
        d_steps = pairs.sum(axis=(0, 1))
        rows, places = np.arange(n)[:, None], np.arange(length)
        loss = total.sum() - scores[rows, places, tags].sum() - w["steps"][tags[:, :-1], tags[:, 1:]].sum()
        d_scores[rows, places, tags] -= 1
        np.subtract.at(d_steps, (tags[:, :-1], tags[:, 1:]), 1)
        d_states = d_scores @ w["out"].T
        out = {"steps": d_steps, "out": np.einsum("bth,btk->hk", states, d_scores), "bias": d_scores.sum(axis=(0, 1))}
        out["in_a"], out["inner_a"] = _lstm_slopes(classes, w["inner_a"], kept_a, d_states[:, :, :HIDDEN])
        out["in_b"], out["inner_b"] = _lstm_slopes(classes[:, ::-1], w["inner_b"], kept_b, d_states[:, ::-1, HIDDEN:])
        return loss / n, {k: v / n for k, v in out.items()}


def train(classes: np.ndarray, tags: np.ndarray, n_tags: int, epochs: int) -> Tagger:
    """Fit by Adam on shuffled batches; the seed is fixed, so equal input gives equal weights."""
    draw = np.random.default_rng(0)
    normal = lambda *shape: draw.normal(0, 0.2, shape).astype(np.float32)
    model = Tagger({"in_a": normal(CLASSES, 4 * HIDDEN), "in_b": normal(CLASSES, 4 * HIDDEN),
                    "inner_a": normal(HIDDEN, 4 * HIDDEN), "inner_b": normal(HIDDEN, 4 * HIDDEN),
                    "out": normal(2 * HIDDEN, n_tags), "bias": np.zeros(n_tags, np.float32),
                    "steps": np.zeros((n_tags, n_tags), np.float32)})
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step, last = 0, epochs * -(-len(classes) // BATCH)
    for _ in range(epochs):
        order = draw.permutation(len(classes))
        for at in range(0, len(order), BATCH):
            own = order[at:at + BATCH]
            step += 1
            for k, d in model.slopes(classes[own], tags[own])[1].items():
                d = np.clip(d, -5, 5)
                first[k] += 0.1 * (d - first[k])
                second[k] += 0.01 * (d * d - second[k])
                scaled = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
                model.weights[k] = model.weights[k] - np.float32(RATE * (1 - step / (last + 1))) * scaled
    return model
