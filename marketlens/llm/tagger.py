"""A character tagger: bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN, INPUT, TAGS = 16, 12, 5
#: Characters are told apart as ASCII codes, letters beyond it and other signs.
CLASSES = 130


def classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters = np.array([c.isalpha() for c in text], bool)
    return np.where(codes < 128, codes, np.where(letters, 128, 129)).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Tagger:
    """Windows of characters in, a score for each tag and character out."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        def make(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.25, shape).astype(np.float32)

        self.weights = {"embed": make(CLASSES, INPUT), "out": make(2 * HIDDEN, TAGS), "bias": make(TAGS), "next": make(TAGS, TAGS)}
        for side in ("right", "left"):
            self.weights[side] = make(INPUT + HIDDEN + 1, 4 * HIDDEN)

    def pass_over(self, x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction for x (steps, windows, inputs), and what the way back needs."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        one, out, memory = np.ones((x.shape[1], 1), np.float32), [], []
        for step in x:
            joined = np.hstack([step, h, one])
            gates = joined @ weights
            i, f, o = (sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, before = np.tanh(gates[:, 3 * HIDDEN :]), c
            c = f * before + i * g
            t = np.tanh(c)
            h = o * t
            out.append(h)
            memory.append((joined, i, f, o, g, before, t))
        return np.stack(out), memory

    def pass_back(self, grad: np.ndarray, memory: list, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total, inputs = np.zeros_like(weights), [None] * len(memory)
        dh = dc = np.zeros_like(grad[0])
        for k in reversed(range(len(memory))):
            joined, i, f, o, g, before, t = memory[k]
            dh = dh + grad[k]
            dc = dc + dh * o * (1 - t * t)
            gates = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - g * g)])
            total += joined.T @ gates
            back = gates @ weights.T
            inputs[k], dh, dc = back[:, :INPUT], back[:, INPUT : INPUT + HIDDEN], dc * f
        return np.stack(inputs), total

    def scores(self, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        """windows: (windows, steps) of classes; scores: (steps, windows, tags)."""
        w = self.weights
        x = w["embed"][windows.T]
        right, kept = self.pass_over(x, w["right"])
        left, kept_left = self.pass_over(x[::-1], w["left"])
        h = np.concatenate([right, left[::-1]], 2)
        return h @ w["out"] + w["bias"], (h, kept, kept_left)

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of the tag sequences."""
        w = self.weights
        scores, (h, kept, kept_left) = self.scores(windows)
        tags, n = tags.T, len(windows)
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for s in scores[1:]:
            ahead.append(logsum(ahead[-1][:, :, None] + w["next"], 1) + s)
        for s in scores[:0:-1]:
            behind.append(logsum(w["next"] + (s + behind[-1])[:, None, :], 2))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        total = logsum(ahead[-1], 1)
        grad = np.exp(ahead + behind - total[:, None]) - np.eye(TAGS)[tags]
        pairs = np.exp(ahead[:-1, :, :, None] + w["next"] + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        grad = (grad / n).astype(np.float32)
        dh = grad @ w["out"].T
        dx, right = self.pass_back(dh[:, :, :HIDDEN], kept, w["right"])
        dx_left, left = self.pass_back(dh[::-1, :, HIDDEN:], kept_left, w["left"])
        embed = np.zeros_like(w["embed"])
        np.add.at(embed, windows.T, dx + dx_left[::-1])
        return {"embed": embed, "out": np.einsum("swh,swt->ht", h, grad), "bias": grad.sum((0, 1)), "next": pairs / n, "right": right, "left": left}

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 400, size: int = 64, rate: float = 0.02) -> Tagger:
        """Adam over random batches; the same input gives the same model."""
        rng = np.random.default_rng(3)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1 if len(windows) else 1):
            rows = rng.integers(0, len(windows), size)
            for k, g in self.gradients(windows[rows], tags[rows]).items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                self.weights[k] = (self.weights[k] - rate * (1 - 0.9 * step / steps) * change).astype(np.float32)
        return self

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence for the scores (steps, tags) of a whole stretch."""
        best, back = scores[0], []
        for s in scores[1:]:
            ways = best[:, None] + self.weights["next"]
            back.append(ways.argmax(0))
            best = ways.max(0) + s
        path = [int(best.argmax())]
        for b in reversed(back):
            path.append(int(b[path[-1]]))
        return np.array(path[::-1])
