"""A character tagger: a bidirectional LSTM scored by a linear-chain CRF, in numpy."""

from __future__ import annotations

import numpy as np

PAD = 256
EMBEDDED, HIDDEN = 12, 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Scores every tag for every character; ``best_path`` picks the best tag sequence."""

    def __init__(self, tags: int, seed: int = 5):
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        self.p = {
            "embed": normal(PAD + 1, EMBEDDED) * 8,
            "out": normal(2 * HIDDEN, tags),
            "bias": np.zeros(tags, np.float32),
            "next": np.zeros((tags, tags), np.float32),
        }
        for side in "fb":
            self.p["in_" + side] = normal(EMBEDDED, 4 * HIDDEN)
            self.p["back_" + side] = normal(HIDDEN, 4 * HIDDEN)
            self.p["gate_" + side] = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)

    def _run(self, x: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        """LSTM states over time; ``x`` is (time, rows, values)."""
        p, h, steps = self.p, HIDDEN, []
        state = cell = np.zeros((x.shape[1], h), np.float32)
        out = np.empty((*x.shape[:2], h), np.float32)
        driven = x @ p["in_" + side] + p["gate_" + side]
        for t in range(len(x)):
            z = driven[t] + state @ p["back_" + side]
            gates, new = _sigmoid(z[:, : 3 * h]), np.tanh(z[:, 3 * h :])
            before, cell = cell, gates[:, h : 2 * h] * cell + gates[:, :h] * new
            squashed = np.tanh(cell)
            if keep:
                steps.append((state, before, gates, new, squashed))
            out[t] = state = gates[:, 2 * h :] * squashed
        return out, steps

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores (rows, time, tags) of character codes (rows, time)."""
        x = self.p["embed"][codes.T]
        both = np.concatenate([self._run(x, "f", False)[0], self._run(x[::-1], "b", False)[0][::-1]], axis=2)
        return (both @ self.p["out"] + self.p["bias"]).transpose(1, 0, 2)

    def gradients(self, codes: np.ndarray, gold: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Negative log-likelihood per row of the gold tags, and its gradients."""
        p, h = self.p, HIDDEN
        codes, gold = codes.T, gold.T
        x = p["embed"][codes]
        forward, steps_f = self._run(x, "f", True)
        backward, steps_b = self._run(x[::-1], "b", True)
        both = np.concatenate([forward, backward[::-1]], axis=2)
        score = both @ p["out"] + p["bias"]
        length, rows = gold.shape
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, length):
            ahead[t] = score[t] + _log_sum(ahead[t - 1][:, :, None] + p["next"], 1)
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(p["next"] + (score[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        row = np.arange(rows)
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        d_score = np.exp(ahead + behind - total[:, None])
        loss = float((total - score[np.arange(length)[:, None], row, gold].sum(axis=0)).sum())
        d_score[np.arange(length)[:, None], row, gold] -= 1
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] + p["next"] + (score[t] + behind[t])[:, None, :] - total[:, None, None]
            grad["next"] += np.exp(pair).sum(axis=0)
        np.add.at(grad["next"], (gold[:-1], gold[1:]), -1)
        loss -= float(p["next"][gold[:-1], gold[1:]].sum())
        grad["out"] = both.reshape(-1, 2 * h).T @ d_score.reshape(-1, d_score.shape[2])
        grad["bias"] = d_score.sum(axis=(0, 1))
        d_both = d_score @ p["out"].T
        d_x = self._unroll(x, d_both[:, :, :h], steps_f, "f", grad)
        d_x += self._unroll(x[::-1], d_both[::-1, :, h:], steps_b, "b", grad)[::-1]
        np.add.at(grad["embed"], codes, d_x)
        return loss / rows, {k: v / rows for k, v in grad.items()}

    def _unroll(self, x: np.ndarray, d_out: np.ndarray, steps: list, side: str, grad: dict) -> np.ndarray:
        p, h = self.p, HIDDEN
        d_state = d_cell = np.zeros((x.shape[1], h), np.float32)
        d_driven = np.empty((*x.shape[:2], 4 * h), np.float32)
        for t in range(len(x) - 1, -1, -1):
            state, before, gates, new, squashed = steps[t]
            enter, forget, leave = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
            d_state = d_state + d_out[t]
            d_cell = d_cell + d_state * leave * (1 - squashed**2)
            d_gates = np.concatenate([d_cell * new, d_cell * before, d_state * squashed], axis=1) * gates * (1 - gates)
            z = d_driven[t] = np.concatenate([d_gates, d_cell * enter * (1 - new**2)], axis=1)
            grad["back_" + side] += state.T @ z
            d_state, d_cell = z @ p["back_" + side].T, d_cell * forget
        grad["in_" + side] += x.reshape(-1, x.shape[2]).T @ d_driven.reshape(-1, 4 * h)
        grad["gate_" + side] += d_driven.sum(axis=(0, 1))
        return d_driven @ p["in_" + side].T

    def fit(self, codes: np.ndarray, gold: np.ndarray, *, epochs: int = 16, batch: int = 100, rate: float = 0.02) -> None:
        """Adam over shuffled batches of equally long rows."""
        rng = np.random.default_rng(3)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for i in range(0, len(order), batch):
                step += 1
                _, grad = self.gradients(codes[order[i : i + batch]], gold[order[i : i + batch]])
                for k, g in grad.items():
                    g = np.clip(g, -5, 5)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    fixed = first[k] / (1 - 0.9**step), second[k] / (1 - 0.99**step)
                    self.p[k] -= (rate * fixed[0] / (np.sqrt(fixed[1]) + 1e-6)).astype(np.float32)

    def best_path(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row of (rows, time, tags); only the first ``lengths`` count."""
        rows, time, tags = scores.shape
        best, came = scores[:, 0], np.zeros((rows, time, tags), np.int8)
        for t in range(1, time):
            through = best[:, :, None] + self.p["next"]
            came[:, t] = through.argmax(axis=1)
            going = (lengths > t)[:, None]
            best = np.where(going, through.max(axis=1) + scores[:, t], best)
            came[:, t] = np.where(going, came[:, t], np.arange(tags))
        path = np.empty((rows, time), np.int64)
        path[:, -1] = best.argmax(axis=1)
        for t in range(time - 1, 0, -1):
            path[:, t - 1] = came[np.arange(rows), t, path[:, t]]
        return path
