"""A small linear-chain conditional random field: tags short sequences as begin, inside or outside."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BEGIN, INSIDE, OUTSIDE = range(3)
_NEVER = -1e4
# From outside (or the start) a sequence can't go on inside.
_ALLOWED = np.array([[0, 0, 0], [0, 0, 0], [0, _NEVER, 0]], dtype=float)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class ChainTagger:
    """Weights of each feature per tag and of each step between tags. Sequences lie between two outside tokens."""

    def __init__(self, features: int):
        self.emit, self.step = np.zeros((features, 3)), np.zeros((3, 3))

    def fit(self, chains: Sequence[np.ndarray], tags: Sequence[np.ndarray], rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> ChainTagger:
        """Maximises the likelihood of ``tags`` by gradient steps scaled per weight; forward and backward sums run over all chains at once."""
        by_length: dict[int, list[int]] = {}
        for i, chain in enumerate(chains):
            by_length.setdefault(len(chain), []).append(i)
        groups = [(np.stack([chains[i] for i in ids]), np.stack([tags[i] for i in ids])) for ids in by_length.values()]
        speed = [np.zeros_like(self.emit), np.zeros_like(self.step)]
        for _ in range(rounds if groups else 0):
            grads = [-decay * len(chains) * self.emit, -decay * len(chains) * self.step]
            for x, y in groups:
                self._add_gradient(x, y, grads)
            for weights, grad, seen in zip((self.emit, self.step), grads, speed):
                grad /= len(chains)
                seen += grad**2
                weights += rate * grad / np.sqrt(seen + 1e-8)
        return self

    def _add_gradient(self, x: np.ndarray, y: np.ndarray, grads: list[np.ndarray]) -> None:
        # By place in the chain, then tag, then chain: sums over tags run along whole rows.
        n, length = y.shape
        flat, step = x.reshape(n * length, -1), self.step + _ALLOWED
        by_place = lambda values: np.ascontiguousarray(values.reshape(n, length, 3).transpose(1, 2, 0))
        scores, actual, steps = by_place(flat @ self.emit), by_place(np.eye(3)[y]), step[:, :, None]
        forward, backward = np.zeros((length, 3, n)), np.zeros((length, 3, n))
        forward[0], backward[-1] = scores[0] + steps[OUTSIDE], steps[:, OUTSIDE]
        for t in range(1, length):
            forward[t] = scores[t] + _log_sum(forward[t - 1][:, None] + steps, 0)
        for t in range(length - 2, -1, -1):
            backward[t] = _log_sum(steps + scores[t + 1] + backward[t + 1], 1)
        total = _log_sum(forward[-1] + backward[-1], 0)
        away = actual - np.exp(forward + backward - total)
        grads[0] += flat.T @ away.transpose(2, 0, 1).reshape(n * length, 3)
        grads[1][OUTSIDE] += away[0].sum(axis=1)
        grads[1][:, OUTSIDE] += away[-1].sum(axis=1)
        for t in range(1, length):
            pair = forward[t - 1][:, None] + steps + scores[t] + backward[t] - total
            grads[1] += actual[t - 1] @ actual[t].T - np.exp(pair).sum(axis=2)

    def tag(self, chain: np.ndarray) -> np.ndarray:
        """The likeliest tags of one sequence, by Viterbi over the stretches between tokens that are outside in any case."""
        scores, tags = chain @ self.emit.astype(chain.dtype), np.full(len(chain), OUTSIDE)
        open_ = np.flatnonzero(~self._surely_outside(scores))
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else ():
            tags[run] = self.best_path(scores[run])
        return tags

    def _surely_outside(self, scores: np.ndarray) -> np.ndarray:
        """Tokens that no stretch of other tags can hold with a gain over outside tags alone, at the most that its steps can add."""
        among, leave, stay = self.step[:OUTSIDE, :OUTSIDE].max(), self.step[:OUTSIDE, OUTSIDE].max(), self.step[OUTSIDE, OUTSIDE]
        gain = np.append(0, np.cumsum(scores[:, :OUTSIDE].max(axis=1) - scores[:, OUTSIDE] + among - stay))
        most = np.maximum.accumulate(gain[:0:-1])[::-1] - np.minimum.accumulate(gain[:-1])
        return most + self.step[OUTSIDE, BEGIN] + leave - among - stay < -1e-6

    def best_path(self, scores: np.ndarray) -> list[int]:
        """The likeliest tags of a sequence with these scores per token and tag."""
        step = self.step + _ALLOWED
        best, back = scores[0] + step[OUTSIDE], []
        for row in scores[1:]:
            reach = best[:, None] + step
            back.append(reach.argmax(axis=0))
            best = row + reach.max(axis=0)
        tags = [int((best + step[:, OUTSIDE]).argmax())]
        for came in reversed(back):
            tags.append(int(came[tags[-1]]))
        return tags[::-1]
