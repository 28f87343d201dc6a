"""A log-bilinear language model over a fixed set of symbols, in numpy.

The symbols before a token each add a vector to its context. The probability of
the token is proportional to noise(token) * exp(context . output(token) +
bias(token)), noise being the symbols' plain frequencies. Training by
noise-contrastive estimation tells the tokens of the text from drawn ones, which
needs no sum over all symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH = 32
BATCH = 2048
DRAWN = 64
RATE = 0.1


def before(tokens: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two places before each token; before a text there are only ends."""
    one = np.append(end, tokens[:-1])
    two = np.append(end, one[:-1])
    return one, np.where(one == end, end, two)


@dataclass
class Bilinear:
    noise: np.ndarray
    #: Vectors one place before, two places before, and of the token itself with its bias as last entry.
    parts: np.ndarray

    @classmethod
    def start(cls, noise: np.ndarray) -> Bilinear:
        """Knows only how frequent the symbols are."""
        parts = np.random.default_rng(0).normal(0, 0.1, (3, len(noise), WIDTH + 1))
        parts[2, :, -1] = 0
        return cls(noise, parts.astype(np.float32))

    def train(self, tokens: np.ndarray, end: int, slope: np.ndarray, draw: np.random.Generator) -> None:
        """One pass over the tokens of whole texts. `slope` keeps the sums of squared gradients."""
        contexts = before(tokens, end)
        sums = np.cumsum(self.noise)
        one, two, out = self.parts
        ahead = np.float32(np.log(DRAWN))
        for at in range(0, len(tokens), BATCH):
            a, b, t = (x[at : at + BATCH] for x in (*contexts, tokens))
            drawn = np.searchsorted(sums, draw.random(DRAWN) * sums[-1], "right").clip(max=len(sums) - 1)
            context = one[a] + two[b]
            context[:, -1] = 1
            true, false = out[t], out[drawn]
            missed = 1 / (1 + np.exp(np.einsum("ij,ij->i", context, true) - ahead))
            fooled = -1 / (1 + np.exp(ahead - context @ false.T))
            up = missed[:, None] * true + fooled @ false
            up[:, -1] = 0
            of_true = missed[:, None] * context
            self._climb(slope, 0, a, up)
            self._climb(slope, 1, b, up)
            self._climb(slope, 2, np.concatenate([t, drawn]), np.concatenate([of_true, fooled.T @ context]))

    def _climb(self, slope: np.ndarray, part: int, symbols: np.ndarray, up: np.ndarray) -> None:
        """Add each symbol's gradients, and step by them as large as its earlier gradients allow."""
        width = up.shape[1]
        places = (symbols[:, None] * width + np.arange(width)).ravel()
        total = np.bincount(places, up.ravel(), self.parts[part].size).reshape(-1, width).astype(np.float32)
        slope[part] += total * total
        self.parts[part] += RATE * total / np.sqrt(slope[part] + 1e-6)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural logarithms: scores by (symbol before, token), by (symbol two before, token), and sums by both contexts.

        The sum over all tokens for every pair of contexts is one matrix product,
        as exp(x + y) = exp(x) * exp(y).
        """
        one, two, out = (p.astype(np.float64) for p in self.parts)
        first = one[:, :-1] @ out[:, :-1].T + out[:, -1] + np.log(self.noise)
        second = two[:, :-1] @ out[:, :-1].T
        tops = first.max(axis=1), second.max(axis=1)
        whole = np.exp(first - tops[0][:, None]) @ np.exp(second - tops[1][:, None]).T
        whole = np.log(np.maximum(whole, np.finfo(float).tiny)) + tops[0][:, None] + tops[1]
        return first.astype(np.float32), second.astype(np.float32), whole.astype(np.float32)
