"""Linear-chain conditional random field over units (words or lines) with string features.

One model holds a weight per feature and label and a weight per label transition. Training maximises
the conditional likelihood of labelled chains with Adam; forward-backward gives the marginals and
Viterbi the best labelling. Chains are laid out longest first, so one step of the recursion handles a
position of every chain that is that long in a single array operation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np

Features = Callable[[str], list[str]]

#: The recursions take long chains in pieces of this many units, side by side. This sets their speed alone:
#: what the rest of a chain says about a piece reaches it from both ends.
PIECE = 64
#: Units whose scores a worker keeps; the store starts anew when full.
MAX_KNOWN = 300_000


def _layout(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences from the longest on, the start of each, and how many reach each position."""
    order = np.argsort(-lengths, kind="stable")
    reach = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    return order, starts[order], reach


def _messages(
    local: np.ndarray, starts: np.ndarray, lengths: np.ndarray, counts: np.ndarray, step: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label weights that reach the first unit of each piece from before it, and its last from after it.

    counts has the number of pieces of each chain. A piece acts on such weights as one matrix, the product
    of the matrices of its units, so only these products are passed along a chain.
    """
    ahead, back = np.ones((2, len(lengths), len(step)))
    long = np.flatnonzero(np.repeat(counts > 1, counts))
    order, first, reach = _layout(starts[long], lengths[long])
    products = np.broadcast_to(np.eye(len(step)), (len(long), *step.shape)).copy()
    for position, n in enumerate(reach):
        moved = products[:n] @ step if position else products[:n]
        moved = moved * local[first[:n] + position][:, None]
        products[:n] = moved / moved.sum(axis=(1, 2), keepdims=True)
    whole = np.empty((len(lengths), *step.shape))
    whole[long[order]] = products
    _, chains, reach = _layout(np.cumsum(counts) - counts, counts)
    for k, n in enumerate(reach[1:]):
        at = chains[:n] + k
        passed = (ahead[at][:, None] @ whole[at])[:, 0]
        ahead[at + 1] = passed / passed.sum(axis=1, keepdims=True) @ step
    for k in range(len(reach) - 1, 0, -1):
        at = chains[: reach[k]] + k
        passed = (whole[at] @ back[at][:, :, None])[:, :, 0]
        back[at - 1] = passed / passed.sum(axis=1, keepdims=True) @ step.T
    return ahead, back


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Marginals of each unit, expected transition counts and the log of the partition function.

    scores has a row per unit in chain order and a column per label; lengths has the units of each chain.
    """
    top = scores.max(axis=1, keepdims=True) if len(scores) else scores
    local, step = np.exp(scores - top), np.exp(transitions)
    counts = -(-lengths // PIECE)
    sizes = np.full(counts.sum(), PIECE)
    sizes[np.cumsum(counts)[counts > 0] - 1] = (lengths - (counts - 1) * PIECE)[counts > 0]
    begins = np.cumsum(sizes) - sizes
    ahead, behind = _messages(local, begins, sizes, counts, step)

    forward, marginal, pairs = np.empty_like(local), np.empty_like(local), np.zeros_like(step)
    log_total = float(top.sum())
    order, starts, reach = _layout(begins, sizes)
    state, behind = ahead[order], behind[order]
    for position, n in enumerate(reach):
        at = starts[:n] + position
        state = (state[:n] @ step if position else state[:n]) * local[at]
        total = state.sum(axis=1, keepdims=True)
        state /= total
        forward[at] = state
        log_total += float(np.log(total).sum())

    def count_pairs(units: np.ndarray, after: np.ndarray) -> np.ndarray:
        weight = (forward[units] * (after @ step.T)).sum(axis=1, keepdims=True)
        return (forward[units] / weight).T @ after * step

    after = np.empty((0, len(step)))
    for position in range(len(reach) - 1, -1, -1):
        n, further = reach[position], len(after)
        at = starts[:n] + position
        back = behind[:n].copy()
        if further:
            back[:further] = after @ step.T
            pairs += count_pairs(at[:further], after)
        joint = forward[at] * back
        marginal[at] = joint / joint.sum(axis=1, keepdims=True)
        after = back / back.sum(axis=1, keepdims=True) * local[at]
    # Transitions between two pieces of a chain.
    inner = np.ones(len(sizes), dtype=bool)
    inner[(np.cumsum(counts) - counts)[counts > 0]] = False
    inner = inner[order]
    return marginal, pairs + count_pairs(starts[inner] - 1, after[inner]), log_total


def viterbi(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The best label of each unit; on a tie the label with the lower index."""
    _, starts, reach = _layout(np.cumsum(lengths) - lengths, lengths)
    labels = np.zeros(len(scores), dtype=np.int64)
    came_from = np.zeros(scores.shape, dtype=np.int64)
    best = np.zeros((len(starts), scores.shape[1]))
    last = np.zeros(len(starts), dtype=np.int64)
    for position, n in enumerate(reach):
        at = starts[:n] + position
        if position:
            ways = best[:n, :, None] + transitions
            came_from[at] = ways.argmax(axis=1)
            best[:n] = ways.max(axis=1)
        best[:n] += scores[at]
        last[:n] = best[:n].argmax(axis=1)
    for position in range(len(reach) - 1, -1, -1):
        n = reach[position]
        at = starts[:n] + position
        labels[at] = last[:n]
        last[:n] = came_from[at, last[:n]]
    return labels


#: The model whose scores the worker keeps; those of models used before are let go.
_IN_USE: list[ChainModel] = []


@dataclass(eq=False)
class ChainModel:
    """Labels, feature weights (a row per known feature) and transition weights."""

    labels: list
    index: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    features: Features
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: list[np.ndarray] = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_scores": []}

    def scores(self, units: Sequence[str]) -> np.ndarray:
        """A row of label scores per unit; features that training never saw count nothing."""
        if _IN_USE != [self] or len(self._known) > MAX_KNOWN:
            for model in (*_IN_USE, self):
                model._known, model._scores = {}, []
            _IN_USE[:] = [self]
        known = self._known
        new = [unit for unit in dict.fromkeys(units) if unit not in known]
        if new:
            found = [[i for f in self.features(unit) if (i := self.index.get(f)) is not None] for unit in new]
            self._scores.append(_sum_rows(self.weights, *_flatten(found)))
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
        if len(self._scores) > 1:
            self._scores = [np.concatenate(self._scores)]
        if not units:
            return np.zeros((0, len(self.labels)))
        return self._scores[0][np.fromiter(map(known.__getitem__, units), np.int64, len(units))]

    def marginals(self, units: Sequence[str], lengths: np.ndarray) -> np.ndarray:
        return forward_backward(self.scores(units), lengths, self.transitions)[0]

    def best_labels(self, units: Sequence[str], lengths: np.ndarray) -> np.ndarray:
        return viterbi(self.scores(units), lengths, self.transitions)


def _flatten(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter(chain.from_iterable(rows), np.int64, int(sizes.sum())), sizes


def _sum_rows(weights: np.ndarray, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    out = np.zeros((len(sizes), weights.shape[1]))
    full = sizes > 0
    if full.any():
        out[full] = np.add.reduceat(weights[flat], (np.cumsum(sizes) - sizes)[full], axis=0)
    return out


def train(
    units: Sequence[str],
    targets: np.ndarray,
    lengths: np.ndarray,
    labels: list,
    features: Features,
    steps: int = 30,
    rate: float = 0.4,
    ridge: float = 1e-5,
    min_count: int = 2,
) -> ChainModel:
    """Fit a model to labelled chains: targets holds the index of each unit's label.

    Features of fewer than min_count distinct units are left out, unless that leaves none.
    """
    distinct = {unit: i for i, unit in enumerate(dict.fromkeys(units))}
    of_unit = np.fromiter(map(distinct.__getitem__, units), np.int64, len(units))
    found = [features(unit) for unit in distinct]
    counts = Counter(chain.from_iterable(found))
    index = {f: i for i, f in enumerate(f for f, n in counts.items() if n >= min_count or f.startswith("="))}
    rows = [[index[f] for f in unit if f in index] for unit in found]
    flat, sizes = _flatten(rows)
    owner = np.repeat(np.arange(len(rows)), sizes)
    n_labels = len(labels)
    weights, transitions = np.zeros((len(index), n_labels)), np.zeros((n_labels, n_labels))
    if not len(units) or not index:
        return ChainModel(labels, index, weights, transitions, features)

    def by_unit(values: np.ndarray) -> np.ndarray:
        summed = [np.bincount(of_unit, values[:, k], minlength=len(rows)) for k in range(n_labels)]
        return np.stack(summed, axis=1)

    inside = np.ones(len(units), dtype=bool)
    inside[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    seen_pairs = np.zeros_like(transitions)
    np.add.at(seen_pairs, (targets[:-1][inside[1:]], targets[1:][inside[1:]]), 1)
    seen = by_unit(np.eye(n_labels)[targets])
    moments = [np.zeros_like(x) for x in (weights, weights, transitions, transitions)]
    for step in range(1, steps + 1):
        marginal, pairs, _ = forward_backward(_sum_rows(weights, flat, sizes)[of_unit], lengths, transitions)
        gap = by_unit(marginal) - seen
        slope = np.stack([np.bincount(flat, gap[owner, k], minlength=len(index)) for k in range(n_labels)], axis=1)
        slopes = (slope / len(units) + ridge * weights, (pairs - seen_pairs) / len(units) + ridge * transitions)
        for k, (value, grad) in enumerate(zip((weights, transitions), slopes, strict=True)):
            first, second = moments[2 * k], moments[2 * k + 1]
            first += 0.1 * (grad - first)
            second += 0.01 * (grad**2 - second)
            value -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return ChainModel(labels, index, weights, transitions, features)
