"""Contrastive training objective over paired views of a batch of series.

Both views are one array ``(2, B, T, D)``.  A term gathers vectors into groups
(all series at one time, or all times of one series) and asks every vector to
pick out its counterpart of the other view among the rest of its group.  The
terms are averaged over a pyramid of views, each max-pooled from the one below.

Similarities are worked off in strips of anchors, so beyond ``WHOLE_STRIPS``
strips memory grows with the length of a group and not with its square.
"""

from __future__ import annotations

import numpy as np

from . import encoder as enc

STRIP_CELLS = 1 << 17  # similarities worked off at once; they fit a core's cache
STRIP_ROWS = 128
WHOLE_STRIPS = 8  # a group of at most so many strips may be held whole
RANGE = 60  # one shift serves all exponentials if they stay between exp(-RANGE) and exp(RANGE)


def _log_masses(groups: np.ndarray) -> tuple[float, np.ndarray] | None:
    """Sum, over all items of ``(G, N, D)``, of the log-sum-exp of an item's similarities to the rest of its group.

    Comes with its gradient.  A similarity counts for both of its items, so with one
    shift for all it is worked out once.  None if they lie too far apart for that.
    """
    count, items, _ = groups.shape
    shift = max(0.0, float(np.einsum("gnd,gnd->gn", groups, groups).max()) - RANGE)
    total, grad = 0.0, np.zeros_like(groups)
    together = max(1, STRIP_CELLS // items ** 2)
    for first in range(0, count, together):
        own = groups[first:first + together]
        other, mass, strips = own.copy().transpose(0, 2, 1), np.zeros(own.shape[:2], own.dtype), []
        for low in range(0, items, STRIP_ROWS):
            high = min(low + STRIP_ROWS, items)
            share = own[:, low:high] @ other[..., low:]  # each pair of items once
            if shift:
                share -= shift
            np.exp(share, out=share)
            share.reshape(len(own), -1)[:, :(high - low) * (items - low):items - low + 1] = 0  # an item and itself
            mass[:, low:high] += (share.reshape(-1, items - low) @ np.ones(items - low, share.dtype)).reshape(len(own), -1)
            if high < items:
                mass[:, high:] += share[..., high - low:].sum(axis=1)
            strips.append((low, high, share))
        if not mass.min() > np.exp(-RANGE):
            return None
        total += float(np.log(mass).sum()) + shift * mass.size
        np.divide(1, mass, out=mass)
        out = grad[first:first + together]
        for low, high, share in strips:
            share *= mass[:, low:high, None] + mass[:, None, low:]
            out[:, low:high] += share @ own[:, low:]
            if high < items:
                out[:, high:] += share[..., high - low:].transpose(0, 2, 1) @ own[:, low:high]
    return total, grad


def pick_out(groups: np.ndarray, present: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean cross-entropy of finding each vector's counterpart, and its gradient.

    ``groups`` is ``(G, 2, M, D)``: item ``i`` of one view belongs to item ``i``
    of the other.  Items not ``present`` ``(G, M)`` neither search nor are found.
    A lone item has nothing to be confused with and costs nothing.
    """
    count, _, items, width = groups.shape
    searching = 2 * int(present.sum())
    if items == 1 or not searching:
        return 0.0, np.zeros_like(groups)
    both = 2 * items
    flat = groups.reshape(count, both, width)
    counterpart = flat[:, np.arange(both) - items]
    weight = (np.concatenate([present, present], axis=1) / searching).astype(groups.dtype)
    found = (flat * counterpart).sum(axis=2)
    grad = counterpart * (-2 * weight[..., None])
    if present.all() and both ** 2 <= WHOLE_STRIPS * STRIP_CELLS and (masses := _log_masses(flat)):
        grad += masses[1] / searching
        return (masses[0] - float(found.sum())) / searching, grad.reshape(groups.shape)
    hidden = None if present.all() else np.where(weight > 0, 0, -np.inf).astype(groups.dtype)
    counted = np.concatenate([flat, np.ones((count, both, 1), groups.dtype)], axis=2)  # the last column sums the shares
    total = 0.0
    rows, together = min(both, max(1, STRIP_CELLS // both)), max(1, STRIP_CELLS // both ** 2)
    for first in range(0, count, together):
        part = slice(first, first + together)
        across = flat[part].transpose(0, 2, 1)
        for low in range(0, both, rows):
            own = slice(low, min(low + rows, both))
            anchors = flat[part, own]
            share = anchors @ across
            if hidden is not None:
                share += hidden[part, None]
            share[:, np.arange(own.stop - low), np.arange(low, own.stop)] = -np.inf
            peak = share.max(axis=2)
            peak[np.isneginf(peak)] = 0
            share -= peak[..., None]
            np.exp(share, out=share)
            sums = share @ counted[part]
            mass = sums[..., -1]
            mass[mass == 0] = 1
            total += float((weight[part, own] * (peak + np.log(mass) - found[part, own])).sum())
            scale = (weight[part, own] / mass)[..., None]
            grad[part, own] += sums[..., :-1] * scale
            grad[part] += share.transpose(0, 2, 1) @ (anchors * scale)
    return total, grad.reshape(groups.shape)


def view_loss(views: np.ndarray, present: np.ndarray | None = None, alpha: float = 0.5,
              temporal_unit: int = 0) -> tuple[float, np.ndarray]:
    """Loss of paired views ``(2, B, T, D)`` and its gradient with respect to them.

    Every level of the pyramid adds ``alpha`` times the term across series and,
    from level ``temporal_unit`` on, ``1 - alpha`` times the term across time;
    the sum is divided by the number of levels.  An odd last step has no partner
    and is left out of the next level.  ``present`` ``(B, T)`` marks the steps
    that exist where series differ in length.
    """
    if present is None:
        present = np.ones(views.shape[1:3], bool)
    levels = [(views, present)]
    left_wins = []
    while levels[-1][0].shape[2] > 1:
        below, here = levels[-1]
        even = below.shape[2] // 2 * 2
        left, right = below[:, :, 0:even:2], below[:, :, 1:even:2]
        left_here, right_here = here[:, 0:even:2], here[:, 1:even:2]
        wins = np.where((left_here & right_here)[..., None], left >= right, left_here[..., None])
        left_wins.append(wins)
        levels.append((np.where(wins, left, right), left_here | right_here))

    loss, above = 0.0, None
    for level in reversed(range(len(levels))):
        here, exists = levels[level]
        value, across = pick_out(here.transpose(2, 0, 1, 3), exists.T)
        loss += alpha * value
        grad = alpha * across.transpose(1, 2, 0, 3)
        if level >= temporal_unit:
            value, along = pick_out(here.transpose(1, 0, 2, 3), exists)
            loss += (1 - alpha) * value
            grad += (1 - alpha) * along.transpose(1, 0, 2, 3)
        if above is not None:
            even = here.shape[2] // 2 * 2
            grad[:, :, 0:even:2] += above * left_wins[level]
            grad[:, :, 1:even:2] += above * ~left_wins[level]
        above = grad
    return loss / len(levels), above / len(levels)


def draw_views(length: int, series: int, rng: np.random.Generator, shortest: int = 2):
    """Start of each series' first view, lead, overlap and tail of a random pair of views.

    The views overlap in at least ``shortest`` steps (or the whole series, if
    shorter).  The first has ``lead`` more steps before the overlap, the second
    ``tail`` more after it; each series is cut at a place of its own.
    """
    overlap = int(rng.integers(min(shortest, length), length + 1))
    lead, reach = np.sort(rng.integers(0, length - overlap + 1, 2)).tolist()
    starts = rng.integers(0, length - overlap - reach + 1, series)
    return starts, lead, overlap, reach - lead


def training_gradients(params, cfg: enc.EncoderConfig, x: np.ndarray, rng: np.random.Generator,
                       temporal_unit: int = 0, dropout: float = 0.1, keep: float = 0.5, dtype=np.float64):
    """Loss and weight gradients of one batch ``(B, T, F)`` seen in two random views.

    Each view hides its own random share ``1 - keep`` of the steps.  The network
    runs in ``dtype``; gradients are returned in double precision.
    """
    params = {name: value.astype(dtype, copy=False) for name, value in params.items()}
    starts, lead, overlap, tail = draw_views(x.shape[1], len(x), rng, 2 ** (temporal_unit + 1))
    passes = []
    for begin, steps, shared in ((starts, lead + overlap, slice(lead, None)),
                                 (starts + lead, overlap + tail, slice(0, overlap))):
        cut = np.take_along_axis(x, (begin[:, None] + np.arange(steps))[..., None], axis=1).astype(dtype)
        out, cache = enc.forward(params, cfg, cut, rng.random(cut.shape[:2]) < keep, dropout, rng, keep_cache=True)
        passes.append((out, cache, shared))
    loss, grads = view_loss(np.stack([out[:, shared] for out, _, shared in passes]), temporal_unit=temporal_unit)
    total = {name: np.zeros(value.shape) for name, value in params.items()}
    for (out, cache, shared), grad in zip(passes, grads):
        whole = np.zeros_like(out)
        whole[:, shared] = grad
        for name, value in enc.backward(params, cfg, cache, whole).items():
            total[name] += value
    return loss, total
