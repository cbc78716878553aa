"""Dilated convolutional contrastive encoder, as NumPy kernels.

The network maps a batch of series ``(B, T, F)`` (NaN = missing) to one
embedding per timestamp ``(B, T, D)``:

* a linear projection to ``hidden`` channels; missing or masked timestamps
  are zeroed after it;
* ``depth + 1`` residual blocks, block ``i`` with dilation ``2 ** i``: GELU,
  kernel-3 convolution, GELU, kernel-3 convolution, zero "same" padding; the
  last block widens to ``output`` channels and has a 1x1 projection on its
  skip path;
* dropout on the output in training.

``operators.contrastive`` holds the objective that it is trained for.

These kernels run inside Spark tasks (see ``plans.encoding``): Spark shards
the series, the tasks run the steps, and only weights cross the network.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# ---------------------------------------------------------------- GELU (exact, erf form)

_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)
_P = 0.3275911


def gelu_and_slope(x: np.ndarray, slope: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
    """GELU and, if asked for, its derivative, from one exponential per value.

    The error function is Abramowitz and Stegun 7.1.26 (|error| < 1.5e-7).
    """
    a = np.abs(x)
    a *= math.sqrt(0.5)
    t = a * _P
    t += 1
    np.divide(1, t, out=t)
    bell = np.multiply(a, a, out=a)
    np.negative(bell, out=bell)
    np.exp(bell, out=bell)
    tail = t * _A[4]
    for coefficient in _A[3::-1]:
        tail += coefficient
        tail *= t
    tail *= bell
    np.subtract(1, tail, out=tail)
    share = np.copysign(tail, x, out=tail)  # the error function of x / sqrt(2)
    share += 1
    share *= 0.5
    value = x * share
    if not slope:
        return value, None
    bell *= x
    bell *= 1 / math.sqrt(2 * math.pi)
    bell += share
    return value, bell


def gelu(x: np.ndarray) -> np.ndarray:
    return gelu_and_slope(x, slope=False)[0]


# ---------------------------------------------------------------- parameters

@dataclass(frozen=True)
class EncoderConfig:
    input_dims: int
    output_dims: int = 320
    hidden_dims: int = 64
    depth: int = 10

    def blocks(self):
        """Channels in and out, dilation and whether the skip path has a projection, per block.

        ``depth`` blocks keep the hidden width; one more widens it to the output.
        """
        keeping = [(self.hidden_dims, self.hidden_dims, 2 ** k, False) for k in range(self.depth)]
        return keeping + [(self.hidden_dims, self.output_dims, 2 ** self.depth, True)]

    def receptive_radius(self) -> int:
        return 2 * sum(2 ** i for i in range(self.depth + 1))


def init_params(cfg: EncoderConfig, seed: int) -> dict[str, np.ndarray]:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases."""
    rng = np.random.default_rng(seed)

    def u(shape, fan_in):
        b = 1.0 / math.sqrt(fan_in)
        return rng.uniform(-b, b, size=shape)

    p = {"in_w": u((cfg.input_dims, cfg.hidden_dims), cfg.input_dims),
         "in_b": u((cfg.hidden_dims,), cfg.input_dims)}
    for i, (cin, cout, _, proj) in enumerate(cfg.blocks()):
        p[f"b{i}_w1"] = u((3, cin, cout), 3 * cin)
        p[f"b{i}_b1"] = u((cout,), 3 * cin)
        p[f"b{i}_w2"] = u((3, cout, cout), 3 * cout)
        p[f"b{i}_b2"] = u((cout,), 3 * cout)
        if proj:
            p[f"b{i}_pw"] = u((cin, cout), cin)
            p[f"b{i}_pb"] = u((cout,), cin)
    return p


def param_count(params: dict[str, np.ndarray]) -> int:
    return int(sum(v.size for v in params.values()))


def flatten(params: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([params[k].ravel() for k in sorted(params)])


def unflatten(vec: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    out, i = {}, 0
    for k in sorted(like):
        n = like[k].size
        out[k] = vec[i:i + n].reshape(like[k].shape).copy()
        i += n
    return out


# ---------------------------------------------------------------- convolution

def conv(x, w, b, d):
    """Kernel-3 convolution over the rows of ``x``, with taps ``d`` rows before, at and after each and zeros outside.

    Rows of several series take turns, step by step, so that a tap is one block of
    rows; ``d`` is then the dilation times the number of series.
    """
    out = x @ w[1]
    out += b
    out[d:] += x[:-d] @ w[0]
    out[:-d] += x[d:] @ w[2]
    return out


def conv_backward(x, w, d, dy):
    dw = np.stack([x[:-d].T @ dy[d:], x.T @ dy, x[d:].T @ dy[:-d]])
    dx = dy @ w[1].T
    dx[:-d] += dy[d:] @ w[0].T
    dx[d:] += dy[:-d] @ w[2].T
    return dx, dw, _column_sums(dy)


def _column_sums(x: np.ndarray) -> np.ndarray:
    return np.ones(len(x), x.dtype) @ x


# ---------------------------------------------------------------- network

def forward(params, cfg: EncoderConfig, x: np.ndarray, mask: np.ndarray | None = None,
            dropout: float = 0.0, rng: np.random.Generator | None = None, keep_cache: bool = False):
    """Embeddings ``(B, T, D)``; ``mask`` is the keep-mask ``(B, T)`` (None = all)."""
    series, steps, _ = x.shape
    present = ~np.isnan(x).any(axis=-1)
    keep = _by_step((present if mask is None else present & mask)[..., None])
    x0 = _by_step(np.where(np.isnan(x), 0.0, x))
    h = (x0 @ params["in_w"] + params["in_b"]) * keep
    cache = {"x0": x0, "keep": keep, "blocks": []}
    for i, (_, _, d, proj) in enumerate(cfg.blocks()):
        res = h @ params[f"b{i}_pw"] + params[f"b{i}_pb"] if proj else h
        a1, slope1 = gelu_and_slope(h, keep_cache)
        c1 = conv(a1, params[f"b{i}_w1"], params[f"b{i}_b1"], d * series)
        a2, slope2 = gelu_and_slope(c1, keep_cache)
        c2 = conv(a2, params[f"b{i}_w2"], params[f"b{i}_b2"], d * series)
        if keep_cache:
            cache["blocks"].append((h, a1, slope1, a2, slope2))
        c2 += res
        h = c2
    out = h.reshape(steps, series, -1).transpose(1, 0, 2)
    drop = None
    if dropout > 0 and rng is not None:
        drop = (rng.random(out.shape) >= dropout) * out.dtype.type(1 / (1 - dropout))
        out = out * drop
    cache["drop"] = drop
    return (out, cache) if keep_cache else out


def _by_step(x: np.ndarray) -> np.ndarray:
    """``(B, T, C)`` as rows of ``C`` values: the first step of every series, then the second, and so on."""
    return np.ascontiguousarray(x.transpose(1, 0, 2)).reshape(-1, x.shape[2])


def backward(params, cfg: EncoderConfig, cache, dout: np.ndarray) -> dict[str, np.ndarray]:
    g, series = {}, len(dout)
    dh = _by_step(dout * cache["drop"] if cache["drop"] is not None else dout)
    blocks = cfg.blocks()
    for i in range(len(blocks) - 1, -1, -1):
        _, _, d, proj = blocks[i]
        h, a1, slope1, a2, slope2 = cache["blocks"][i]
        below, g[f"b{i}_w2"], g[f"b{i}_b2"] = conv_backward(a2, params[f"b{i}_w2"], d * series, dh)
        below *= slope2
        below, g[f"b{i}_w1"], g[f"b{i}_b1"] = conv_backward(a1, params[f"b{i}_w1"], d * series, below)
        below *= slope1
        if proj:
            g[f"b{i}_pw"], g[f"b{i}_pb"] = h.T @ dh, _column_sums(dh)
            dh = dh @ params[f"b{i}_pw"].T
        below += dh
        dh = below
    dh = dh * cache["keep"]
    g["in_w"], g["in_b"] = cache["x0"].T @ dh, _column_sums(dh)
    return g


# ---------------------------------------------------------------- training steps

def adamw_step(params, grads, state, lr=1e-3, betas=(0.9, 0.999), eps=1e-8, weight_decay=1e-2):
    state["t"] = state.get("t", 0) + 1
    t = state["t"]
    for k in params:
        m = state.setdefault("m_" + k, np.zeros_like(params[k]))
        v = state.setdefault("v_" + k, np.zeros_like(params[k]))
        params[k] *= (1 - lr * weight_decay)
        m *= betas[0]
        m += (1 - betas[0]) * grads[k]
        v *= betas[1]
        v += (1 - betas[1]) * grads[k] ** 2
        mhat = m / (1 - betas[0] ** t)
        vhat = v / (1 - betas[1] ** t)
        params[k] -= lr * mhat / (np.sqrt(vhat) + eps)


def encode(params, cfg: EncoderConfig, x: np.ndarray, batch: int = 64) -> np.ndarray:
    """Inference embeddings ``(B, T, D)`` with every observed timestamp kept."""
    out = [forward(params, cfg, x[i:i + batch]) for i in range(0, len(x), batch)]
    return np.concatenate(out, axis=0) if out else np.zeros((0, x.shape[1], cfg.output_dims))


def _shared_layers(params, cfg: EncoderConfig, steps: np.ndarray, padding: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers over all ``steps`` at once, with their GELU, as far as some step of a window sees neither of its ends."""
    present = ~np.isnan(steps).any(axis=-1)
    h = (np.where(np.isnan(steps), 0.0, steps) @ params["in_w"] + params["in_b"]) * present[:, None]
    layers, reach = [(h, gelu(h))], 0
    for i, (_, _, d, proj) in enumerate(cfg.blocks()):
        if 2 * (reach + 2 * d) > padding:
            break
        reach += 2 * d
        (h, active) = layers[-1]
        inner = conv(active, params[f"b{i}_w1"], params[f"b{i}_b1"], d)
        layers.append((inner, gelu(inner)))
        res = h @ params[f"b{i}_pw"] + params[f"b{i}_pb"] if proj else h
        h = conv(layers[-1][1], params[f"b{i}_w2"], params[f"b{i}_b2"], d) + res
        layers.append((h, gelu(h)))
    return layers


def _window_ends(params, cfg: EncoderConfig, shared: list[tuple[np.ndarray, np.ndarray]], padding: int,
                 hide_last: bool) -> np.ndarray:
    """Embedding of the last step of every window of ``padding + 1`` steps.

    Only steps that the last one depends on are computed.  A step is named by how
    far it lies before the end of its window.  One that sees neither end has the
    same value in every window and comes from the ``shared`` layers.
    """
    n = len(shared[0][0]) - padding
    convs = [(d, f"b{i}_w{k}", f"b{i}_b{k}") for i, (_, _, d, _) in enumerate(cfg.blocks()) for k in (1, 2)]
    reach = np.concatenate([[0], np.cumsum([d for d, _, _ in convs])])
    is_shared = lambda layer, back: layer < len(shared) and reach[layer] + hide_last <= back <= padding - reach[layer]
    own = [set() for _ in reach]  # steps to compute for each window by itself
    own[-1].add(0)
    for layer in range(len(convs), 0, -1):
        d = convs[layer - 1][0]
        for back in own[layer]:
            near = {b for b in (back - d, back, back + d) if 0 <= b <= padding}
            own[layer - 1] |= {b for b in near if not is_shared(layer - 1, b)}
            if layer % 2 == 0 and not is_shared(layer - 2, back):
                own[layer - 2].add(back)

    values = [{} for _ in reach]  # per layer: step -> values and their GELU, one row per window

    def at(layer, back, active):
        if is_shared(layer, back):
            return shared[layer][active][padding - back:padding - back + n]
        return values[layer][back][active]

    for back in own[0]:  # only a hidden last step differs from the shared input
        values[0][back] = (np.zeros_like(shared[0][0][:n]),) * 2
    for layer, (d, w, b) in enumerate(convs, 1):
        if not own[layer]:
            continue
        steps = sorted(own[layer])
        width = params[w].shape[1]
        near = np.zeros((len(steps), n, 3 * width), shared[0][0].dtype)
        for row, back in zip(near, steps):
            for k, source in enumerate((back + d, back, back - d)):
                if 0 <= source <= padding:
                    row[:, k * width:(k + 1) * width] = at(layer - 1, source, 1)
        out = near @ params[w].reshape(3 * width, -1) + params[b]
        if layer % 2 == 0:
            i = layer // 2 - 1
            res = np.stack([at(layer - 2, back, 0) for back in steps])
            out += res @ params[f"b{i}_pw"] + params[f"b{i}_pb"] if f"b{i}_pw" in params else res
        values[layer] = dict(zip(steps, zip(out, gelu(out) if layer < len(convs) else out)))
    return values[-1][0][0]


def _window_batches(params, cfg: EncoderConfig, series: np.ndarray, padding: int, batch: int, first: int, dtype):
    """Weights in ``dtype``, and the place and shared layers of every ``batch`` windows from ``first`` on."""
    params = {k: v.astype(dtype, copy=False) for k, v in params.items()}
    padded = np.concatenate([np.full((padding, series.shape[1]), np.nan), series], axis=0).astype(dtype)
    for s in range(first, len(series), batch):
        end = min(s + batch, len(series))
        yield params, slice(s - first, end - first), _shared_layers(params, cfg, padded[s:end + padding], padding)


def encode_causal_windows(params, cfg: EncoderConfig, series: np.ndarray, padding: int,
                          hide_last: bool = False, batch: int = 512, first: int = 0,
                          dtype=np.float64) -> np.ndarray:
    """One embedding per timestamp from the window ``[t - padding, t]``.

    ``series`` is ``(T, F)``; positions before the start are missing.  With
    ``hide_last`` the current step is masked out (the anomaly score's view).
    Only timestamps from ``first`` on are encoded (earlier rows are context),
    so the result has ``T - first`` rows.  The network runs in ``dtype``.
    """
    out = np.zeros((len(series) - first, cfg.output_dims))
    for weights, at, shared in _window_batches(params, cfg, series, padding, batch, first, dtype):
        out[at] = _window_ends(weights, cfg, shared, padding, hide_last)
    return out


def causal_gap(params, cfg: EncoderConfig, series: np.ndarray, padding: int, batch: int = 512,
               first: int = 0, dtype=np.float64) -> np.ndarray:
    """Per timestamp from ``first`` on: L1 distance between the causal
    embeddings with and without the current step (both computed on the same
    windows, in ``dtype``)."""
    out = np.zeros(len(series) - first)
    for weights, at, shared in _window_batches(params, cfg, series, padding, batch, first, dtype):
        seen, hidden = (_window_ends(weights, cfg, shared, padding, hide) for hide in (False, True))
        out[at] = np.abs(seen - hidden).sum(axis=1)
    return out
