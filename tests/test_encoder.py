"""Encoder kernels: analytic gradients against finite differences, the loss
worked example, and causality of sliding encodings."""

import math

import numpy as np
import pytest

from tidemark.operators import contrastive, training
from tidemark.operators import encoder as enc

CFG = enc.EncoderConfig(input_dims=2, output_dims=4, hidden_dims=3, depth=2)


def _numeric(f, arr, idx, h=1e-6):
    old = arr[idx]
    arr[idx] = old + h
    up = f()
    arr[idx] = old - h
    down = f()
    arr[idx] = old
    return (up - down) / (2 * h)


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = enc.init_params(CFG, 1)
    x = rng.normal(size=(3, 9, 2))
    x[0, 2, 1] = np.nan
    mask = rng.random((3, 9)) < 0.7
    r = rng.normal(size=(3, 9, 4))

    def value():
        return float((enc.forward(params, CFG, x, mask) * r).sum())

    out, cache = enc.forward(params, CFG, x, mask, keep_cache=True)
    grads = enc.backward(params, CFG, cache, r)
    for name in ["in_w", "in_b", "b0_w1", "b1_w2", "b2_pw", "b2_b2", "b0_b1"]:
        p = params[name]
        for flat in rng.choice(p.size, size=min(4, p.size), replace=False):
            idx = np.unravel_index(flat, p.shape)
            assert grads[name][idx] == pytest.approx(_numeric(value, p, idx), rel=1e-4, abs=1e-6)


@pytest.mark.parametrize("strip", [1, 1 << 22])
def test_loss_gradients_match_finite_differences(monkeypatch, strip):
    monkeypatch.setattr(contrastive, "STRIP_CELLS", strip)
    rng = np.random.default_rng(3)
    views = rng.normal(size=(2, 3, 5, 4))
    present = np.ones((3, 5), bool)
    present[1, 3:] = present[2, 0] = False
    for here in (None, present):
        _, grad = contrastive.view_loss(views, here)
        for flat in rng.choice(views.size, size=20, replace=False):
            idx = np.unravel_index(flat, views.shape)
            num = _numeric(lambda: contrastive.view_loss(views, here)[0], views, idx)
            assert grad[idx] == pytest.approx(num, rel=1e-4, abs=1e-7)


def test_loss_worked_example():
    assert contrastive.view_loss(np.zeros((2, 2, 2, 3)))[0] == pytest.approx(0.75 * math.log(3))


def test_loss_equals_the_formula_written_out():
    rng = np.random.default_rng(4)
    views = rng.normal(size=(2, 3, 6, 2))

    def term(vectors, partner):
        logits = vectors @ vectors.T
        np.fill_diagonal(logits, -np.inf)
        return np.mean([np.log(np.exp(row).sum()) - row[partner(i)] for i, row in enumerate(logits)])

    want, levels = 0.0, 0
    z = views
    while z.shape[2]:
        _, b, t, _ = z.shape
        want += 0.5 * np.mean([term(z[:, :, k].reshape(2 * b, -1), lambda i: (i + b) % (2 * b)) for k in range(t)])
        want += 0.5 * np.mean([term(z[:, k].reshape(2 * t, -1), lambda i: (i + t) % (2 * t)) for k in range(b)])
        levels += 1
        z = z[:, :, :t // 2 * 2].reshape(2, b, t // 2, 2, 2).max(axis=3)
    assert contrastive.view_loss(views)[0] == pytest.approx(want / levels)


@pytest.mark.parametrize("spread", [1, 7, 30])
def test_whole_groups_give_the_loss_of_strips(monkeypatch, spread):
    groups = np.random.default_rng(10).normal(size=(3, 2, 11, 4)) * np.linspace(0.1, spread, 11)[:, None]
    present = np.ones((3, 11), bool)
    monkeypatch.setattr(contrastive, "STRIP_ROWS", 5)
    loss, grad = contrastive.pick_out(groups, present)
    monkeypatch.setattr(contrastive, "WHOLE_STRIPS", 0)
    want, want_grad = contrastive.pick_out(groups, present)
    assert loss == pytest.approx(want)
    assert np.allclose(grad, want_grad)


def test_similarity_of_a_pair_is_worked_out_once(monkeypatch):
    counted, exp = [], np.exp
    monkeypatch.setattr(np, "exp", lambda x, **options: counted.append(np.size(x)) or exp(x, **options))
    contrastive.pick_out(np.random.default_rng(11).normal(size=(1, 2, 300, 4)), np.ones((1, 300), bool))
    assert sum(counted) < 0.7 * 600 ** 2


def test_missing_steps_change_nothing_for_the_others():
    rng = np.random.default_rng(6)
    views = rng.normal(size=(2, 3, 4, 2))
    longer = np.concatenate([views, rng.normal(size=(2, 1, 4, 2))], axis=1)
    present = np.ones((4, 4), bool)
    present[3] = False
    assert contrastive.view_loss(longer, present)[0] == pytest.approx(contrastive.view_loss(views)[0])


def test_views_overlap_within_the_series():
    rng = np.random.default_rng(8)
    for length in (1, 2, 3, 17):
        for _ in range(50):
            starts, lead, overlap, tail = contrastive.draw_views(length, 4, rng)
            assert overlap >= min(2, length) and min(lead, tail, starts.min()) >= 0
            assert starts.max() + lead + overlap + tail <= length


def test_causal_windows_ignore_the_future():
    rng = np.random.default_rng(5)
    params = enc.init_params(CFG, 2)
    s = rng.normal(size=(20, 2))
    a = enc.encode_causal_windows(params, CFG, s, padding=6)
    s2 = s.copy()
    s2[12:] += 5.0
    b = enc.encode_causal_windows(params, CFG, s2, padding=6)
    assert np.allclose(a[:12], b[:12])
    assert not np.allclose(a[12:], b[12:])


def test_training_steps_lower_the_loss():
    rng = np.random.default_rng(7)
    cfg = enc.EncoderConfig(input_dims=1, output_dims=8, hidden_dims=8, depth=2)
    params = enc.init_params(cfg, 0)
    t = np.arange(40)
    x = np.stack([np.sin(t / (2 + i))[:, None] for i in range(6)])
    state = {}
    first = []
    last = []
    for step in range(60):
        loss, g = contrastive.training_gradients(params, cfg, x, np.random.default_rng(step), dropout=0.0,
                                                 dtype=np.float32 if step % 2 else np.float64)
        enc.adamw_step(params, g, state, lr=3e-3)
        (first if step < 10 else last if step >= 50 else []).append(loss)
    assert np.mean(last) < np.mean(first)


def test_causal_gap_is_l1_of_the_two_views():
    rng = np.random.default_rng(9)
    params = enc.init_params(CFG, 4)
    s = rng.normal(size=(15, 2))
    full = enc.encode_causal_windows(params, CFG, s, padding=5)
    hidden = enc.encode_causal_windows(params, CFG, s, padding=5, hide_last=True)
    assert np.allclose(enc.causal_gap(params, CFG, s, padding=5), np.abs(full - hidden).sum(axis=1))


def test_encoding_from_a_later_position_matches_the_full_pass():
    rng = np.random.default_rng(11)
    params = enc.init_params(CFG, 6)
    s = rng.normal(size=(30, 2))
    s[4, 1] = np.nan
    full = enc.encode_causal_windows(params, CFG, s, padding=6, batch=7)
    assert np.allclose(enc.encode_causal_windows(params, CFG, s, padding=6, batch=7, first=9), full[9:])
    gap = enc.causal_gap(params, CFG, s, padding=6, batch=4)
    assert np.allclose(enc.causal_gap(params, CFG, s, padding=6, batch=4, first=13), gap[13:])


@pytest.mark.parametrize("depth, padding", [(2, 0), (2, 6), (2, 40), (6, 50)])
@pytest.mark.parametrize("hide_last", [False, True])
def test_causal_windows_equal_the_network_on_each_window(depth, padding, hide_last):
    cfg = enc.EncoderConfig(input_dims=2, output_dims=4, hidden_dims=3, depth=depth)
    rng = np.random.default_rng(12)
    params = enc.init_params(cfg, 3)
    s = rng.normal(size=(30, 2))
    s[[4, 29], 1] = np.nan
    padded = np.concatenate([np.full((padding, 2), np.nan), s])
    keep = np.ones((1, padding + 1), bool)
    keep[0, -1] = not hide_last
    want = [enc.forward(params, cfg, padded[None, t:t + padding + 1], keep)[0, -1] for t in range(30)]
    assert np.allclose(enc.encode_causal_windows(params, cfg, s, padding, hide_last, batch=11), want)


def test_wider_causal_windows_take_no_more_work(monkeypatch):
    values = []
    original = enc.gelu
    monkeypatch.setattr(enc, "gelu", lambda x: values.append(x.size) or original(x))
    params = enc.init_params(CFG, 2)
    work = []
    for padding in (50, 400):
        values.clear()
        enc.encode_causal_windows(params, CFG, np.ones((2000, 2)), padding, batch=2000)
        work.append(sum(values))
    assert work[1] < 1.5 * work[0]


def test_chunked_spark_encoding_matches_one_pass(spark):
    from tidemark.operators import training

    rng = np.random.default_rng(13)
    params = enc.init_params(CFG, 8)
    model = training.TrainedEncoder(CFG, params)
    # Made-up series of different lengths, one with a missing step.
    lengths = {"a": 23, "b": 5, "c": 17}
    data = {k: rng.normal(size=(n, 2)) for k, n in lengths.items()}
    data["c"][3, 0] = np.nan
    rows = [(k, [[None if np.isnan(v) else float(v) for v in step] for step in m]) for k, m in data.items()]
    series = spark.createDataFrame(rows, "k string, x array<array<double>>")
    emb = training.encode_causal(series, "k", "x", model, padding=6, chunk=4).collect()
    gap = training.causal_gap(series, "k", "x", model, padding=6, chunk=4).collect()
    assert len(emb) == len(gap) == sum(lengths.values())
    for k, m in data.items():
        want = enc.encode_causal_windows(params, CFG, m, padding=6, dtype=np.float32)
        got = np.array([r.embedding for r in sorted((r for r in emb if r.k == k), key=lambda r: r.pos)])
        assert np.allclose(got, want, atol=1e-5)
        want_gap = enc.causal_gap(params, CFG, m, padding=6, dtype=np.float32)
        got_gap = np.array([r.err for r in sorted((r for r in gap if r.k == k), key=lambda r: r.pos)])
        assert np.allclose(got_gap, want_gap, atol=1e-5)


def test_batches_use_every_section_and_join_similar_lengths():
    lengths = np.array([20, 500, 30, 480, 25, 510, 22, 490, 28, 505])
    batches = training._batches(lengths, 5, 4, np.random.default_rng(0))
    assert len(batches) == 4
    for one_pass in (batches[:2], batches[2:]):
        assert sorted(np.concatenate(one_pass)) == list(range(10))
    assert all(np.ptp(lengths[b]) <= 30 for b in batches)
    assert [len(b) for b in training._batches(lengths[:3], 8, 2, np.random.default_rng(0))] == [3, 3]
