"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def new_parameters(inputs: int, hidden: int, seed: int = 0) -> Parameters:
    draw = np.random.default_rng(seed).standard_normal
    out = {}
    for side in ("forward", "backward"):
        out[f"{side}_input"] = draw((inputs, 3 * hidden)) / np.sqrt(inputs)
        out[f"{side}_state"] = draw((hidden, 3 * hidden)) / np.sqrt(hidden)
        out[f"{side}_bias"] = np.zeros(3 * hidden)
    out |= {"focus": draw((2 * hidden, hidden)) / np.sqrt(2 * hidden), "weigh": draw(hidden), "out": 0.1 * draw(2 * hidden), "out_bias": np.zeros(1)}
    return {k: v.astype("f4") for k, v in out.items()}


def run_layer(p: Parameters, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction over ``x`` (time, batch, inputs), and what the gradient needs."""
    weights, bias = p[f"{side}_state"], p[f"{side}_bias"]
    hidden = len(weights)
    given = x @ p[f"{side}_input"] + bias
    state = np.zeros((x.shape[1], hidden), dtype="f4")
    states, steps = np.empty((len(x), x.shape[1], hidden), dtype="f4"), []
    for t in range(len(x)):
        own = state @ weights
        gates = sigmoid(given[t, :, : 2 * hidden] + own[:, : 2 * hidden])
        keep, reset = gates[:, :hidden], gates[:, hidden:]
        fresh = np.tanh(given[t, :, 2 * hidden :] + reset * own[:, 2 * hidden :])
        steps.append((state, keep, reset, fresh, own[:, 2 * hidden :]))
        state = fresh + keep * (state - fresh)
        states[t] = state
    return states, steps


def layer_gradients(p: Parameters, side: str, x: np.ndarray, steps: list, above: np.ndarray) -> Parameters:
    weights = p[f"{side}_state"]
    found = {f"{side}_input": 0.0, f"{side}_state": 0.0, f"{side}_bias": 0.0}
    after = np.zeros_like(above[0])
    for t in range(len(x) - 1, -1, -1):
        before, keep, reset, fresh, own = steps[t]
        d = above[t] + after
        d_fresh = d * (1 - keep) * (1 - fresh**2)
        d_keep = d * (before - fresh) * keep * (1 - keep)
        d_reset = d_fresh * own * reset * (1 - reset)
        given, from_state = np.hstack([d_keep, d_reset, d_fresh]), np.hstack([d_keep, d_reset, d_fresh * reset])
        found[f"{side}_input"] += x[t].T @ given
        found[f"{side}_state"] += before.T @ from_state
        found[f"{side}_bias"] += given.sum(axis=0)
        after = d * keep + from_state @ weights.T
    return found


def _forward(p: Parameters, x: np.ndarray):
    x = np.ascontiguousarray(x.transpose(1, 0, 2), dtype="f4")
    ahead, steps_ahead = run_layer(p, "forward", x)
    behind, steps_behind = run_layer(p, "backward", x[::-1])
    states = np.concatenate([ahead, behind[::-1]], axis=2)
    focus = np.tanh(states @ p["focus"])
    weight = np.exp(focus @ p["weigh"] - (focus @ p["weigh"]).max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = (weight[:, :, None] * states).sum(axis=0)
    return sigmoid(pooled @ p["out"] + p["out_bias"]), (x, steps_ahead, steps_behind, states, focus, weight, pooled)


def predict(p: Parameters, x: np.ndarray) -> np.ndarray:
    """Probability of each sequence in ``x`` (batch, time, inputs), a bounded number at a time."""
    return np.concatenate([_forward(p, x[i : i + 1024])[0] for i in range(0, len(x), 1024)])


def gradients(p: Parameters, x: np.ndarray, y: np.ndarray, importance: np.ndarray) -> Parameters:
    """Gradients of the weighted mean cross entropy."""
    chance, (x, steps_ahead, steps_behind, states, focus, weight, pooled) = _forward(p, x)
    d_out = ((chance - y) * importance / importance.sum()).astype("f4")
    d_pooled = d_out[:, None] * p["out"]
    d_weight = (states * d_pooled).sum(axis=2)
    d_logit = weight * (d_weight - (weight * d_weight).sum(axis=0))
    d_focus = d_logit[:, :, None] * p["weigh"] * (1 - focus**2)
    d_states = weight[:, :, None] * d_pooled + d_focus @ p["focus"].T
    hidden = d_states.shape[2] // 2
    flat = lambda a: a.reshape(-1, a.shape[-1])
    return {
        "out": pooled.T @ d_out,
        "out_bias": d_out.sum(keepdims=True),
        "weigh": (focus * d_logit[:, :, None]).sum(axis=(0, 1)),
        "focus": flat(states).T @ flat(d_focus),
        **layer_gradients(p, "forward", x, steps_ahead, d_states[:, :, :hidden]),
        **layer_gradients(p, "backward", x[::-1], steps_behind, d_states[::-1, :, hidden:]),
    }


class Adam:
    def __init__(self, p: Parameters, rate: float = 0.02):
        self.p, self.rate, self.step = p, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in p.items()}
        self.square = {k: np.zeros_like(v) for k, v in p.items()}

    def update(self, found: Parameters) -> None:
        self.step += 1
        for k, g in found.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            size = np.sqrt(self.square[k] / (1 - 0.99**self.step)) + 1e-8
            self.p[k] -= (self.rate * self.mean[k] / (1 - 0.9**self.step) / size).astype("f4")
