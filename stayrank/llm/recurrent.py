"""A bidirectional GRU with attention pooling, with forward and backward passes in NumPy.

The two directions of the GRU (Cho et al., 2014) are stacked on one axis and windows are batched on the last, so one
time step in both directions over thousands of windows takes a few operations on contiguous arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stayrank.llm.training import sigmoid
from stayrank.session import register_pickle_by_value

register_pickle_by_value(__name__)

Parameters = dict[str, np.ndarray]

POOLING_GAIN = 2


@dataclass
class AttentiveGru:
    """Maps ``inputs`` of shape (position, feature, window) to one logit per window.

    ``mask`` of shape (position, window) is 1 where a window has a word. Every window needs at least one word.
    """

    parameters: Parameters

    @classmethod
    def initial(
        cls, n_inputs: int, n_hidden: int, rng: np.random.Generator
    ) -> AttentiveGru:
        """Create a model with random weights.

        Larger inputs initially increase both attention and the logit, so the inputs start learning immediately.
        """
        shapes = {
            "input": (2, 3 * n_hidden, n_inputs),
            "hidden": (2, 3 * n_hidden, n_hidden),
            "attention": (2 * n_hidden,),
            "output": (2 * n_hidden,),
        }
        weights = {
            name: rng.normal(0, shape[-1] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        candidate_weights = weights["input"][:, 2 * n_hidden :]
        np.abs(candidate_weights, out=candidate_weights)
        weights |= {
            name: POOLING_GAIN * np.abs(weights[name])
            for name in ("attention", "output")
        }
        biases = {
            "gate_bias": np.zeros((2, 3 * n_hidden, 1)),
            "output_bias": np.zeros(1),
        }
        return cls(
            {
                name: values.astype(np.float32)
                for name, values in (weights | biases).items()
            }
        )

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return self._pool(self._recur(inputs, mask), mask)[0]

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[Parameters, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the parameters and the inputs."""
        weights, tape = self.parameters, []
        states = self._recur(inputs, mask, tape)
        logits, attention, scores = self._pool(states, mask)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(inputs.dtype)
        d_scores = d_logits * attention
        d_energy = d_scores * (scores - (attention * scores).sum(axis=0))
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "hidden", "gate_bias")
        } | {
            "attention": np.einsum("thw,tw->h", states, d_energy),
            "output": np.einsum("thw,tw->h", states, d_scores),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_states = (
            weights["attention"][:, None] * d_energy[:, None]
            + weights["output"][:, None] * d_scores[:, None]
        )
        d_forward, d_backward = np.split(d_states, 2, axis=1)
        d_inputs, d_state = np.zeros_like(inputs), 0
        for step in reversed(range(len(inputs))):
            positions = [step, -1 - step]
            h_prev, reset, update, recurrent, candidate = tape[step]
            d_state = d_state + np.stack([d_forward[step], d_backward[-1 - step]])
            d_candidate = d_state * update * mask[positions][:, None]
            d_preact = d_candidate * (1 - candidate**2)
            d_gates = [
                d_preact * recurrent * reset * (1 - reset),
                d_candidate * (candidate - h_prev) * (1 - update),
            ]
            d_input_proj, d_hidden_proj = (
                np.hstack([*d_gates, grad]) for grad in (d_preact, d_preact * reset)
            )
            grads["input"] += d_input_proj @ inputs[positions].mT
            grads["hidden"] += d_hidden_proj @ h_prev.mT
            grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            for position, grad in zip(
                positions, weights["input"].mT @ d_input_proj, strict=True
            ):
                d_inputs[position] += grad
            d_state = d_state - d_candidate + weights["hidden"].mT @ d_hidden_proj
        return grads, d_inputs

    def _recur(
        self, inputs: np.ndarray, mask: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return the hidden states of both directions at each position. Masked positions leave the state unchanged."""
        weights, (n_positions, _, n_windows) = self.parameters, inputs.shape
        n_hidden = weights["hidden"].shape[-1]
        states = np.empty((n_positions, 2, n_hidden, n_windows), inputs.dtype)
        state = np.zeros_like(states[0])
        for step in range(n_positions):
            positions = [step, -1 - step]
            input_proj = weights["input"] @ inputs[positions]
            hidden_proj = weights["hidden"] @ state
            input_proj += weights["gate_bias"]
            gates = sigmoid(
                input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden]
            )
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            recurrent = hidden_proj[:, 2 * n_hidden :]
            candidate = np.tanh(input_proj[:, 2 * n_hidden :] + reset * recurrent)
            if tape is not None:
                tape.append((state, reset, update, recurrent, candidate))
            state = state + mask[positions][:, None] * update * (candidate - state)
            states[step, 0], states[-1 - step, 1] = state
        return states.reshape(n_positions, 2 * n_hidden, n_windows)

    def _pool(
        self, states: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pooled logits, the attention weights and the per-position output scores."""
        energy = np.where(mask > 0, self.parameters["attention"] @ states, -np.inf)
        attention = np.exp(energy - energy.max(axis=0))
        attention /= attention.sum(axis=0)
        scores = self.parameters["output"] @ states
        return (
            (attention * scores).sum(axis=0) + self.parameters["output_bias"],
            attention,
            scores,
        )


class Adam:
    """Adaptive moment estimation (Kingma and Ba, 2015), updating parameters in place."""

    def __init__(self, parameters: Parameters, beta1: float = 0.9, beta2: float = 0.99):
        self.parameters = parameters
        self.momentum = beta1
        self.memory = beta2
        self.steps = 0
        self.moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in parameters.items()
        }

    def step(self, gradients: Parameters, lr: float) -> None:
        self.steps += 1
        corrected_lr = (
            lr * (1 - self.memory**self.steps) ** 0.5 / (1 - self.momentum**self.steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += (1 - self.momentum) * (gradient - first_moment)
            second_moment += (1 - self.memory) * (gradient**2 - second_moment)
            self.parameters[name] -= (
                corrected_lr * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
