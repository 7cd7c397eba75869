"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape ``(time, feature, batch)``. The two directions are stacked, so each time step takes only a few
vectorized operations on contiguous arrays for the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _StepState(NamedTuple):
    """The hidden state and intermediate activations of one time step, for both directions."""

    state: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray


def _bidirectional_inputs(inputs: np.ndarray, step: int) -> np.ndarray:
    return inputs[[step, -1 - step]]


def _reverse_backward_steps(step_values: np.ndarray) -> np.ndarray:
    """Reverse the backward direction's time axis in place, converting between step order and text order."""
    step_values[:, 1] = step_values[::-1, 1]
    return step_values


class Network(NamedTuple):
    """Model weights. Recurrent layer weights are stacked by direction (forward, backward) and by the three gates."""

    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_biases: np.ndarray
    attention: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Network:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        return cls(
            init_weights(2, 3 * hidden_size, input_size),
            init_weights(2, 3 * hidden_size, hidden_size) / 2,
            np.zeros((2, 3 * hidden_size, 1), np.float32),
            init_weights(2 * hidden_size),
            init_weights(2 * hidden_size),
            np.zeros(1, np.float32),
        )

    def _steps(self, inputs: np.ndarray) -> Iterator[_StepState]:
        hidden_size = self.state_weights.shape[-1]
        state = np.zeros((2, hidden_size, inputs.shape[-1]), inputs.dtype)
        for step in range(len(inputs)):
            input_proj = (
                self.input_weights @ _bidirectional_inputs(inputs, step)
                + self.gate_biases
            )
            state_proj = self.state_weights @ state
            gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate_proj = state_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * candidate_proj)
            state = state + update * (candidate - state)
            yield _StepState(state, update, reset, candidate, candidate_proj)

    def _pool(
        self, states: list[np.ndarray], mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated bidirectional states, the attention weights, and the attention-weighted mean."""
        outputs = _reverse_backward_steps(np.stack(states)).reshape(
            len(states), len(self.attention), -1
        )
        scores = np.where(mask, self.attention @ outputs, -np.inf)
        attn_weights = np.exp(scores - scores.max(axis=0))
        attn_weights /= attn_weights.sum(axis=0)
        return outputs, attn_weights, np.einsum("tfs,ts->fs", outputs, attn_weights)

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return one logit per sequence. ``mask`` marks the positions to attend to; each sequence needs at least one."""
        _, _, pooled = self._pool([step.state for step in self._steps(inputs)], mask)
        return self.output_weights @ pooled + self.output_bias

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[Network, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to the weights and the inputs."""
        steps = list(self._steps(inputs))
        outputs, attn_weights, pooled = self._pool([step.state for step in steps], mask)
        d_logits = (
            sigmoid(self.output_weights @ pooled + self.output_bias) - labels
        ) / len(labels)
        d_pooled = np.outer(self.output_weights, d_logits)
        d_scores = attn_weights * np.einsum("tfs,fs->ts", outputs - pooled, d_pooled)
        d_outputs = (
            attn_weights[:, None] * d_pooled
            + d_scores[:, None] * self.attention[:, None]
        )
        d_states = _reverse_backward_steps(
            d_outputs.reshape(len(steps), *steps[0].state.shape)
        )
        *d_recurrent_weights, d_inputs = self._through_time(inputs, steps, d_states)
        d_attention = np.einsum("tfs,ts->f", outputs, d_scores)
        return (
            Network(
                *d_recurrent_weights,
                d_attention,
                pooled @ d_logits,
                d_logits.sum(keepdims=True),
            ),
            d_inputs,
        )

    def _through_time(
        self, inputs: np.ndarray, steps: list[_StepState], d_states: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        prev_states = np.stack(
            [np.zeros_like(steps[0].state), *(step.state for step in steps[:-1])]
        )
        d_input_proj = np.empty(
            (len(steps), *self.gate_biases.shape[:2], inputs.shape[-1]), inputs.dtype
        )
        d_state_proj = np.empty_like(d_input_proj)
        d_state = 0
        for t in reversed(range(len(steps))):
            _, update, reset, candidate, candidate_proj = steps[t]
            d_state = d_state + d_states[t]
            d_update = d_state * (candidate - prev_states[t]) * update * (1 - update)
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            np.concatenate(
                [d_update, d_reset, d_candidate], axis=1, out=d_input_proj[t]
            )
            np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1, out=d_state_proj[t]
            )
            d_state = d_state * (1 - update) + self.state_weights.mT @ d_state_proj[t]
        stacked_inputs = np.stack([inputs, inputs[::-1]], axis=1)
        return (
            (d_input_proj @ stacked_inputs.mT).sum(axis=0),
            (d_state_proj @ prev_states.mT).sum(axis=0),
            d_input_proj.sum(axis=(0, 3))[..., None],
            _reverse_backward_steps(self.input_weights.mT @ d_input_proj).sum(axis=1),
        )


class Adam:
    """Adam optimizer that updates a network's weights in place (Kingma and Ba, "Adam", 2015)."""

    _MEAN_DECAY, _SQUARE_DECAY, _FLOOR = 0.9, 0.99, 1e-6

    def __init__(self, network: Network) -> None:
        self._slots = [
            (weights, np.zeros_like(weights), np.zeros_like(weights))
            for weights in network
        ]
        self._updates = 0

    def update(self, gradients: Network, lr: float) -> None:
        self._updates += 1
        step_size = (
            lr
            * (1 - self._SQUARE_DECAY**self._updates) ** 0.5
            / (1 - self._MEAN_DECAY**self._updates)
        )
        for (weights, first_moment, second_moment), gradient in zip(
            self._slots, gradients
        ):
            first_moment += (1 - self._MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self._SQUARE_DECAY) * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + self._FLOOR)
