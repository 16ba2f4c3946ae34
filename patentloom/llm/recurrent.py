"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that labels every byte.

Sequences are the columns of a matrix of byte values, padded with :data:`PAD`. Both directions are
computed together, stacked along a direction axis of the weights and hidden states.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Padding has a fixed input that closes the update gate, leaving the hidden state unchanged.
PAD = 256
_CLOSED_GATE_LOGIT = -40.0


class BiGRU(NamedTuple):
    """Per-direction input and recurrent weights for the reset gate, update gate and candidate
    state, per-direction output weights, and a shared class bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class _StepCache(NamedTuple):
    previous: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def init_network(hidden_size: int, num_classes: int, rng: np.random.Generator) -> BiGRU:
    """Initialize a network with random weights and ``hidden_size`` units per direction."""

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return (scale * rng.standard_normal(shape)).astype(np.float32)

    input_weights = init_weights(0.3, 3, 2, PAD + 1, hidden_size)
    input_weights[1] -= 0.5
    input_weights[1, :, PAD] = _CLOSED_GATE_LOGIT
    scale = hidden_size**-0.5
    return BiGRU(
        input_weights,
        init_weights(scale / 2, 3, 2, hidden_size, hidden_size),
        init_weights(scale, 2, hidden_size, num_classes),
        init_weights(0, num_classes),
    )


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return row indices into the stacked embedding tables, shaped (step, direction, sequence)."""
    return np.stack([symbols, symbols[::-1] + PAD + 1], axis=1)


def _steps(network: BiGRU, symbols: np.ndarray) -> Iterator[_StepCache]:
    """Yield the activations of each time step. Gates use (1 + tanh x) / 2, i.e. sigmoid(2x)."""
    hidden_size = network.inputs.shape[-1]
    embeddings = network.inputs.reshape(3, -1, hidden_size)
    state = np.zeros((2, symbols.shape[1], hidden_size), embeddings.dtype)
    for indices in _bidirectional_indices(symbols):
        input_proj = embeddings.take(indices, axis=1)
        recurrent_proj = state @ network.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += recurrent_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[0] * recurrent_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, candidate - state
        state *= gates[1]
        state += prev_state
        yield _StepCache(
            prev_state, gates[0], gates[1], recurrent_proj[2], candidate, state
        )


def _softmax(network: BiGRU, step_logits: np.ndarray) -> np.ndarray:
    """Combine both directions' logits into probabilities shaped (position, class, sequence)."""
    logits = step_logits[:, 0] + step_logits[::-1, 1] + network.bias[:, None]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _output_logits(network: BiGRU, state: np.ndarray) -> np.ndarray:
    return network.outputs.swapaxes(1, 2) @ state.swapaxes(1, 2)


def predict_positions(network: BiGRU, symbols: np.ndarray) -> np.ndarray:
    """Return class probabilities shaped (position, class, sequence)."""
    step_logits = [
        _output_logits(network, step.state) for step in _steps(network, symbols)
    ]
    return _softmax(network, np.stack(step_logits))


def compute_gradients(network: BiGRU, symbols: np.ndarray, labels: np.ndarray) -> BiGRU:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    steps = list(_steps(network, symbols))
    d_logits = _softmax(
        network, np.stack([_output_logits(network, step.state) for step in steps])
    )
    d_logits = (
        d_logits.swapaxes(1, 2)
        - np.eye(len(network.bias), dtype=d_logits.dtype)[labels]
    )
    valid_mask = symbols != PAD
    d_logits *= (valid_mask / valid_mask.sum()).astype(d_logits.dtype)[:, :, None]
    d_step_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

    grads = BiGRU(*map(np.zeros_like, network))
    grads.bias[:] = d_logits.sum(axis=(0, 1))
    d_input_proj = np.empty((3, len(steps), *steps[0].state.shape), d_logits.dtype)
    d_state = np.zeros_like(steps[0].state)
    for t, step in reversed(list(enumerate(steps))):
        grads.outputs[:] += step.state.swapaxes(1, 2) @ d_step_logits[t]
        d_state += d_step_logits[t] @ network.outputs.swapaxes(1, 2)
        d_candidate = d_state * step.update * (1 - step.proposal**2)
        d_update = (
            d_state
            * (step.proposal - step.previous)
            * 2
            * step.update
            * (1 - step.update)
        )
        d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
        d_input_proj[:, t] = d_reset, d_update, d_candidate
        d_recurrent_proj = np.stack([d_reset, d_update, d_candidate * step.reset])
        grads.recurrent[:] += step.previous.swapaxes(1, 2) @ d_recurrent_proj
        d_state *= 1 - step.update
        d_state += (d_recurrent_proj @ network.recurrent.swapaxes(2, 3)).sum(axis=0)

    hidden_size = d_state.shape[-1]
    flat_indices = (
        _bidirectional_indices(symbols).reshape(-1, 1) * hidden_size
        + np.arange(hidden_size)
    ).ravel()
    for d_embedding, d_proj in zip(grads.inputs, d_input_proj):
        d_embedding.flat = np.bincount(flat_indices, d_proj.ravel(), d_embedding.size)
    grads.inputs[:, :, PAD] = 0
    return grads
