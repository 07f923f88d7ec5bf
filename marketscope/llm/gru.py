"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a window (Cho et al., 2014).

Windows are the columns of a ``(time, batch)`` array of byte values, padded with ``PAD_TOKEN``.
"""

from typing import NamedTuple

import numpy as np

PAD_TOKEN = 256
_RESET, _UPDATE, _CANDIDATE = range(3)


class BiGRUWeights(NamedTuple):
    """Network weights. The first axis of the first three arrays is the direction: forward, then backward."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    readout: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1


def init_weights(num_labels: int, units: int, rng: np.random.Generator) -> BiGRUWeights:
    """Initialize small random weights, with the update gates biased towards retaining the hidden state."""
    inputs = rng.normal(0, 0.1, (2, 3, PAD_TOKEN + 1, units))
    inputs[:, _UPDATE] += np.linspace(-1, 3, units)
    # A saturated update gate carries the hidden state through padding unchanged and receives no gradient.
    inputs[:, _UPDATE, PAD_TOKEN] = 100
    recurrent = rng.normal(0, units**-0.5, (2, 3, units, units))
    weights = (
        inputs,
        recurrent,
        rng.normal(0, units**-0.5, (2, num_labels, units)),
        np.zeros((num_labels, 1)),
    )
    return BiGRUWeights(*(param.astype(np.float32) for param in weights))


def _time_steps(direction: int, length: int) -> range:
    return range(length)[:: -1 if direction else 1]


def predict_probabilities(
    network: BiGRUWeights, windows: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the probability of each label at each position, with shape ``(time, label, batch)``.

    If ``tape`` is given, each time step appends the activations needed for backpropagation.
    """
    length, batch_size = windows.shape
    logits = np.tile(network.bias, (length, 1, batch_size))
    for direction, (inputs, recurrent, readout) in enumerate(zip(*network[:3])):
        state = np.zeros((batch_size, recurrent.shape[-1]), recurrent.dtype)
        for t in _time_steps(direction, length):
            gates = inputs.take(windows[t], axis=1)
            hidden_proj = state @ recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            # Compute the sigmoid in place via tanh, which NumPy vectorizes.
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            sigmoid_gates *= 0.5
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= gates[_UPDATE]
            state += candidate
            logits[t] += readout @ state.T
            if tape is not None:
                tape.append((prev_state, gates, hidden_proj[_CANDIDATE], state))
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def compute_gradients(
    network: BiGRUWeights, windows: np.ndarray, labels: np.ndarray
) -> BiGRUWeights:
    """Backpropagate through time the mean cross-entropy of all unpadded positions against their window's label."""
    tape: list = []
    d_logits = predict_probabilities(network, windows, tape)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    loss_mask = windows != PAD_TOKEN
    d_logits *= (loss_mask / loss_mask.sum())[:, None, :]
    grads = BiGRUWeights(
        *map(np.zeros_like, network[:3]), d_logits.sum(axis=(0, 2))[:, None]
    )
    one_hot = np.eye(PAD_TOKEN + 1, dtype=d_logits.dtype)
    for direction in (1, 0):
        recurrent_transposed = network.recurrent[direction].transpose(0, 2, 1).copy()
        d_state = 0
        for t in reversed(_time_steps(direction, len(windows))):
            prev_state, (reset, update, candidate), hidden_proj, state = tape.pop()
            grads.readout[direction] += d_logits[t] @ state
            d_state = d_state + d_logits[t].T @ network.readout[direction]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_gates = np.stack([d_reset, d_update, d_candidate])
            grads.inputs[direction] += one_hot[windows[t]].T @ d_gates
            d_gates[_CANDIDATE] *= reset
            grads.recurrent[direction] += prev_state.T @ d_gates
            d_state = d_state * update + (d_gates @ recurrent_transposed).sum(axis=0)
    return grads


def train(
    examples: list[bytes],
    labels: np.ndarray,
    units: int,
    window_size: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
) -> BiGRUWeights:
    """Train a network with Adam on random windows from the examples, which must be non-empty. Labels are zero-based."""
    rng = np.random.default_rng(seed)
    network = init_weights(labels.max() + 1, units, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=batch_size)
        windows = np.full((window_size, batch_size), PAD_TOKEN)
        for column, (index, start_fraction) in enumerate(
            zip(batch_indices, rng.random(batch_size))
        ):
            start = int(start_fraction * max(1, len(examples[index]) - window_size + 1))
            window_bytes = np.frombuffer(
                examples[index][start : start + window_size], np.uint8
            )
            windows[: len(window_bytes), column] = window_bytes
        grads = compute_gradients(network, windows, labels[batch_indices])
        clip_divisor = max(
            1.0, sum(float((grad * grad).sum()) for grad in grads) ** 0.5
        )
        learning_rate = 0.03 * (1 - (step - 1) / steps)
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * ((grad / clip_divisor) ** 2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return network
