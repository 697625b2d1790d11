"""A small bidirectional LSTM in NumPy for binary sequence labelling.

Arrays are indexed by time step, direction, sequence and feature. The backward direction reverses
each sequence within its own length, so padding always comes last and does not affect the results.
"""

from collections.abc import Iterator, Sequence

import numpy as np

HIDDEN_SIZE = 16
_GATE_SLICES = [
    slice(gate * HIDDEN_SIZE, (gate + 1) * HIDDEN_SIZE) for gate in range(4)
]
_STEPS_PER_BATCH = 1 << 13

type Weights = dict[str, np.ndarray]


def initialize_weights(n_features: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "input": (2, n_features, 4 * HIDDEN_SIZE),
        "recurrent": (2, HIDDEN_SIZE, 4 * HIDDEN_SIZE),
        "bias": (2, 1, 4 * HIDDEN_SIZE),
        "output": (2, HIDDEN_SIZE),
        "direct": (n_features,),
        "offset": (1,),
    }
    return {
        name: rng.normal(0, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def predict(weights: Weights, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the logits for each step of each sequence. Sequences must be non-empty."""
    logits = {}
    for batch in _batch_by_length(sequences, _STEPS_PER_BATCH):
        inputs, reverse_index, _ = _pad_sequences([sequences[i] for i in batch])
        hidden = np.stack([state for state, _, _ in _run_lstm(weights, inputs)])
        for i, padded in zip(
            batch, _compute_logits(weights, inputs, hidden, reverse_index).T
        ):
            logits[i] = padded[: len(sequences[i])]
    return [logits[i] for i in range(len(sequences))]


def train(
    sequences: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    n_updates: int,
    lr: float = 0.02,
) -> Weights:
    """Minimise the cross-entropy with Adam. Training is deterministic for a given input."""
    rng = np.random.default_rng(0)
    weights = initialize_weights(sequences[0].shape[1], rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    batches = list(_batch_by_length(sequences, 800))
    pending = []
    for update in range(1, n_updates + 1):
        pending = pending or rng.permutation(len(batches)).tolist()
        batch = batches[pending.pop()]
        grads = compute_gradients(
            weights, [sequences[i] for i in batch], [labels[i] for i in batch]
        )
        step_size = (
            lr
            * (1.05 - update / n_updates)
            * (1 - 0.99**update) ** 0.5
            / (1 - 0.9**update)
        )
        for name, grad in grads.items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-7)
            )
    return weights


def compute_gradients(
    weights: Weights, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
) -> Weights:
    """Compute gradients of the mean per-step cross-entropy by backpropagation through time."""
    inputs, reverse_index, mask = _pad_sequences(sequences)
    hidden, cells, gates = map(np.stack, zip(*_run_lstm(weights, inputs)))
    d_logits = _sigmoid(_compute_logits(weights, inputs, hidden, reverse_index)) * mask
    d_logits.T[mask.T] -= np.concatenate(labels)
    d_logits /= mask.sum()
    d_scores = np.stack([d_logits, d_logits[reverse_index]], axis=1)[..., None]

    d_gates = np.empty_like(gates)
    d_hidden = d_cell = np.zeros_like(hidden[0])
    for step in reversed(range(len(inputs))):
        in_gate, forget_gate, out_gate, candidate = (
            gates[step, ..., s] for s in _GATE_SLICES
        )
        tanh_cell = np.tanh(cells[step])
        prev_cell = cells[step - 1] if step else 0
        d_hidden = d_hidden + d_scores[step] * weights["output"][:, None]
        d_cell = d_cell + d_hidden * out_gate * (1 - tanh_cell**2)
        gate_grads = [
            d_cell * candidate * in_gate * (1 - in_gate),
            d_cell * prev_cell * forget_gate * (1 - forget_gate),
            d_hidden * tanh_cell * out_gate * (1 - out_gate),
            d_cell * in_gate * (1 - candidate**2),
        ]
        d_gates[step] = np.concatenate(gate_grads, axis=-1)
        d_hidden = d_gates[step] @ weights["recurrent"].mT
        d_cell = d_cell * forget_gate
    return {
        "input": (inputs.mT @ d_gates).sum(axis=0),
        "recurrent": (hidden[:-1].mT @ d_gates[1:]).sum(axis=0),
        "bias": d_gates.sum(axis=(0, 2))[:, None],
        "output": (d_scores * hidden).sum(axis=(0, 2)),
        "direct": np.tensordot(d_logits, inputs[:, 0], 2),
        "offset": d_logits.sum()[None],
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _batch_by_length(
    sequences: Sequence[np.ndarray], steps_per_batch: int
) -> Iterator[list[int]]:
    """Yield indices of similar-length sequences, about `steps_per_batch` padded steps at a time."""
    batch = []
    for i in sorted(range(len(sequences)), key=lambda i: len(sequences[i])):
        if batch and (len(batch) + 1) * len(sequences[i]) > steps_per_batch:
            yield batch
            batch = []
        batch.append(i)
    if batch:
        yield batch


def _pad_sequences(
    sequences: Sequence[np.ndarray],
) -> tuple[np.ndarray, tuple, np.ndarray]:
    """Return padded inputs for both directions, the reversal index, and a mask of valid steps."""
    lengths = np.array([len(sequence) for sequence in sequences])
    steps = np.arange(lengths.max())[:, None]
    mask = steps < lengths
    forward = np.zeros((*mask.shape, sequences[0].shape[1]), sequences[0].dtype)
    forward.swapaxes(0, 1)[mask.T] = np.concatenate(sequences)
    reverse_index = np.where(mask, lengths - 1 - steps, steps), np.arange(
        len(sequences)
    )
    return np.stack([forward, forward[reverse_index]], axis=1), reverse_index, mask


def _run_lstm(weights: Weights, inputs: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hidden state, cell state and gate activations for each time step."""
    hidden = cell = np.zeros((*inputs.shape[1:3], HIDDEN_SIZE), inputs.dtype)
    for x in inputs:
        preactivation = (
            x @ weights["input"] + hidden @ weights["recurrent"] + weights["bias"]
        )
        gates = _sigmoid(preactivation)
        gates[..., _GATE_SLICES[3]] = np.tanh(preactivation[..., _GATE_SLICES[3]])
        in_gate, forget_gate, out_gate, candidate = (
            gates[..., s] for s in _GATE_SLICES
        )
        cell = forget_gate * cell + in_gate * candidate
        hidden = out_gate * np.tanh(cell)
        yield hidden, cell, gates


def _compute_logits(
    weights: Weights, inputs: np.ndarray, hidden: np.ndarray, reverse_index: tuple
) -> np.ndarray:
    scores = (hidden @ weights["output"][..., None])[..., 0]
    return (
        scores[:, 0]
        + scores[:, 1][reverse_index]
        + inputs[:, 0] @ weights["direct"]
        + weights["offset"]
    )
