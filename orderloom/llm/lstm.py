"""A bidirectional LSTM in NumPy that predicts a probability for each time step of a sequence."""

from collections.abc import Iterator, Sequence

import numpy as np

from orderloom.llm.arrays import sigmoid

# Label for time steps that are masked out of the loss.
UNKNOWN = -1

_STEPS_PER_BATCH = 1 << 14


class BiLstm:
    """A dense layer followed by a forward and a backward LSTM. All three feed the output layer.

    Both directions run as one computation, on arrays of shape (step, direction, sequence, unit).
    """

    def __init__(
        self, inputs: int, units: int = 24, seed: int = 0, dtype: type = np.float32
    ):
        rng = np.random.default_rng(seed)
        weights = {
            "dense": rng.normal(0, 0.05, (inputs, units)),
            "dense_bias": np.zeros(units),
            "input": rng.normal(0, units**-0.5, (2, units, 4 * units)),
            "recurrent": rng.normal(0, 0.5 * units**-0.5, (2, units, 4 * units)),
            # Gate order is input, forget, output, candidate. The forget bias is 1 so that the gate starts open.
            "gate_bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], units), (2, 1, 1)),
            "output": rng.normal(0, 0.1, 3 * units),
            "output_bias": np.zeros(1),
        }
        self.weights = {name: values.astype(dtype) for name, values in weights.items()}
        self._units, self._dtype = units, dtype

    def predict(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return per-step probabilities for variable-length sequences, each of shape (step, input)."""
        results = [np.empty(0)] * len(sequences)
        for batch in _batch_by_length(sequences, len(sequences)):
            probs = sigmoid(self._forward([sequences[idx] for idx in batch])[0])
            for column, idx in enumerate(batch):
                results[idx] = probs[: len(sequences[idx]), column]
        return results

    def fit(
        self,
        sequences: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        epochs: int,
        rate: float = 0.02,
    ) -> "BiLstm":
        """Minimize cross-entropy using Adam with linear learning rate decay. Labels are 0, 1 or `UNKNOWN`."""
        batches = list(_batch_by_length(sequences, 32))
        rng = np.random.default_rng(0)
        batch_order = [
            idx for _ in range(epochs) for idx in rng.permutation(len(batches))
        ]
        first_moment, second_moment = (
            dict.fromkeys(self.weights, 0.0) for _ in range(2)
        )
        for step, idx in enumerate(batch_order, 1):
            _, gradients = self.loss_and_gradients(
                *zip(*((sequences[n], labels[n]) for n in batches[idx]))
            )
            step_size = (
                rate
                * (1 - step / (len(batch_order) + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
                self.weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-5)
                )
        return self

    def _padded(self, sequences: Sequence[np.ndarray], pad_value: float) -> np.ndarray:
        padded = np.full(
            (max(map(len, sequences)), len(sequences), *sequences[0].shape[1:]),
            pad_value,
            self._dtype,
        )
        for column, sequence in enumerate(sequences):
            padded[: len(sequence), column] = sequence
        return padded

    def _forward(self, sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return logits of shape (step, sequence), followed by the intermediate values needed for backpropagation."""
        weights = self.weights
        units = self._units
        inputs = self._padded(sequences, 0)
        steps = np.arange(len(inputs))[:, None]
        lengths = np.array([len(sequence) for sequence in sequences])
        # Each sequence is reversed within its own length, so that padding comes last in both directions.
        rev_idx = np.where(steps < lengths, lengths - 1 - steps, steps), np.arange(
            len(lengths)
        )
        dense = np.tanh(inputs @ weights["dense"] + weights["dense_bias"])
        lstm_in = np.stack([dense, dense[rev_idx]], axis=1)
        gates = lstm_in @ weights["input"] + weights["gate_bias"]
        cells, hidden = np.zeros((2, len(inputs) + 1, *lstm_in.shape[1:]), self._dtype)
        for step, gate in enumerate(gates):
            gate += hidden[step] @ weights["recurrent"]
            gate[..., : 3 * units] = sigmoid(gate[..., : 3 * units])
            i_gate, f_gate, o_gate, candidate = (
                gate[..., i * units : (i + 1) * units] for i in range(4)
            )
            cells[step + 1] = f_gate * cells[step] + i_gate * np.tanh(
                candidate, out=candidate
            )
            hidden[step + 1] = o_gate * np.tanh(cells[step + 1])
        feats = np.concatenate([dense, hidden[1:, 0], hidden[1:, 1][rev_idx]], axis=-1)
        return (
            feats @ weights["output"] + weights["output_bias"],
            inputs,
            rev_idx,
            lstm_in,
            gates,
            cells,
            hidden,
            feats,
        )

    def loss_and_gradients(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Compute the mean cross-entropy over labelled steps and its gradients by backpropagation through time."""
        logits, inputs, rev_idx, lstm_in, gates, cells, hidden, feats = self._forward(
            sequences
        )
        weights = self.weights
        labels = self._padded(labels, UNKNOWN)
        loss_weights = (
            (labels != UNKNOWN) / max(np.count_nonzero(labels != UNKNOWN), 1)
        ).astype(self._dtype)
        d_logits = (sigmoid(logits) - labels) * loss_weights
        d_dense, d_forward, d_backward = np.split(
            d_logits[..., None] * weights["output"], 3, axis=-1
        )
        d_hidden = np.stack([d_forward, d_backward[rev_idx]], axis=1)

        (i_gate, f_gate, o_gate, candidate), tanh_c = np.split(
            gates, 4, axis=-1
        ), np.tanh(cells[1:])
        derivs = [
            candidate * i_gate * (1 - i_gate),
            cells[:-1] * f_gate * (1 - f_gate),
            tanh_c * o_gate * (1 - o_gate),
        ]
        d_gates = np.concatenate([*derivs, i_gate * (1 - candidate**2)], axis=-1)
        dh_dc = o_gate * (1 - tanh_c**2)
        recurrent_t = weights["recurrent"].transpose(0, 2, 1).copy()
        d_cell = d_hidden_next = 0
        for step in reversed(range(len(gates))):
            d_output = d_hidden[step] + d_hidden_next
            d_cell = d_cell + d_output * dh_dc[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_output, d_cell], axis=-1)
            d_cell = d_cell * f_gate[step]
            d_hidden_next = d_gates[step] @ recurrent_t

        d_lstm_in = d_gates @ weights["input"].transpose(0, 2, 1)
        d_dense = (d_dense + d_lstm_in[:, 0] + d_lstm_in[:, 1][rev_idx]) * (
            1 - lstm_in[:, 0] ** 2
        )
        gradients = {
            "dense": np.tensordot(inputs, d_dense, ((0, 1), (0, 1))),
            "dense_bias": d_dense.sum(axis=(0, 1)),
            "input": (lstm_in.swapaxes(2, 3) @ d_gates).sum(axis=0),
            "recurrent": (hidden[:-1].swapaxes(2, 3) @ d_gates).sum(axis=0),
            "gate_bias": d_gates.sum(axis=(0, 2))[:, None],
            "output": np.tensordot(d_logits, feats, 2),
            "output_bias": d_logits.sum(keepdims=True)[0],
        }
        return (
            float(((np.logaddexp(0, logits) - labels * logits) * loss_weights).sum()),
            gradients,
        )


def _batch_by_length(
    sequences: Sequence[np.ndarray], max_size: int
) -> Iterator[list[int]]:
    """Yield indices of non-empty sequences in batches of bounded size, grouped by length to reduce padding."""
    batch = []
    for length, idx in sorted(
        (len(sequence), idx) for idx, sequence in enumerate(sequences)
    ):
        if batch and (
            len(batch) == max_size
            or length > min(_STEPS_PER_BATCH / len(batch), 2 * len(sequences[batch[0]]))
        ):
            yield batch
            batch = []
        if length:
            batch.append(idx)
    if batch:
        yield batch
