"""NumPy implementation of a bidirectional LSTM with a CRF output layer, including training.

The design follows Huang, Xu and Yu, "Bidirectional LSTM-CRF models for sequence tagging", 2015.
Gates and cells use clipping instead of sigmoid and tanh activations, which makes the network three
times as fast and cheap enough to run on every character of a corpus.

Arrays are time-major, with the batch dimension last. Tag 0 marks positions outside all spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and Adam hyperparameters for training on random crops of the examples."""

    hidden: int = 16
    embedding: int = 8
    steps: int = 400
    batch: int = 32
    crop: int = 80
    rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class BiLstmCrf:
    """``gates`` and ``output`` hold a matrix per direction; ``transitions[a, b]`` scores a -> b."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        symbols: np.ndarray,
        tags: np.ndarray,
        classes: np.ndarray,
        n_tags: int,
        config: TrainingConfig,
    ) -> BiLstmCrf:
        """Train on one long sequence. Symbols of the same class get similar initial embeddings."""
        rng = np.random.default_rng(config.seed)
        network = cls.untrained(classes, n_tags, config, rng)
        weights = list(vars(network).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, config.steps + 1):
            crop_indices = (
                rng.integers(len(symbols), size=config.batch)
                + np.arange(config.crop)[:, None]
            )
            crop_indices %= len(symbols)
            _, gradients = network.loss_and_gradients(
                symbols[crop_indices], tags[crop_indices]
            )
            learning_rate = config.rate * min(
                1, step / 20, 2 * (1 - step / (config.steps + 1))
            )
            grad_norm = (
                np.sqrt(sum((gradient**2).sum() for gradient in gradients)) + 1e-8
            )
            for weight, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient / grad_norm - first_moment)
                second_moment += 0.01 * ((gradient / grad_norm) ** 2 - second_moment)
                weight -= (
                    learning_rate
                    * first_moment
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
                )
        return network

    @classmethod
    def untrained(
        cls,
        classes: np.ndarray,
        n_tags: int,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> BiLstmCrf:
        embedding = rng.normal(0, 1, (config.embedding, classes.max() + 1))[:, classes]
        embedding += rng.normal(0, 0.05, embedding.shape)
        gates = rng.normal(
            0, 0.08, (2, 4 * config.hidden, config.hidden + config.embedding + 1)
        )
        gates[:, : 3 * config.hidden, -1] += 0.6
        output = rng.normal(0, 0.1, (2, n_tags, config.hidden))
        weights = embedding, gates, output, np.zeros((n_tags, n_tags))
        return cls(*(np.ascontiguousarray(weight, np.float32) for weight in weights))

    def emissions(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return each tag's score at each step. ``tape`` records activations for backpropagation."""
        (steps, batch_size), (_, n_tags, hidden_size) = symbols.shape, self.output.shape
        inputs = np.zeros((2, self.gates.shape[2], batch_size), self.gates.dtype)
        hidden = inputs[:, :hidden_size]
        embedded = inputs[:, hidden_size:-1]
        inputs[:, -1] = 1
        cell = np.zeros_like(hidden)
        gates = np.empty((2, 4 * hidden_size, batch_size), inputs.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        sigmoid_gates = gates[:, : 3 * hidden_size]
        scores = np.zeros((steps, n_tags, batch_size), inputs.dtype)
        for step in range(steps):
            self.embedding.take(symbols[step], 1, embedded[0], "clip")
            self.embedding.take(symbols[~step], 1, embedded[1], "clip")
            np.matmul(self.gates, inputs, out=gates)
            sigmoid_gates.clip(0, 1, out=sigmoid_gates)
            candidate.clip(-1, 1, out=candidate)
            if tape is not None:
                tape.append((inputs.copy(), gates.copy(), cell.copy()))
            cell *= forget_gate
            candidate *= input_gate
            cell += candidate
            np.multiply(output_gate, cell.clip(-1, 1, out=cell), out=hidden)
            forward, backward = self.output @ hidden
            scores[step] += forward
            scores[~step] += backward
        return scores

    def decode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run Viterbi decoding; return the indices and tags of the sequences with a nonzero tag.

        The third result is each step's contribution to the score margin over the all-zero path.
        """
        scores = self.emissions(symbols)
        scores -= scores[:, :1].copy()
        transitions = self.transitions - self.transitions[0, 0]
        path_scores = scores.copy()
        for step in range(1, len(path_scores)):
            path_scores[step] += (
                path_scores[step - 1, :, None] + transitions[:, :, None]
            ).max(axis=0)

        tagged_indices = np.flatnonzero(path_scores[-1].max(axis=0) > 0)
        path_scores = path_scores[:, :, tagged_indices]
        scores = scores[:, :, tagged_indices]
        tags = np.zeros((len(path_scores), len(tagged_indices)), np.int64)
        next_transition = 0
        for step in reversed(range(len(path_scores))):
            tags[step] = (path_scores[step] + next_transition).argmax(axis=0)
            next_transition = transitions[:, tags[step]]
        margins = np.take_along_axis(scores, tags[:, None], 1)[:, 0]
        margins[1:] += transitions[tags[:-1], tags[1:]]
        return tagged_indices, tags, margins

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the negative log-likelihood of ``tags`` and its gradient for each weight array."""
        tape: list = []
        loss, d_scores, d_transitions = _crf_loss_and_gradients(
            self.emissions(symbols, tape), self.transitions, tags
        )
        inputs, gates, prev_cell = (np.stack(activations) for activations in zip(*tape))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cell = (forget_gate * prev_cell + input_gate * candidate).clip(-1, 1)
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_output = (d_scores @ (output_gate * cell).swapaxes(2, 3)).sum(axis=0)
        d_hidden = self.output.swapaxes(1, 2) @ d_scores

        steps, _, hidden_size, batch_size = cell.shape
        gates_unclipped = np.abs(gates) < 1
        gates_unclipped[:, :, : 3 * hidden_size] &= gates[:, :, : 3 * hidden_size] > 0
        d_gates = (
            np.concatenate([candidate, prev_cell, cell, input_gate], axis=2)
            * gates_unclipped
        )
        d_per_gate = d_gates.reshape(steps, 2, 4, hidden_size, batch_size)
        cell_unclipped = np.abs(cell) < 1
        transposed_weights = np.ascontiguousarray(self.gates.swapaxes(1, 2))
        d_inputs = np.empty_like(inputs)
        d_cell = 0
        d_hidden_next = 0
        for step in reversed(range(steps)):
            d_hidden_total = d_hidden[step] + d_hidden_next
            d_cell = (d_cell + d_hidden_total * output_gate[step]) * cell_unclipped[
                step
            ]
            d_per_gate[step, :, :2] *= d_cell[:, None]
            d_per_gate[step, :, 2] *= d_hidden_total
            d_per_gate[step, :, 3] *= d_cell
            np.matmul(transposed_weights, d_gates[step], out=d_inputs[step])
            d_hidden_next = d_inputs[step, :, :hidden_size]
            d_cell = d_cell * forget_gate[step]

        d_embedded = d_inputs[:, 0, hidden_size:-1] + d_inputs[::-1, 1, hidden_size:-1]
        d_embedding = [
            np.bincount(symbols.ravel(), row.ravel(), self.embedding.shape[1])
            for row in d_embedded.swapaxes(0, 1)
        ]
        d_weights = (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0)
        return loss, [np.array(d_embedding), d_weights, d_output, d_transitions]


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using forward-backward."""
    n_tags = len(transitions)
    shifted_scores = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(shifted_scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    scale = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scale[step] = forward[step].sum(axis=0)
        forward[step] /= scale[step]
    backward = np.ones_like(exp_scores)
    weighted_backward = exp_scores / scale
    for step in range(len(exp_scores) - 1, 0, -1):
        weighted_backward[step] *= backward[step]
        backward[step - 1] = exp_transitions @ weighted_backward[step]

    one_hot_tags = tags[:, None] == np.arange(n_tags)[:, None]
    transition_ids = tags[:-1].astype(np.int64) * n_tags + tags[1:]
    observed_counts = np.bincount(
        transition_ids.ravel(), minlength=n_tags**2
    ).reshape(n_tags, n_tags)
    expected_counts = exp_transitions * (
        forward[:-1] @ weighted_backward[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - shifted_scores[one_hot_tags].sum()
        - (observed_counts * transitions).sum()
    )
    return (
        float(loss),
        (forward * backward - one_hot_tags).astype(scores.dtype),
        expected_counts - observed_counts,
    )
