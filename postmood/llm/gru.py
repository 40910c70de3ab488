"""A GRU language model with a class-factored softmax, run locally within a single task.

Symbol ``s`` is member ``s % class_size`` of class ``s // class_size``, and its probability is
P(class) * P(member | class). A prediction therefore needs two small softmaxes instead of one over
the full vocabulary. Symbol 0 marks the end of a document, and is also the input before its first
word.
"""

from dataclasses import dataclass
from math import ceil, isqrt, prod

import numpy as np

from postmood.llm.batches import lengths_to_offsets, segment_positions, find_runs

END = 0
_SCORED_AT_ONCE = 8192


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. The embedding size equals the hidden size."""

    symbols: int
    hidden: int

    @property
    def class_size(self) -> int:
        return isqrt(self.symbols - 1) + 1

    @property
    def classes(self) -> int:
        return ceil(self.symbols / self.class_size)

    def parts(self) -> list[tuple[int, ...]]:
        hidden = self.hidden
        classes = self.classes
        members = self.class_size
        gate_shapes = [(3, hidden, hidden), (3, hidden, hidden), (3, 1, hidden)]
        output_shapes = [
            (hidden, classes),
            (classes,),
            (classes, hidden, members),
            (classes, members),
        ]
        return [(self.symbols, hidden), *gate_shapes, *output_shapes]


class Network:
    """A GRU whose parameters are views of one flat vector. Gate order: update, reset, candidate."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None):
        offsets = lengths_to_offsets(
            [prod(param_shape) for param_shape in shape.parts()]
        )
        self.shape = shape
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.to_class,
            self.class_bias,
            self.to_member,
            self.member_bias,
        ) = map(np.reshape, np.split(self.weights, offsets[1:-1]), shape.parts())

    @classmethod
    def from_counts(cls, counts: np.ndarray, hidden: int, seed: int) -> "Network":
        """Initialise a network to predict the unigram distribution of the positive ``counts``."""
        network = cls(NetworkShape(len(counts), hidden))
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.1, network.embedding.shape)
        for param in (network.from_input, network.from_state):
            param[:] = rng.normal(0, hidden**-0.5, param.shape)
        # Spread the update-gate biases so that memory timescales range from one word to dozens.
        network.gate_bias[0] = np.linspace(-2, 4, hidden)
        padded_counts = np.full(network.member_bias.shape, 1e-20)
        padded_counts.flat[: len(counts)] = counts
        network.class_bias[:] = np.log(padded_counts.sum(1) / padded_counts.sum())
        network.member_bias[:] = np.log(
            padded_counts / padded_counts.sum(1, keepdims=True)
        )
        return network

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each of the concatenated, non-empty documents.

        Documents are processed as a packed batch, longest first. Hidden states are scored in
        windows of bounded size, and each document's state is carried across windows until it ends.
        """
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max())
        )
        seq_indices = segment_positions(batch_sizes)
        offsets = lengths_to_offsets(batch_sizes)
        positions = lengths_to_offsets(lengths)[longest_first][seq_indices] + np.arange(
            len(batch_sizes)
        ).repeat(batch_sizes)
        inputs = np.roll(symbols, 1)[positions]
        targets = symbols[positions]

        totals = np.zeros(len(lengths))
        state = np.zeros((len(lengths), self.shape.hidden), self.weights.dtype)
        for first_step, num_steps in zip(*find_runs(offsets[:-1] // _SCORED_AT_ONCE)):
            window = slice(offsets[first_step], offsets[first_step + num_steps])
            projected = self._project(inputs[window])
            states, start = np.empty_like(projected[0]), 0
            for batch_size in batch_sizes[first_step : first_step + num_steps].tolist():
                state = self._step(
                    projected[:, start : start + batch_size], state[:batch_size]
                )[0]
                states[start : start + batch_size] = state
                start += batch_size
            log_probs = self._predict(states, targets[window])[0]
            totals[longest_first] += np.bincount(
                seq_indices[window], log_probs, len(lengths)
            )
        return totals

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and final hidden state for a window of shape (steps, batch).

        The state is reset at the start of each document. No gradient flows into earlier windows.
        """
        hidden = self.shape.hidden
        gradient = Network(self.shape, np.zeros_like(self.weights))
        projected = self._project(inputs.ravel()).reshape(3, *inputs.shape, hidden)
        states = np.empty_like(projected[0])
        prev_states = np.empty_like(projected[0])
        is_doc_start, cache = inputs == END, []
        for step in range(len(inputs)):
            prev_states[step] = state
            prev_states[step, is_doc_start[step]] = 0
            state, *activations = self._step(projected[:, step], prev_states[step])
            states[step] = state
            cache.append(activations)
        log_probs, d_states = self._predict(
            states.reshape(-1, hidden), targets.ravel(), gradient
        )

        d_states = d_states.reshape(states.shape)
        d_input, d_recurrent, d_hidden = (
            np.empty_like(projected),
            np.empty_like(projected),
            0,
        )
        recurrent_weights_t = np.ascontiguousarray(self.from_state.mT)
        for step, (gates, candidate, recurrent_candidate) in reversed(
            list(enumerate(cache))
        ):
            d_hidden = d_hidden + d_states[step]
            d_carry = d_hidden * gates[0]
            d_input[2, step] = d_candidate = (d_hidden - d_carry) * (
                1 - candidate * candidate
            )
            d_recurrent[0, step] = d_carry * (prev_states[step] - candidate)
            d_recurrent[2, step] = d_candidate * gates[1]
            d_recurrent[1, step] = d_recurrent[2, step] * recurrent_candidate
            d_recurrent[:2, step] *= 1 - gates
            d_hidden = d_carry + (d_recurrent[:, step] @ recurrent_weights_t).sum(0)
            d_hidden[is_doc_start[step]] = 0
        d_input[:2] = d_recurrent[:2]

        d_input, d_recurrent = (
            grad.reshape(3, -1, hidden) for grad in (d_input, d_recurrent)
        )
        gradient.from_state[:] = prev_states.reshape(-1, hidden).T @ d_recurrent
        gradient.from_input[:] = self.embedding.take(inputs.ravel(), 0).T @ d_input
        gradient.gate_bias[:, 0] = _sums(d_input.mT)
        flat_indices = inputs.reshape(-1, 1).astype(np.int64) * hidden + np.arange(
            hidden
        )
        d_embedding = (d_input @ self.from_input.mT).sum(0)
        np.add.at(
            gradient.embedding.reshape(-1), flat_indices.ravel(), d_embedding.ravel()
        )
        return -float(log_probs.sum()), gradient.weights, state

    def _project(self, inputs: np.ndarray) -> np.ndarray:
        projected = self.embedding.take(inputs, 0) @ self.from_input
        projected += self.gate_bias
        return projected

    def _step(self, projected: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        recurrent = state @ self.from_state
        gates = 0.5 + 0.5 * np.tanh(0.5 * (projected[:2] + recurrent[:2]))
        candidate = np.tanh(projected[2] + gates[1] * recurrent[2])
        return (
            candidate + gates[0] * (state - candidate),
            gates,
            candidate,
            recurrent[2],
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities and, given a ``gradient`` to fill, the state gradients."""
        order = np.argsort(targets)
        inverse_order = np.empty_like(order)
        inverse_order[order] = rows = np.arange(len(order))
        states = states.take(order, 0)
        classes, members = np.divmod(targets[order], self.shape.class_size)
        groups = [
            (classes[start], slice(start, start + size))
            for start, size in zip(*find_runs(classes))
        ]

        class_scores = states @ self.to_class
        class_scores += self.class_bias
        member_scores = self.member_bias.take(classes, 0)
        for class_id, group in groups:
            member_scores[group] += states[group] @ self.to_member[class_id]
        log_probs = np.zeros(len(order))
        for scores, labels in ((class_scores, classes), (member_scores, members)):
            sum_exp = _sums(np.exp(scores, out=scores))
            log_probs += np.log(scores[rows, labels].astype(np.float64) / sum_exp)
            if gradient is not None:
                scores *= (1 / sum_exp)[:, None]
                scores[rows, labels] -= 1
        if gradient is None:
            return log_probs[inverse_order], None

        gradient.to_class[:], gradient.class_bias[:] = states.T @ class_scores, _sums(
            class_scores.T
        )
        d_states = class_scores @ self.to_class.T
        for class_id, group in groups:
            gradient.to_member[class_id] = states[group].T @ member_scores[group]
            gradient.member_bias[class_id] = _sums(member_scores[group].T)
            d_states[group] += member_scores[group] @ self.to_member[class_id].T
        return log_probs[inverse_order], d_states.take(inverse_order, 0)


class Trainer:
    """Truncated backpropagation through time with AdaGrad, on a task-local copy of a network."""

    def __init__(
        self, network: Network, batch_size: int, bptt_steps: int, learning_rate: float
    ):
        self.network = Network(network.shape, network.weights.copy())
        self._lanes = batch_size
        self._window = bptt_steps
        self._rate = learning_rate
        self._squares = np.ones_like(network.weights)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated documents, batched as equal-length sequences."""
        batch_size = min(self._lanes, ceil(len(symbols) / (4 * self._window**2)))
        # Pad the last sequence by wrapping around to the first document.
        stream = np.resize(symbols, batch_size * ceil(len(symbols) / batch_size))
        inputs, targets = (
            s.reshape(batch_size, -1).T for s in (np.append(END, stream[:-1]), stream)
        )
        network = self.network
        state = np.zeros((batch_size, network.shape.hidden), np.float32)
        # States lie in [-1, 1], so clipping output weights keeps the softmaxes in float32 range.
        clip_value = 48 / network.shape.hidden
        for start in range(0, len(inputs), self._window):
            window = slice(start, start + self._window)
            _, gradient, state = network.backpropagate(
                inputs[window], targets[window], state
            )
            self._squares += gradient * gradient
            gradient /= np.sqrt(self._squares)
            gradient *= self._rate
            network.weights -= gradient
            for param in (network.to_class, network.to_member):
                np.clip(param, -clip_value, clip_value, out=param)


def _sums(rows: np.ndarray) -> np.ndarray:
    """Sum along the last axis. For short rows, a matrix product is much faster than ``sum``."""
    return rows @ np.ones(rows.shape[-1], rows.dtype)
