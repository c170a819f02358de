"""A gated recurrent unit (GRU) language model with a class-factored softmax.

The GRU follows Cho et al., "Learning phrase representations using RNN encoder-decoder" (2014). The
output layer predicts a token's class and then the token within that class, as in Mikolov et al.,
"Extensions of recurrent neural network language model" (2011), so the cost per token is about
2 * sqrt(vocabulary size). Sequences are processed in batches, one per matrix column (lane).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from samefirm.llm.batches import lengths_to_offsets

# End-of-document token. As an input, it resets the hidden state.
EOS_ID = 0

# Backpropagation is truncated to this many tokens; the hidden state carries across windows.
BPTT_STEPS = 16
_SCORED_AT_ONCE = 1 << 15
_SCORING_LANES = 512


class Weights(NamedTuple):
    """Views into a flat parameter vector. Gate rows are ordered reset, update, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray
    symbol_weights: np.ndarray
    symbol_bias: np.ndarray


def _softmax(
    weights: np.ndarray,
    bias: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    compute_grad: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return target log probabilities and, if `compute_grad`, the loss gradient w.r.t. logits."""
    logits = weights @ states.T
    logits += bias[:, None]
    logits -= logits.max(axis=0)
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    target_logits = logits.take(flat_indices)
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / exp_sums
        logits.reshape(-1)[flat_indices] -= 1
    return target_logits - np.log(exp_sums), logits


@dataclass
class Network:
    """Model parameters. Class `c` covers token ids `class_starts[c]:class_starts[c + 1]`."""

    class_starts: np.ndarray
    inputs: int
    hidden: int
    vector: np.ndarray

    @classmethod
    def initial(
        cls, counts: np.ndarray, inputs: int, hidden: int, seed: int = 0
    ) -> Self:
        """Initialize to predict unigram frequencies. `counts[1:]` should be in descending order."""
        cumulative_mass = np.cumsum(np.sqrt(counts))
        class_ids = (
            (cumulative_mass - np.sqrt(counts))
            * math.isqrt(len(counts))
            // cumulative_mass[-1]
        )
        starts = lengths_to_offsets(np.unique(class_ids, return_counts=True)[1])
        network = cls(starts, inputs, hidden, np.empty(0))
        n_params = sum(map(math.prod, network._shapes()))
        network.vector = (
            np.random.default_rng(seed).normal(0, 0.1, n_params).astype(np.float32)
        )
        weights = network.view(network.vector)
        class_counts = np.add.reduceat(counts, starts[:-1])
        weights.class_bias[:] = np.log(class_counts / counts.sum())
        weights.symbol_bias[:] = np.log(
            counts / np.repeat(class_counts, np.diff(starts))
        )
        # A constant input acts as the gate bias, initialized to favor retaining the previous state.
        weights.embedding[:, 0] = 1
        weights.from_input[hidden : 2 * hidden, 0] = np.linspace(-0.5, 1.5, hidden)
        return network

    def _shapes(self) -> list[tuple[int, ...]]:
        vocab_size = int(self.class_starts[-1])
        n_classes = len(self.class_starts) - 1
        gate_size, hidden = 3 * self.hidden, self.hidden
        recurrent_shapes = [
            (vocab_size, self.inputs),
            (gate_size, self.inputs),
            (gate_size, hidden),
        ]
        return [
            *recurrent_shapes,
            (n_classes, hidden),
            (n_classes,),
            (vocab_size, hidden),
            (vocab_size,),
        ]

    def view(self, vector: np.ndarray) -> Weights:
        """Split a flat parameter or gradient vector into named views."""
        parts = np.split(vector, np.cumsum([*map(math.prod, self._shapes())])[:-1])
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes()))
        )

    def _advance(
        self, token_ids: np.ndarray, state: np.ndarray, tape: list | None
    ) -> np.ndarray:
        """Return the hidden state after each time step, saving backprop activations to `tape`."""
        weights = self.view(self.vector)
        hidden = self.hidden
        states = np.empty((len(token_ids), *state.shape), state.dtype)
        state_masks = (token_ids != EOS_ID).astype(state.dtype)
        for step_tokens, state_mask, next_state in zip(token_ids, state_masks, states):
            prev_state = state * state_mask
            embeddings = weights.embedding.take(step_tokens, axis=0)
            gates = weights.from_input @ embeddings.T
            state_proj = weights.from_state @ prev_state
            sigmoid_gates = gates[: 2 * hidden]
            candidate = gates[2 * hidden :]
            # Compute sigmoid(2 * x) in place as (tanh(x) + 1) / 2.
            sigmoid_gates += state_proj[: 2 * hidden]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            gated_proj = state_proj[2 * hidden :]
            gated_proj *= sigmoid_gates[:hidden]
            candidate += gated_proj
            np.tanh(candidate, out=candidate)
            gated_delta = prev_state - candidate
            gated_delta *= sigmoid_gates[hidden:]
            state = np.add(candidate, gated_delta, out=next_state)
            if tape is not None:
                tape.append(
                    (state_mask, embeddings, prev_state, gates, gated_proj, gated_delta)
                )
        return states

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log probabilities and, optionally, the gradient w.r.t. the states.

        Gradients are computed only if `gradient` is given; its output layer is filled in place.
        """
        weights = self.view(self.vector)
        compute_grad = gradient is not None
        order = np.argsort(targets, kind="stable")
        states = states.take(order, axis=0)
        targets = targets[order]
        bounds = np.searchsorted(targets, self.class_starts)
        class_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        log_probs, grad_logits = _softmax(
            weights.class_weights, weights.class_bias, states, class_ids, compute_grad
        )
        if compute_grad:
            gradient.class_weights[:], gradient.class_bias[:] = (
                grad_logits @ states,
                grad_logits.sum(axis=1),
            )
            grad_states = grad_logits.T @ weights.class_weights
        for (vocab_start, vocab_end), (start, end) in zip(
            pairwise(self.class_starts), pairwise(bounds)
        ):
            if start == end or vocab_end - vocab_start == 1:
                continue
            token_weights = weights.symbol_weights[vocab_start:vocab_end]
            bias = weights.symbol_bias[vocab_start:vocab_end]
            local_targets = targets[start:end] - vocab_start
            token_log_probs, grad_logits = _softmax(
                token_weights, bias, states[start:end], local_targets, compute_grad
            )
            log_probs[start:end] += token_log_probs
            if compute_grad:
                gradient.symbol_weights[vocab_start:vocab_end] = (
                    grad_logits @ states[start:end]
                )
                gradient.symbol_bias[vocab_start:vocab_end] = grad_logits.sum(axis=1)
                grad_states[start:end] += grad_logits.T @ token_weights
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            grad_states.take(inverse_order, axis=0) if compute_grad else None
        )

    def gradient(
        self, window: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the next-token loss over `window`, its gradient, and the final hidden state."""
        weights = self.view(self.vector)
        hidden = self.hidden
        tape = []
        gradient = self.view(flat_grad := np.zeros_like(self.vector))
        states = self._advance(window[:-1], state, tape)
        flat_states = states.transpose(0, 2, 1).reshape(-1, hidden)
        log_probs, grad_states = self._predict(
            flat_states, window[1:].ravel(), gradient
        )
        grad_states = grad_states.reshape(len(states), -1, hidden)
        grad_inputs = np.empty((self.inputs, *window[:-1].shape), flat_grad.dtype)
        grad_hidden = np.zeros_like(state)
        for step in reversed(range(len(states))):
            state_mask, embeddings, prev_state, gates, gated_proj, gated_delta = tape[
                step
            ]
            grad_hidden += grad_states[step].T
            reset, update, candidate = gates.reshape(3, hidden, -1)
            grad_gates = 1 - gates
            grad_reset, grad_update, grad_candidate = grad_gates.reshape(3, hidden, -1)
            grad_update *= grad_hidden
            grad_candidate *= 1 + candidate
            grad_candidate *= grad_update
            grad_update *= gated_delta
            grad_reset *= gated_proj
            grad_reset *= grad_candidate
            grad_gates[: 2 * hidden] *= 2
            gradient.from_input[:] += grad_gates @ embeddings
            grad_inputs[:, step] = weights.from_input.T @ grad_gates
            grad_candidate *= reset
            gradient.from_state[:] += grad_gates @ prev_state.T
            grad_hidden *= update
            grad_hidden += weights.from_state.T @ grad_gates
            grad_hidden *= state_mask
        input_ids = window[:-1].ravel().astype(np.intp)
        for column, column_grads in zip(gradient.embedding.T, grad_inputs):
            column[:] = np.bincount(input_ids, column_grads.ravel(), len(column))
        return -float(log_probs.sum()), flat_grad, states[-1]

    def log_likelihoods(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log likelihood of each document. Documents must end with `EOS_ID`.

        Documents of similar length are batched together and scored in windows of bounded size.
        """
        lengths = np.diff(offsets)
        inputs = np.roll(token_ids, 1)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _SCORING_LANES):
            lanes = longest_first[batch_start : batch_start + _SCORING_LANES]
            start = 0
            state = np.zeros((self.hidden, len(lanes)), self.vector.dtype)
            while len(lanes := lanes[lengths[lanes] > start]):
                stop = min(start + _SCORED_AT_ONCE // len(lanes), lengths[lanes[0]])
                positions = np.arange(start, stop)[:, None]
                state = state[:, : len(lanes)]
                token_indices = offsets[lanes] + positions
                states = self._advance(
                    inputs.take(token_indices, mode="clip"), state, None
                )
                steps, columns = np.nonzero(positions < lengths[lanes])
                flat_states = states.transpose(0, 2, 1).reshape(-1, self.hidden)
                valid_indices = steps * len(lanes) + columns
                log_probs, _ = self._predict(
                    flat_states.take(valid_indices, axis=0),
                    token_ids[token_indices.take(valid_indices)],
                )
                totals[lanes] += np.bincount(columns, log_probs, len(lanes))
                state, start = states[-1], stop
        return totals


def _iter_bptt_windows(token_ids: np.ndarray, lanes: int) -> Iterator[np.ndarray]:
    """Split the tokens into equal-length lanes and yield windows that overlap by one time step."""
    n_steps = -(-len(token_ids) // lanes)
    token_indices = np.arange(-1, n_steps)[:, None] + np.arange(
        0, len(token_ids), n_steps
    )
    for start in range(0, n_steps, BPTT_STEPS):
        yield token_ids.take(token_indices[start : start + BPTT_STEPS + 1], mode="wrap")


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, rate: float):
        self.network = Network(**{**vars(network), "vector": network.vector.copy()})
        self.updates, self._rate = 0, rate
        self._mean = np.zeros_like(network.vector)
        self._square = np.zeros_like(network.vector)

    def learn(self, token_ids: np.ndarray, lanes: int) -> None:
        """Run one training pass over the tokens of a batch of complete documents."""
        state = None
        for window in _iter_bptt_windows(
            token_ids, min(lanes, -(-len(token_ids) // BPTT_STEPS))
        ):
            if state is None:
                state = np.zeros((self.network.hidden, window.shape[1]), np.float32)
            _, gradient, state = self.network.gradient(window, state)
            gradient /= max(window[1:].size, np.linalg.norm(gradient))
            self.updates += 1
            self._mean += 0.1 * (gradient - self._mean)
            self._square += 0.01 * (gradient * gradient - self._square)
            rate = (
                self._rate * math.sqrt(1 - 0.99**self.updates) / (1 - 0.9**self.updates)
            )
            self.network.vector -= rate * self._mean / (np.sqrt(self._square) + 1e-4)
