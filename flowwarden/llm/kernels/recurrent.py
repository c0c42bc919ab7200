"""A gated recurrent unit (GRU) network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Hidden states are matrices with one column per text. Each class is a contiguous range of symbol IDs.
"""

import math
from types import SimpleNamespace

import numpy as np

from flowwarden.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    expand_ranges,
)

# Scoring computes the output layer for about this many tokens at a time.
SCORING_TOKENS = 16_384


class GatedNetwork:
    """A GRU language model. All parameters are stored in one vector, `flat`, so replicas are easy to average."""

    def __init__(
        self,
        class_offsets: np.ndarray,
        hidden_size: int,
        end: int,
        flat_params: np.ndarray | None = None,
    ):
        self.class_bounds = class_offsets
        self.hidden = hidden_size
        self.end = end
        self._class_of = parent_indices(class_offsets).astype(np.int16)
        vocab_size = int(class_offsets[-1])
        num_classes = len(class_offsets) - 1
        self._shapes = {
            "embedding": (vocab_size, hidden_size),
            "input": (3 * hidden_size, hidden_size),
            "recurrent": (3 * hidden_size, hidden_size),
            "gate_bias": (3 * hidden_size, 1),
            "class_weight": (num_classes, hidden_size),
            "class_bias": (num_classes, 1),
            "symbol_weight": (vocab_size, hidden_size),
            "symbol_bias": (vocab_size, 1),
        }
        self.flat = (
            np.zeros(sum(map(math.prod, self._shapes.values())), np.float32)
            if flat_params is None
            else flat_params
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, hidden_size: int, end: int, seed: int
    ) -> "GatedNetwork":
        """Initialize a network to the unigram model of `counts`, which must be positive and in descending order.

        Classes take equal shares of the square roots of the counts, so frequent symbols have small classes.
        """
        sqrt_counts = np.sqrt(counts)
        num_classes = math.isqrt(len(counts))
        class_starts = np.searchsorted(
            np.cumsum(sqrt_counts) - sqrt_counts,
            np.arange(num_classes) * sqrt_counts.sum() / num_classes,
        )
        network = cls(np.unique([*class_starts, len(counts)]), hidden_size, end)
        params = network.named(network.flat)
        rng = np.random.default_rng(seed)
        for matrix, scale in (
            (params.embedding, 0.5),
            (params.input, hidden_size**-0.5),
            (params.recurrent, hidden_size**-0.5),
        ):
            matrix[:] = rng.normal(0, scale, matrix.shape)
        # Vary the update gate biases so that hidden units start with different memory timescales.
        params.gate_bias[:hidden_size, 0] = np.linspace(-2, 3, hidden_size)
        class_counts = np.add.reduceat(counts, network.class_bounds[:-1])
        params.class_bias[:, 0] = np.log(class_counts / counts.sum())
        params.symbol_bias[:, 0] = np.log(counts / class_counts[network._class_of])
        return network

    def with_parameters(self, flat_params: np.ndarray) -> "GatedNetwork":
        """Return a network with the same architecture and the given parameters."""
        return GatedNetwork(self.class_bounds, self.hidden, self.end, flat_params)

    def named(self, flat: np.ndarray) -> SimpleNamespace:
        """Return named matrix views into a flat vector of parameters or gradients."""
        parts = np.split(
            flat, np.cumsum(list(map(math.prod, self._shapes.values())))[:-1]
        )
        return SimpleNamespace(
            **dict(zip(self._shapes, map(np.reshape, parts, self._shapes.values())))
        )

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each text. Every text must end with the end symbol.

        Texts are processed as one batch, longest first, and hidden states carry over between windows.
        """
        params = self.named(self.flat)
        lengths = np.diff(offsets)
        length_order = np.argsort(-lengths, kind="stable")
        active_counts = np.searchsorted(
            -lengths[length_order], -np.arange(lengths.max()), "left"
        )
        window_starts = np.flatnonzero(
            np.diff(
                lengths_to_offsets(active_counts)[:-1] // SCORING_TOKENS, prepend=-1
            )
        )
        state = np.zeros((self.hidden, len(lengths)), self.flat.dtype)
        totals = np.zeros(len(lengths))
        for window_start, batch_sizes in zip(
            window_starts, np.split(active_counts, window_starts[1:])
        ):
            step_offsets = lengths_to_offsets(batch_sizes)
            text_indices = length_order[
                expand_ranges(np.zeros_like(batch_sizes), batch_sizes)
            ]
            positions = (
                offsets[text_indices] + window_start + parent_indices(step_offsets)
            )
            input_proj = (
                params.input @ params.embedding.take(tokens[positions - 1], axis=0).T
            )
            input_proj += params.gate_bias
            states = np.empty((len(positions), self.hidden), self.flat.dtype)
            for start, stop in zip(
                step_offsets[:-1].tolist(), step_offsets[1:].tolist()
            ):
                state = self._step(
                    params, input_proj[:, start:stop], state[:, : stop - start]
                )[0]
                states[start:stop] = state.T
            totals += np.bincount(
                text_indices,
                self._output(params, states, tokens[positions]),
                len(lengths),
            )
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and final hidden state for one window of tokens shaped (steps, batch).

        Backpropagation through time is truncated at `state`. The hidden state is reset at the start
        of each text. A target of -1 marks padding.
        """
        flat_grads = np.zeros_like(self.flat)
        hidden_size = self.hidden
        params = self.named(self.flat)
        grads = self.named(flat_grads)
        embeddings = params.embedding.take(inputs, axis=0)
        carry_mask = (inputs != self.end).astype(self.flat.dtype)
        states = np.empty_like(embeddings)
        forward_cache = []
        for step, step_embeddings in enumerate(embeddings):
            prev_state = state * carry_mask[step]
            state, *activations = self._step(
                params, params.input @ step_embeddings.T + params.gate_bias, prev_state
            )
            states[step] = state.T
            forward_cache.append((prev_state, *activations))

        grad_states = np.zeros_like(states)
        flat_states = states.reshape(-1, hidden_size)
        flat_grad_states = grad_states.reshape(-1, hidden_size)
        loss = -self._output(
            params, flat_states, targets.reshape(-1), grads, flat_grad_states
        ).sum()

        grad_embeddings = np.empty_like(embeddings)
        grad_carry = np.zeros_like(state)
        for step, (prev_state, update, reset, candidate, recurrent_proj) in reversed(
            list(enumerate(forward_cache))
        ):
            grad_hidden = grad_carry + grad_states[step].T
            grad_skip = grad_hidden * update
            grad_candidate = grad_hidden - grad_skip
            grad_preactivation = grad_candidate * (1 - candidate * candidate)
            grad_recurrent_proj = grad_preactivation * reset
            grad_gates = np.concatenate(
                [
                    grad_candidate * update * (prev_state - candidate),
                    grad_recurrent_proj * recurrent_proj * (1 - reset),
                    grad_preactivation,
                ]
            )
            grads.input += grad_gates @ embeddings[step]
            grads.gate_bias += grad_gates.sum(axis=1, keepdims=True)
            grad_embeddings[step] = grad_gates.T @ params.input
            grad_gates[2 * hidden_size :] = grad_recurrent_proj
            grads.recurrent += grad_gates @ prev_state.T
            grad_carry = (grad_skip + params.recurrent.T @ grad_gates) * carry_mask[
                step
            ]

        flat_indices = inputs.reshape(-1, 1).astype(np.int64) * hidden_size + np.arange(
            hidden_size
        )
        np.add.at(
            grads.embedding.reshape(-1),
            flat_indices.reshape(-1),
            grad_embeddings.reshape(-1),
        )
        return float(loss), flat_grads, state

    def _step(
        self, params: SimpleNamespace, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one GRU step, returning the next hidden state and the activations needed for backpropagation."""
        hidden_size = self.hidden
        recurrent_proj = params.recurrent @ state
        gates = 0.5 * (
            input_proj[: 2 * hidden_size] + recurrent_proj[: 2 * hidden_size]
        )
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update = gates[:hidden_size]
        reset = gates[hidden_size:]
        candidate = np.tanh(
            input_proj[2 * hidden_size :] + reset * recurrent_proj[2 * hidden_size :]
        )
        return (
            candidate + update * (state - candidate),
            update,
            reset,
            candidate,
            recurrent_proj[2 * hidden_size :],
        )

    def _output(
        self,
        params: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
        grad_states: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return log P(class) + log P(symbol | class) for each target, given one hidden state per row.

        Also updates `grads` and `grad_states` in place if they are provided.
        """
        classes = np.where(targets < 0, np.int16(-1), self._class_of[targets])
        order = np.argsort(classes, kind="stable")[np.count_nonzero(targets < 0) :]
        sorted_states = states.take(order, axis=0)
        symbols = targets[order]
        classes = classes[order]
        grad_sorted_states = np.zeros_like(sorted_states)
        log_probs = np.zeros(len(targets))

        def compute_log_probs(
            layer: str, output_slice: slice, row_slice: slice, labels: np.ndarray
        ) -> np.ndarray:
            weight = getattr(params, f"{layer}_weight")[output_slice]
            label_indices = (labels, np.arange(len(labels)))
            scores = weight @ sorted_states[row_slice].T
            scores += getattr(params, f"{layer}_bias")[output_slice]
            scores -= scores.max(axis=0)
            label_logits = scores[label_indices]
            normalizer = np.exp(scores, out=scores).sum(axis=0)
            if grads is not None:
                scores /= normalizer
                scores[label_indices] -= 1
                getattr(grads, f"{layer}_weight")[output_slice] += (
                    scores @ sorted_states[row_slice]
                )
                getattr(grads, f"{layer}_bias")[output_slice] += scores.sum(
                    axis=1, keepdims=True
                )
                grad_sorted_states[row_slice] += scores.T @ weight
            return label_logits - np.log(normalizer)

        sorted_log_probs = compute_log_probs("class", slice(None), slice(None), classes)
        row_offsets = np.searchsorted(
            classes, np.arange(len(self.class_bounds))
        ).tolist()
        class_offsets = self.class_bounds.tolist()
        for start, stop, class_start, class_stop in zip(
            row_offsets, row_offsets[1:], class_offsets, class_offsets[1:]
        ):
            if stop > start and class_stop - class_start > 1:
                row_slice = slice(start, stop)
                sorted_log_probs[row_slice] += compute_log_probs(
                    "symbol",
                    slice(class_start, class_stop),
                    row_slice,
                    symbols[row_slice] - class_start,
                )
        log_probs[order] = sorted_log_probs
        if grads is not None:
            grad_states[order] = grad_sorted_states
        return log_probs
