"""A NumPy bidirectional GRU for byte-level sequence labeling.

Sequences are the columns of an array of byte values, padded with ``PADDING``. Both directions are computed in the
same array operations: the first axis of each weight is the direction, and the last axis of each state is the batch.
"""

from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np

PADDING = 256

_EMBEDDING_DIM = 7
_ADAM_BETAS = 0.9, 0.99
_MAX_GRADIENT_NORM = 1.0


@dataclass
class BiGru:
    """Bidirectional GRU. Given the byte embedding x and the hidden state h, each direction computes::

        update, reset = sigmoid(W x + U h)
        candidate = tanh(W x + reset * (U h))
        h = h + update * (candidate - h)

    The label probabilities at each position are a softmax over a projection of both directions' hidden states.
    """

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_label: np.ndarray
    label_bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden: int, labels: int, random: np.random.Generator, dtype=np.float32
    ) -> "BiGru":
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return (scale * random.standard_normal(shape)).astype(dtype)

        return cls(
            embedding=init_weights(0.5, _EMBEDDING_DIM, PADDING + 1),
            from_input=init_weights(
                _EMBEDDING_DIM**-0.5, 2, 3 * hidden, _EMBEDDING_DIM + 1
            ),
            from_state=init_weights(hidden**-0.5, 2, 3 * hidden, hidden),
            to_label=init_weights(hidden**-0.5, 2, labels, hidden),
            label_bias=init_weights(0, labels, 1),
        )

    def parameters(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def probabilities(
        self, sequences: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return (position, label, sequence) probabilities, 0 at padding. ``cache`` collects per-step activations."""
        hidden = self.from_state.shape[2]
        dtype = self.embedding.dtype
        mask = (sequences != PADDING).astype(dtype)[:, None]
        # The last input feature is 1 at every non-padding position, so its weights act as the biases.
        inputs = np.concatenate(
            [self.embedding.take(sequences, axis=1).swapaxes(0, 1), mask], axis=1
        )
        state = np.zeros((2, hidden, sequences.shape[1]), dtype)
        scores = (
            np.zeros(
                (len(sequences), *self.label_bias.shape[:1], sequences.shape[1]), dtype
            )
            + self.label_bias
        )
        for step in range(len(sequences)):
            x = inputs[[step, ~step]]
            input_proj = self.from_input @ x
            state_proj = self.from_state @ state
            gates = _sigmoid(input_proj[:, : 2 * hidden] + state_proj[:, : 2 * hidden])
            update = gates[:, :hidden] * x[:, -1:]
            reset = gates[:, hidden:]
            recurrent = state_proj[:, 2 * hidden :]
            candidate = np.tanh(input_proj[:, 2 * hidden :] + reset * recurrent)
            prev_state = state
            state = state + update * (candidate - state)
            forward, backward = self.to_label @ state
            scores[step] += forward
            scores[~step] += backward
            if cache is not None:
                cache.append(
                    (x, prev_state, update, reset, recurrent, candidate, state)
                )
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= mask / scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, sequences: np.ndarray, labels: np.ndarray) -> "BiGru":
        """Compute the gradient of the mean cross-entropy over all positions by backpropagation through time."""
        cache, mask = [], sequences != PADDING
        d_scores = self.probabilities(sequences, cache)
        d_scores[:, labels, np.arange(len(labels))] -= mask
        d_scores /= mask.sum()

        gradient = BiGru(*map(np.zeros_like, self.parameters()))
        gradient.label_bias[:, 0] = d_scores.sum(axis=(0, 2))
        d_inputs = np.zeros((_EMBEDDING_DIM + 1, *sequences.shape), d_scores.dtype)
        d_state = 0
        for step, (
            x,
            prev_state,
            update,
            reset,
            recurrent,
            candidate,
            state,
        ) in reversed(list(enumerate(cache))):
            d_score = d_scores[[step, ~step]]
            gradient.to_label += d_score @ state.mT
            d_state = d_state + self.to_label.mT @ d_score
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * recurrent * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_state_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            gradient.from_input += d_input_proj @ x.mT
            gradient.from_state += d_state_proj @ prev_state.mT
            forward, backward = self.from_input.mT @ d_input_proj
            d_inputs[:, step] += forward
            d_inputs[:, ~step] += backward
            d_state = d_state * (1 - update) + self.from_state.mT @ d_state_proj
        for row, d_input in zip(gradient.embedding, d_inputs):
            row += np.bincount(sequences.ravel(), d_input.ravel(), PADDING + 1)
        return gradient

    def train(
        self,
        sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        lr: float,
    ) -> None:
        """Train with Adam and gradient clipping, decaying the learning rate linearly to 0."""
        beta1, beta2 = _ADAM_BETAS
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self.parameters()] for _ in range(2)
        )
        for step in range(1, steps + 1):
            gradients = self.gradients(*sample_batch()).parameters()
            clip_factor = max(
                1.0,
                sum(float((grad**2).sum()) for grad in gradients) ** 0.5
                / _MAX_GRADIENT_NORM,
            )
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - beta2**step) ** 0.5
                / (1 - beta1**step)
            )
            for weights, gradient, m, v in zip(
                self.parameters(), gradients, first_moments, second_moments
            ):
                m += (1 - beta1) * (gradient / clip_factor - m)
                v += (1 - beta2) * ((gradient / clip_factor) ** 2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
