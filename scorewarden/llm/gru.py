"""A small bidirectional gated recurrent unit (GRU) network in NumPy that labels every byte of a window.

In each direction, where ``x`` is the byte's input embedding and ``h`` is the hidden state::

    z = sigmoid(x_z + h U_z)    r = sigmoid(x_r + h U_r)    n = tanh(x_n + r * (h U_n))
    h = z * h + (1 - z) * n

A linear layer over both directions' states gives each position's class probabilities (Cho et al., 2014).
Windows are arrays of shape (position, window), padded with ``PAD``.
"""

from typing import NamedTuple

import numpy as np

PAD = 256
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights. Axis 0 is the direction, except in ``bias``. Axis 1 of ``inputs`` and ``recurrent`` is the gate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Initialise small random weights, with update gates biased towards keeping the hidden state."""
        inputs = rng.normal(0, 0.3, (2, 3, PAD + 1, hidden_size))
        inputs[:, 0] += 1
        # Padding saturates the update gate, so it leaves the state unchanged and gets no gradient.
        inputs[:, 0, PAD] = 60
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        output = rng.normal(0, hidden_size**-0.5, (2, n_classes, hidden_size))
        return cls(
            *(
                x.astype(np.float32)
                for x in (inputs, recurrent, output, np.zeros((n_classes, 1)))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (position, class, window), with 0 at padded positions."""
        return self._forward(windows, None)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy over unpadded positions by backpropagation through time."""
        tapes = ([], [])
        mask = windows != PAD
        d_logits = self._forward(windows, tapes)
        d_logits[:, labels, np.arange(len(labels))] -= mask
        d_logits /= mask.sum()

        grads = Network(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        for direction, (order, tape) in enumerate(zip(_DIRECTIONS, tapes)):
            d_state, d_inputs = 0, []
            for (prev_state, z, r, h_proj, n, state), d_step_logits in zip(
                tape[::-1], d_logits[order][::-1]
            ):
                grads.output[direction] += d_step_logits @ state
                d_state = d_state + d_step_logits.T @ self.output[direction]
                d_n = d_state * (1 - z) * (1 - n * n)
                d_gates = np.stack(
                    [
                        d_state * (prev_state - n) * z * (1 - z),
                        d_n * h_proj * r * (1 - r),
                        d_n,
                    ]
                )
                d_inputs.append(d_gates.copy())
                d_gates[2] *= r
                grads.recurrent[direction] += prev_state.T @ d_gates
                d_state = d_state * z + (
                    d_gates @ self.recurrent[direction].transpose(0, 2, 1)
                ).sum(axis=0)
            tokens = windows[order][::-1].ravel()
            unique_tokens = np.unique(tokens)
            one_hot = (unique_tokens[:, None] == tokens).astype(d_logits.dtype)
            grads.inputs[direction][:, unique_tokens] = one_hot @ np.concatenate(
                d_inputs, axis=1
            )
        return grads

    def _forward(
        self, windows: np.ndarray, tapes: tuple[list, list] | None
    ) -> np.ndarray:
        seq_len, batch_size = windows.shape
        logits = np.tile(self.bias, (seq_len, 1, batch_size))
        for direction, order in enumerate(_DIRECTIONS):
            state = np.zeros((batch_size, self.recurrent.shape[-1]), self.bias.dtype)
            for tokens, step_logits in zip(windows[order], logits[order]):
                gates = self.inputs[direction].take(tokens, axis=1)
                h_proj = state @ self.recurrent[direction]
                gates[:2] += h_proj[:2]
                z, r = _logistic_in_place(gates[:2], 1)
                n = gates[2]
                n += r * h_proj[2]
                _logistic_in_place(n, 2)
                n -= 1
                prev_state, state = state, state - n
                state *= z
                state += n
                step_logits += self.output[direction] @ state.T
                if tapes:
                    tapes[direction].append((prev_state, z, r, h_proj[2], n, state))
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits *= ((windows != PAD) / logits.sum(axis=1))[:, None]
        return logits


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    batch_size: int,
    learning_rate: float,
    seed: int,
) -> Network:
    """Train with Adam and linear learning rate decay, sampling the classes 0, 1, ... with equal probability."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = Network.random(hidden_size, len(class_counts), rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batches = rng.choice(
        len(labels),
        (steps, batch_size),
        p=1 / (class_counts[labels] * len(class_counts)),
    )
    for step, batch_indexes in enumerate(batches, 1):
        grads = network.gradients(windows[:, batch_indexes], labels[batch_indexes])
        clip_scale = 1 / max(np.sqrt(sum(np.square(x).sum() for x in grads)), 1)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * (np.square(clip_scale * grad) - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _logistic_in_place(x: np.ndarray, scale: int) -> np.ndarray:
    """Compute ``scale * sigmoid(scale * x)`` in place. Scale 2 gives ``1 + tanh(x)`` at half the cost of ``np.tanh``."""
    x *= -scale
    np.exp(x, out=x)
    x += 1
    return np.divide(scale, x, out=x)
