"""A small NumPy neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one tanh layer. The output is a hierarchical softmax
over the base-8 digits of the token id. Each digit's logits are added to its log prior, computed from corpus
frequencies and conditioned on the preceding digits. The untrained network is therefore exactly the unigram model,
and probabilities always sum to 1 over the vocabulary.

Out-of-vocabulary (OOV) words map to hashed tokens. These use their own embeddings as context, but as targets
they are predicted as token 0, the shared OOV class.
"""

from math import prod

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyfold.llm.arrays import offsets_to_row_indices, find_run_offsets

CONTEXT_RADIUS = 2
EMBEDDING_DIM = 16
HIDDEN_DIM = 32
BASE, DIGITS = 8, 5
VOCABULARY_SIZE = BASE**DIGITS
# Pads the context window at both ends of a text.
PADDING_TOKEN = VOCABULARY_SIZE
# Ids above `PADDING_TOKEN` are hashed OOV tokens.
TOKEN_COUNT = 2**16

_LEARNING_RATE = 0.1
_CONTEXT_POSITIONS = np.delete(np.arange(2 * CONTEXT_RADIUS + 1), CONTEXT_RADIUS)
_LAYER_SHAPES = (
    (2 * CONTEXT_RADIUS * EMBEDDING_DIM, HIDDEN_DIM),
    (HIDDEN_DIM,),
    (DIGITS * BASE, HIDDEN_DIM),
)
# Embeddings and layer weights, followed by Adagrad's squared-gradient accumulators: one per token and per layer weight.
_STATE_SHAPES = (
    (TOKEN_COUNT, EMBEDDING_DIM),
    *_LAYER_SHAPES,
    (TOKEN_COUNT,),
    *_LAYER_SHAPES,
)
STATE_SIZE = sum(map(prod, _STATE_SHAPES))


def hash_oov_tokens(hashes: np.ndarray) -> np.ndarray:
    """Map the hashes of out-of-vocabulary words to token ids."""
    return PADDING_TOKEN + 1 + hashes % (TOKEN_COUNT - PADDING_TOKEN - 1)


def build_context_windows(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one context window per token of a ragged array, centred on that token."""
    window_starts = np.arange(len(tokens)) + CONTEXT_RADIUS * offsets_to_row_indices(
        offsets
    )
    padded = np.full(
        len(tokens) + CONTEXT_RADIUS * (len(offsets) + 2), PADDING_TOKEN, np.uint16
    )
    padded[window_starts + CONTEXT_RADIUS] = tokens
    return sliding_window_view(padded, 2 * CONTEXT_RADIUS + 1)[window_starts]


def initial_state(seed: int = 0) -> np.ndarray:
    """Return the initial weights and optimiser state as one flat vector that can be averaged."""
    rng = np.random.default_rng(seed)
    state = np.zeros(STATE_SIZE, np.float32)
    embeddings, hidden_weights, _, _, *accumulators = _unpack_state(state)
    embeddings[: PADDING_TOKEN + 1] = rng.normal(
        0, 0.3, (PADDING_TOKEN + 1, EMBEDDING_DIM)
    )
    # Hashed tokens share one initial embedding, so even one with few updates still signals a rare word.
    embeddings[PADDING_TOKEN + 1 :] = embeddings[0]
    hidden_weights[:] = rng.normal(0, len(hidden_weights) ** -0.5, hidden_weights.shape)
    for accumulator in accumulators:
        accumulator[:] = 1
    return state


class WindowNetwork:
    """A masked-token model that updates `state` in place. `frequencies` holds each token's corpus count."""

    def __init__(self, state: np.ndarray, frequencies: np.ndarray):
        (
            self._embeddings,
            self._hidden,
            self._bias,
            self._output,
            self._token_squares,
            *self._squares,
        ) = _unpack_state(state)
        tokens = np.arange(VOCABULARY_SIZE)
        self._digit_rows = np.stack(
            [tokens // BASE**place % BASE + BASE * place for place in range(DIGITS)]
        )
        log_priors = []
        for place in range(DIGITS):
            digit_counts = (
                np.maximum(frequencies, 1e-20)
                .reshape(-1, BASE, BASE**place)
                .sum(axis=0)
            )
            log_priors.append(
                np.log(digit_counts / digit_counts.sum(axis=0)).T[tokens % BASE**place]
            )
        self._priors = np.hstack(log_priors).astype(np.float32)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each window's centre token given its context."""
        _, _, probabilities, target_idx = self._forward(windows)
        return np.log(np.maximum(probabilities.take(target_idx), 1e-37)).sum(
            axis=0, dtype=np.float64
        )

    def train(self, windows: np.ndarray) -> None:
        """Run one Adagrad step on the summed negative log-likelihood of the windows."""
        inputs, hidden, logit_grads, target_idx = self._forward(windows)
        logit_grads.reshape(-1)[target_idx] -= 1
        hidden_grads = (logit_grads.T @ self._output) * (1 - hidden * hidden)
        input_grads = (hidden_grads @ self._hidden.T).reshape(-1, EMBEDDING_DIM)
        gradients = (
            inputs.T @ hidden_grads,
            hidden_grads.sum(axis=0),
            logit_grads @ hidden,
        )
        for weights, accumulator, gradient in zip(
            (self._hidden, self._bias, self._output), self._squares, gradients
        ):
            accumulator += gradient * gradient
            weights -= _LEARNING_RATE * gradient / np.sqrt(accumulator)

        context_tokens = windows[:, _CONTEXT_POSITIONS].ravel()
        order = np.argsort(context_tokens, kind="stable")
        run_starts = find_run_offsets(context_tokens[order])[:-1]
        tokens = context_tokens[order[run_starts]].astype(np.intp)
        gradient = np.add.reduceat(input_grads.take(order, axis=0), run_starts)
        self._token_squares[tokens] += (
            np.einsum("ij,ij->i", gradient, gradient) / EMBEDDING_DIM
        )
        self._embeddings[tokens] -= (
            gradient * (_LEARNING_RATE / np.sqrt(self._token_squares[tokens]))[:, None]
        )

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        batch_size = len(windows)
        centre_tokens = windows[:, CONTEXT_RADIUS]
        targets = np.where(centre_tokens < VOCABULARY_SIZE, centre_tokens, 0)
        inputs = self._embeddings.take(windows[:, _CONTEXT_POSITIONS], axis=0).reshape(
            batch_size, -1
        )
        hidden = np.tanh(inputs @ self._hidden + self._bias)
        logits = self._output @ hidden.T
        logits += self._priors.take(targets, axis=0).T
        probabilities = logits.reshape(DIGITS, BASE, batch_size)
        probabilities -= probabilities.max(axis=1, keepdims=True)
        np.exp(probabilities, out=probabilities)
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        target_idx = self._digit_rows.take(targets, axis=1) * batch_size + np.arange(
            batch_size
        )
        return inputs, hidden, probabilities.reshape(-1, batch_size), target_idx


def _unpack_state(state: np.ndarray) -> list[np.ndarray]:
    views = np.split(state, np.cumsum([prod(shape) for shape in _STATE_SHAPES]))
    return [view.reshape(shape) for view, shape in zip(views, _STATE_SHAPES)]
