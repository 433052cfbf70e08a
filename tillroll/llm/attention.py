"""A small causal self-attention model in NumPy: what one task does to score or to learn from its texts.

A text is cut into *strides*. A stride's window is the stride before it and itself, so windows overlap by half, each
token is scored in exactly one of them, and all but the first have a full stride of context at least.

The model has one attention head with a bias by distance. Its softmax is factored by class, which keeps it exact at a
thousandth of the usual cost: ids of similar spelling form 256 classes, the network predicts the two base-16 digits of
the class in turn, and within its class an id has its counted share. The digits' logits start from the counts too, so
the untrained model is the unigram model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np

from tillroll.llm.texts import lengths_to_offsets, owners, sum_segments

_RADIX = 16
_NUM_CLASSES = _RADIX**2
_DIGITS = np.column_stack(np.divmod(np.arange(_NUM_CLASSES), _RADIX))
_BATCH_TOKENS = 2048
# Attention scores are held within this of 0, so that their exponentials need no shift.
_MAX_SCORE = 25.0


@dataclass(frozen=True)
class WindowBatch:
    """A batch of strides. ``inputs`` begins with one more, as the context of the first."""

    inputs: np.ndarray
    targets: np.ndarray
    is_token: np.ndarray  # false where a text's last stride is filled up
    opens_text: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """All trained ``weights`` as the rows of one matrix, and each id's share of the corpus and its class."""

    weights: np.ndarray
    shares: np.ndarray
    classes: np.ndarray
    stride: int

    @classmethod
    def untrained(
        cls, counts: np.ndarray, order: np.ndarray, width: int, stride: int, seed: int
    ) -> "AttentionModel":
        """A model that predicts each id by its count, with a tenth added. The last id is the end of a text.

        Classes are runs of the ids in their alphabetical ``order``, and the shorter the more frequent those are.
        """
        shares = (counts + 0.1) / (counts + 0.1).sum()
        classes = np.zeros(len(counts), np.uint8)
        room = np.minimum(shares[order], 1 / _NUM_CLASSES)
        classes[order] = _NUM_CLASSES * (np.cumsum(room) - room / 2) / room.sum()
        rows = len(counts) + 2 * width + 2 * _RADIX + math.ceil(2 * stride / width)
        model = cls(np.zeros((rows, width), np.float32), shares, classes, stride)
        embeddings, _, values, _, by_distance = model.parts
        embeddings[:] = np.random.default_rng(seed).normal(0, 0.4, embeddings.shape)
        values[:], by_distance[:] = 0.3 * np.eye(width), -0.2 * np.arange(
            len(by_distance)
        )
        return model

    def __reduce__(self) -> tuple:
        """Leave out what is cached: sent along, views of the weights would turn into copies."""
        return AttentionModel, (self.weights, self.shares, self.classes, self.stride)

    @property
    def end_id(self) -> int:
        """The id that ends each text, and that the first of the next is predicted from."""
        return len(self.shares) - 1

    @cached_property
    def parts(self) -> list[np.ndarray]:
        """Views of the embeddings, the query, value and output matrices, and the bias by distance."""
        width = self.weights.shape[1]
        cuts = list(accumulate([0, len(self.shares), width, width, 2 * _RADIX]))
        matrices = [self.weights[start:end] for start, end in pairwise(cuts)]
        return [*matrices, self.weights[cuts[-1] :].reshape(-1)[: 2 * self.stride]]

    @cached_property
    def priors(self) -> np.ndarray:
        """For each class, the counted log-shares of all first digits, and of all second ones after its own first."""
        mass = np.bincount(self.classes, self.shares, _NUM_CLASSES).reshape(
            _RADIX, _RADIX
        )
        with np.errstate(divide="ignore"):
            return np.log(
                np.hstack(
                    [np.tile(mass.sum(axis=1), (_NUM_CLASSES, 1)), mass[_DIGITS[:, 0]]]
                ),
                dtype=np.float32,
            )

    @cached_property
    def within_class(self) -> np.ndarray:
        """The log-probability of each id, given its class."""
        return np.log(
            self.shares / np.bincount(self.classes, self.shares)[self.classes]
        )

    @cached_property
    def distances(self) -> np.ndarray:
        """How far each place of a window lies before each place of its stride; negative for those that come later."""
        return (
            self.stride + np.arange(self.stride)[:, None] - np.arange(2 * self.stride)
        )

    def batches(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[WindowBatch]:
        """Cut texts, each of which ends with ``end_id``, into batches of strides."""
        stride = self.stride
        strides = lengths_to_offsets(-(-np.diff(bounds) // self.stride))
        places = np.arange(len(ids)) + (stride * strides - bounds)[owners(bounds)]
        inputs = np.full(stride * (strides[-1] + 1) + 1, self.end_id)
        targets = inputs[stride + 1 :]
        is_token = np.zeros(stride * strides[-1], bool)
        targets[places], is_token[places] = ids, True
        opens_text = np.isin(np.arange(strides[-1]), strides)
        for first, end in pairwise(
            [*range(0, strides[-1], max(_BATCH_TOKENS // stride, 1)), strides[-1]]
        ):
            own = slice(stride * first, stride * end)
            yield WindowBatch(
                inputs[own.start : own.stop + stride],
                targets[own],
                is_token[own],
                opens_text[first:end],
            )

    def log_probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The natural logarithm of each text's probability."""
        by_token = [
            _ForwardPass(self, windows).log_probabilities()[windows.is_token]
            for windows in self.batches(ids, bounds)
        ]
        return sum_segments(np.concatenate(by_token), bounds, np.float64)


class _ForwardPass:
    """The activations of one batch, from which both its probabilities and its gradients follow.

    Those of the attention are indexed by window and place, and all others have a row for each place of the batch.
    """

    def __init__(self, model: AttentionModel, windows: WindowBatch) -> None:
        self.model, self.windows = model, windows
        embeddings, to_query, to_value, to_logits, by_distance = model.parts
        count = len(windows.opens_text)
        stride = model.stride
        width = embeddings.shape[1]
        embedded = embeddings.take(windows.inputs, axis=0).reshape(
            count + 1, stride, width
        )
        self.own = embedded[1:].reshape(-1, width)
        self.context = np.ndarray(
            (count, 2 * stride, width),
            embedded.dtype,
            embedded,
            strides=embedded.strides,
        )
        self.keys, self.queries = _transpose_contiguous(self.context), (
            self.own @ (to_query / width)
        ).reshape(count, stride, width)

        scores = self.queries @ self.keys
        self.attention = np.exp(
            scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores), out=scores
        )
        self.attention *= np.exp(by_distance[model.distances]) * (model.distances >= 0)
        self.attention[windows.opens_text, :, :stride] = 0
        # The softmax is normalized after the mixing, where there are fewer numbers to divide.
        self.norms = (1 / _row_sums(self.attention)).repeat(width).reshape(-1, width)
        self.mixed = (self.attention @ self.context).reshape(-1, width)
        self.mixed *= self.norms
        self.hidden = self.mixed @ to_value
        self.hidden += self.own
        np.tanh(self.hidden, out=self.hidden)

        classes = model.classes.take(windows.targets)
        logits = self.hidden @ _transpose_contiguous(to_logits)
        logits += model.priors.take(classes, axis=0)
        self.chosen = (
            np.arange(0, logits.size, _RADIX) + _DIGITS.take(classes, axis=0).ravel()
        )
        self.odds = np.exp(logits, out=logits).reshape(-1, _RADIX)
        self.totals = _row_sums(self.odds)

    def log_probabilities(self) -> np.ndarray:
        """For each place of the batch."""
        odds = np.maximum(self.odds.take(self.chosen), np.finfo(np.float32).tiny)
        by_digit = np.log(odds) - np.log(self.totals)
        return (
            by_digit[::2]
            + by_digit[1::2]
            + self.model.within_class.take(self.windows.targets)
        )

    def gradients(self) -> tuple[np.ndarray, np.ndarray]:
        """Of the summed loss: by the embedding at each place of the inputs, and by the rows of all other weights."""
        _, to_query, to_value, to_logits, _ = self.model.parts
        count, stride, width = self.queries.shape
        by_logits = (1 / self.totals).repeat(_RADIX)
        by_logits *= self.odds.ravel()
        np.subtract.at(by_logits, self.chosen, by_logits.dtype.type(1))
        by_logits = by_logits.reshape(count * stride, -1)
        by_logits[~self.windows.is_token] = 0

        by_sum = by_logits @ to_logits
        by_sum *= 1 - self.hidden * self.hidden
        by_mixed = by_sum @ _transpose_contiguous(to_value)
        by_mixed *= self.norms
        by_window = by_mixed.reshape(count, stride, width)
        by_scores = by_window @ self.keys
        by_scores -= (
            _row_sums(by_mixed * self.mixed).repeat(2 * stride).reshape(by_scores.shape)
        )
        by_scores *= self.attention
        by_queries = (by_scores @ self.context).reshape(-1, width)
        by_context = self.attention.mT @ by_window
        by_context += by_scores.mT @ self.queries

        by_inputs = np.zeros((count + 1, stride, width), by_sum.dtype)
        np.add(
            by_queries @ _transpose_contiguous(to_query / width),
            by_sum,
            out=by_inputs[1:].reshape(-1, width),
        )
        by_inputs[1:] += by_context[:, stride:]
        by_inputs[:-1] += by_context[:, :stride]
        distances = self.model.distances.clip(0).ravel()
        cells = width * math.ceil(2 * stride / width)
        by_distance = np.bincount(
            distances, by_scores.sum(axis=0).ravel(), cells
        ).reshape(-1, width)
        others = [
            self.own.T @ by_queries / width,
            self.mixed.T @ by_sum,
            by_logits.T @ self.hidden,
            by_distance,
        ]
        return by_inputs.reshape(-1, width), np.concatenate(others, dtype=by_sum.dtype)


class Optimizer:
    """Gradient descent on a model's weights, in place: Adam for the matrices, and plain steps for the embeddings.

    An embedding's step is scaled by how often its id occurs, which does for it what Adam would, without any state.
    """

    def __init__(self, model: AttentionModel, rate: float) -> None:
        self._model = model
        self._rate = rate
        self._steps = 0
        embeddings, self._others = np.split(model.weights, [len(model.shares)])
        # Taken as complex numbers, two weights are added for the price of one.
        self._embeddings = (
            embeddings if embeddings.shape[1] % 2 else embeddings.view(np.complex64)
        )
        self._cells = np.arange(self._embeddings.size).reshape(self._embeddings.shape)
        self._momentum, self._energy = np.zeros_like(self._others), np.zeros_like(
            self._others
        )
        self._id_rates = 16 * rate / np.sqrt(1 + _BATCH_TOKENS * model.shares)

    def learn(self, windows: WindowBatch) -> None:
        """Take one step."""
        (by_inputs, by_others), ids = (
            _ForwardPass(self._model, windows).gradients(),
            windows.inputs,
        )
        width = by_inputs.shape[1]
        # However often a repetitive text has an id in the batch, it moves by no more than its mean gradient.
        rates = np.minimum(self._id_rates.take(ids), 1 / np.bincount(ids).take(ids))
        steps = (-rates).astype(by_inputs.dtype).repeat(width)
        steps *= by_inputs.clip(-4, 4, out=by_inputs).ravel()
        cells = self._cells.take(ids, axis=0).ravel()
        np.add.at(
            self._embeddings.reshape(-1), cells, steps.view(self._embeddings.dtype)
        )

        self._steps += 1
        self._momentum += 0.1 * (by_others - self._momentum)
        self._energy += 0.01 * (by_others * by_others - self._energy)
        rate = self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self._others -= rate * self._momentum / (np.sqrt(self._energy) + 1e-6)
        # The hidden values are within 1 of 0, so this keeps every logit's exponential within single precision.
        clipped = self._others if self._steps % 64 else self._model.weights
        clipped.clip(-64 / width, 64 / width, out=clipped)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sums over the last axis, flattened. As a product this is several times faster for short rows."""
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )


def _transpose_contiguous(matrices: np.ndarray) -> np.ndarray:
    """Transposed in memory too, which makes small products much faster."""
    return np.ascontiguousarray(matrices.mT)
