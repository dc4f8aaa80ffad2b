"""A small causal self-attention network in NumPy, with manual backpropagation.

One transformer block: embeddings, an attention head with a learned relative position bias, a
feed-forward layer and a softmax, joined by residual connections. The softmax is hierarchical: it
predicts an output group and then a member of it, so other groups' members are never computed.

Texts are split into sliding windows. A window has ``context`` positions but predicts only at its
last ``stride``, and the next one starts ``stride`` later. Every token is therefore scored exactly
once and, except near the start of a text, attends to over ``context - stride`` earlier tokens.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillstream.llm.adam import Adam, Weights
from tillstream.llm.dense import (
    Workspace,
    aligned_copy,
    sum_outer_products,
    matmul_transposed,
)
from tillstream.llm.words import run_indices, run_starts

# Start-of-sequence token id, also used to left-pad a text's first window.
START_TOKEN = 0

# Softmax logits are in base 2. Within this bound, exponentiating them cannot overflow.
_MAX_SAFE_LOGIT = 90

_WINDOWS_PER_STEP = 64
_WINDOWS_PER_MATMUL = 8
_WINDOWS_IN_CACHE = 64
_SCORING_BATCH_WINDOWS = 1024
_BLOCK_ROWS = 48
_WORKSPACE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. ``inputs`` and ``outputs`` are the input and output vocabulary sizes."""

    inputs: int = 2048
    groups: int = 16
    members: int = 32
    width: int = 32
    hidden: int = 64
    context: int = 32
    stride: int = 24

    @property
    def outputs(self) -> int:
        return self.groups * self.members

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        square = (self.width, self.width)
        shapes = {
            "match": square,
            "value": square,
            "expand": (self.width, self.hidden),
            "contract": (self.hidden, self.width),
            "group": (self.width, self.groups),
            "member": (self.groups, self.width, self.members),
        }
        weights = {
            name: rng.normal(0, 0.5 / shape[-2] ** 0.5, shape)
            for name, shape in shapes.items()
        }
        weights["embedding"] = rng.normal(0, 0.3, (self.inputs, self.width))
        weights["distance"] = -2 * np.log2(1 + np.arange(self.context))
        weights["group_prior"] = np.zeros(self.groups)
        weights["member_prior"] = np.zeros((self.groups, self.members))
        return {name: value.astype(np.float32) for name, value in weights.items()}


@dataclass(frozen=True)
class Windows:
    """Rows of ``context`` inputs and ``stride`` targets. Targets past the end of a text are -1."""

    inputs: np.ndarray
    targets: np.ndarray

    @classmethod
    def over(
        cls,
        inputs: np.ndarray,
        targets: np.ndarray,
        lengths: np.ndarray,
        shape: ModelShape,
    ) -> "Windows":
        """Build sliding windows over concatenated texts from each token's input and target id."""
        window_counts = -(-lengths // shape.stride)
        left_pad = shape.context - shape.stride + 1
        padded_lengths = window_counts * shape.stride + left_pad
        padded_inputs = np.full(
            padded_lengths.sum() + shape.context, START_TOKEN, np.int32
        )
        padded_inputs[run_indices(run_starts(padded_lengths) + left_pad, lengths)] = (
            inputs
        )
        window_idx = run_indices(np.zeros_like(window_counts), window_counts)
        starts = (
            np.repeat(run_starts(padded_lengths), window_counts)
            + window_idx * shape.stride
        )
        padded_targets = np.full(window_counts.sum() * shape.stride, -1, np.int32)
        padded_targets[
            run_indices(run_starts(window_counts) * shape.stride, lengths)
        ] = targets
        rows = np.lib.stride_tricks.sliding_window_view(padded_inputs, shape.context)[
            starts
        ]
        return cls(rows, padded_targets.reshape(-1, shape.stride))

    def __len__(self) -> int:
        return len(self.inputs)

    def __getitem__(self, rows: slice | np.ndarray) -> "Windows":
        return Windows(self.inputs[rows], self.targets[rows])

    def draw(self, rng: np.random.Generator) -> "Windows":
        return self[rng.integers(len(self), size=_WINDOWS_PER_STEP)]

    def batches(self, size: int = _WINDOWS_PER_STEP) -> Iterable["Windows"]:
        return (self[start : start + size] for start in range(0, len(self), size))


class Scorer:
    """Scores windows with frozen weights.

    A token's query and value depend only on its id, so they are precomputed as lookup tables. Each
    matmul covers at most a few windows, because small ones are fastest, and writes to reused
    buffers that stay in the CPU cache.
    """

    def __init__(self, weights: Weights, shape: ModelShape):
        embedding = weights["embedding"]
        self._shape = shape
        tables = {
            "queries": embedding @ weights["match"] / shape.width**0.5,
            "values": embedding @ weights["value"],
            "mask": _causal_mask(weights, _distances(shape)),
        }
        self._tables = {
            name: aligned_copy(table) for name, table in (weights | tables).items()
        }
        self._zeros = _zero_windows(shape, embedding.dtype)
        self._space = Workspace(_WORKSPACE_BYTES)

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of every target, in text order."""
        log_probs = [
            self._score(batch) for batch in windows.batches(_SCORING_BATCH_WINDOWS)
        ]
        return np.concatenate(log_probs)[windows.targets.ravel() >= 0]

    def _score(self, batch: Windows) -> np.ndarray:
        tables, shape = self._tables, self._shape
        inputs = batch.inputs.astype(np.intp)
        targets = batch.targets.clip(0)
        log_probs = []
        groups = targets // shape.members
        members = targets - groups * shape.members
        with self._space as workspace:
            states = workspace.empty(
                (*targets.shape, shape.width), tables["embedding"].dtype
            )
            for start in range(0, len(batch), _WINDOWS_IN_CACHE):
                chunk = slice(start, start + _WINDOWS_IN_CACHE)
                self._transform(inputs[chunk], states[chunk])
                log_probs.append(
                    self._choose(
                        states[chunk],
                        tables["group"],
                        tables["group_prior"],
                        groups[chunk],
                    )
                )
            log_probs = np.concatenate(log_probs)
            for group, rows in _iter_group_batches(
                groups.ravel(), _WINDOWS_IN_CACHE * shape.stride
            ):
                # Pad the rows to whole blocks so that these matmuls stay small too.
                padding = np.zeros(-len(rows) % _BLOCK_ROWS, rows.dtype)
                blocks = np.concatenate([rows, padding]).reshape(-1, _BLOCK_ROWS)
                weight, bias = tables["member"][group], tables["member_prior"][group]
                with workspace:
                    group_states = workspace.rows(_flatten_to_2d(states), blocks)
                    log_probs[rows] += self._choose(
                        group_states, weight, bias, members.take(rows)
                    )
        return log_probs

    def _choose(
        self,
        states: np.ndarray,
        weight: np.ndarray,
        bias: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return each target's log probability at one softmax level. Extra states are padding."""
        with self._space as workspace:
            logits = workspace.empty((*states.shape[:-1], len(bias)), states.dtype)
            _times(states, weight, out=logits)
            return _target_log_probs(
                _flatten_to_2d(logits)[: targets.size], bias, targets.ravel()
            )

    def _transform(self, inputs: np.ndarray, states: np.ndarray) -> None:
        tables, shape = self._tables, self._shape
        with self._space as workspace:
            x = workspace.rows(tables["queries"], inputs[:, -shape.stride :])
            with workspace:
                embedded = workspace.rows(tables["embedding"], inputs)
                attention = workspace.empty((*x.shape[:-1], shape.context), x.dtype)
                with workspace:
                    np.matmul(
                        x, workspace.copy(_batch_transpose(embedded)), out=attention
                    )
                _softmax(attention, tables["mask"])
                np.matmul(attention, workspace.rows(tables["values"], inputs), out=x)
                x += embedded[:, -shape.stride :]
            hidden = workspace.empty((*x.shape[:-1], shape.hidden), x.dtype)
            _relu_inplace(_times(x, tables["expand"], out=hidden), self._zeros)
            _times(hidden, tables["contract"], out=states)
            states += x


class Network:
    """Trains the given weights dict in place, after replacing its arrays with aligned copies.

    The working set of a training step exceeds the CPU cache. To reduce it, each gradient is
    computed as soon as its operands are available, results overwrite buffers that are no longer
    needed, and all steps share one workspace.
    """

    def __init__(self, weights: Weights, shape: ModelShape):
        self.weights = weights
        self._shape = shape
        self._space = Workspace(_WORKSPACE_BYTES)
        # The optimiser gets one flat vector, except for "distance", whose gradient is float64.
        dense = {name: value for name, value in weights.items() if name != "distance"}
        (vector, views), (self._gradient, self._found) = _flatten_weights(
            dense
        ), _flatten_weights(dense)
        weights.update(views)
        params = {"dense": vector, "distance": weights["distance"]}
        self._optimiser = Adam(params, workspace=self._space)
        self._embedding_sums = _ScatterAdder(self._found["embedding"])
        self._distances = _distances(shape)
        self._visible = self._distances >= 0
        self._visible_distances = self._distances[self._visible]
        self._zeros = _zero_windows(shape, vector.dtype)

    def learn(self, batch: Windows, lr: float) -> None:
        self._find_gradients(batch)
        self._optimiser.step(
            {"dense": self._gradient, "distance": self._found["distance"]}, lr
        )

    def gradients(self, batch: Windows) -> Weights:
        """Return the gradients of the batch's total cross-entropy loss, measured in bits."""
        self._find_gradients(batch)
        return {name: gradient.copy() for name, gradient in self._found.items()}

    def _find_gradients(self, batch: Windows) -> None:
        weights = self.weights
        shape = self._shape
        grads = self._found
        embedding = weights["embedding"]
        inputs = batch.inputs.astype(np.intp)
        with self._space as workspace:
            keys = workspace.empty(
                (len(batch), shape.width, shape.context), embedding.dtype
            )
            attention = workspace.empty(
                (len(batch), shape.stride, shape.context), embedding.dtype
            )
            dims = (len(batch), shape.stride, shape.width)
            queries, attended, residual, d_residual = workspace.empty(
                (4, *dims), embedding.dtype
            )
            with workspace:
                embedded = workspace.rows(embedding, inputs)
                keys[...], residual[...] = (
                    _batch_transpose(embedded),
                    embedded[:, -shape.stride :],
                )
                # With a single head, "match" combines the query and key projections.
                _times(
                    residual,
                    workspace.copy(weights["match"] / shape.width**0.5),
                    out=queries,
                )
                np.matmul(queries, keys, out=attention)
                _softmax(attention, _causal_mask(weights, self._distances))
                np.matmul(attention, embedded, out=attended)
                residual += _times(attended, weights["value"], out=d_residual)

            self._feed_forward_gradients(residual, batch.targets, out=d_residual)
            sum_outer_products(
                _flatten_to_2d(attended), _flatten_to_2d(d_residual), out=grads["value"]
            )
            d_attended = _times(
                d_residual, workspace.copy(weights["value"].T), out=attended
            )
            d_scores = np.matmul(d_attended, keys, out=workspace.like(attention))
            d_embedded = keys.reshape(len(batch), shape.context, shape.width)
            np.matmul(_batch_transpose(attention), d_attended, out=d_embedded)
            d_scores *= attention
            d_scores *= math.log(2)
            d_scores -= np.multiply(attention, _row_sums(d_scores), out=attention)
            d_position_bias = d_scores.sum(axis=0)[self._visible]
            grads["distance"] = np.bincount(self._visible_distances, d_position_bias)

            # Repeating the embedding lookup is cheaper than keeping its result in the CPU cache.
            with workspace:
                embedded, query_inputs = workspace.rows(embedding, inputs), residual
                query_inputs[...] = embedded[:, -shape.stride :]
                d_queries = np.matmul(d_scores, embedded, out=d_attended)
                d_queries /= shape.width**0.5
                d_embedded += np.matmul(
                    _batch_transpose(d_scores), queries, out=embedded
                )
            sum_outer_products(
                _flatten_to_2d(query_inputs),
                _flatten_to_2d(d_queries),
                out=grads["match"],
            )
            d_residual += _times(
                d_queries, workspace.copy(weights["match"].T), out=query_inputs
            )
            d_embedded[:, -shape.stride :] += d_residual
            self._embedding_sums.fill(d_embedded, inputs, workspace)

    def _feed_forward_gradients(
        self, residual: np.ndarray, targets: np.ndarray, out: np.ndarray
    ) -> None:
        """Compute the gradients of the feed-forward and output weights.

        Writes the gradient of ``residual`` to ``out``, and overwrites ``residual`` itself.
        """
        w_up = self.weights["expand"]
        w_down = self.weights["contract"]
        grads = self._found
        with self._space as workspace:
            hidden = workspace.empty(
                (*residual.shape[:-1], self._shape.hidden), residual.dtype
            )
            _relu_inplace(_times(residual, w_up, out=hidden), self._zeros)
            states = _times(hidden, w_down, out=out)
            states += residual

            d_states = self._softmax_gradients(states, targets.ravel())
            sum_outer_products(
                _flatten_to_2d(hidden), _flatten_to_2d(d_states), out=grads["contract"]
            )
            relu_mask = np.greater(
                hidden, 0, out=workspace.empty(hidden.shape, np.dtype(bool))
            )
            d_hidden = _times(d_states, workspace.copy(w_down.T), out=hidden)
            d_hidden *= relu_mask
            sum_outer_products(
                _flatten_to_2d(residual), _flatten_to_2d(d_hidden), out=grads["expand"]
            )
            d_states += _times(d_hidden, workspace.copy(w_up.T), out=residual)

    def _softmax_gradients(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the hierarchical softmax gradients and overwrite ``states`` with its gradient."""
        weights = self.weights
        shape = self._shape
        grads = self._found
        (valid_rows,), (padding_rows,) = (targets >= 0).nonzero(), (
            targets < 0
        ).nonzero()
        # Sort by target so that each group's tokens are contiguous.
        rows = valid_rows[targets[valid_rows].argsort()]
        sorted_targets = targets[rows]
        groups = sorted_targets // shape.members
        members = sorted_targets - groups * shape.members
        group_ends = np.bincount(groups, minlength=shape.groups).cumsum().tolist()
        slices = [slice(*bounds) for bounds in pairwise([0, *group_ends])]
        ones = np.ones(len(rows), states.dtype)

        with self._space as workspace:
            sorted_states = workspace.rows(_flatten_to_2d(states), rows)
            d_groups = workspace.empty((len(rows), shape.groups), states.dtype)
            np.matmul(sorted_states, weights["group"], out=d_groups)
            _cross_entropy_grad_inplace(
                d_groups, np.exp2(weights["group_prior"]), groups, [d_groups]
            )
            sum_outer_products(sorted_states, d_groups, out=grads["group"])
            np.matmul(ones, d_groups, out=grads["group_prior"])

            # Only the matmuls differ between groups, so all members share one softmax call.
            logits = workspace.empty((len(rows), shape.members), states.dtype)
            state_views = [sorted_states[s] for s in slices]
            logit_views = [logits[s] for s in slices]
            for group_states, weight, out in zip(
                state_views, weights["member"], logit_views
            ):
                group_states.dot(weight, out)
            with workspace:
                prior_odds = workspace.rows(np.exp2(weights["member_prior"]), groups)
                _cross_entropy_grad_inplace(logits, prior_odds, members, logit_views)
            transposed = workspace.copy(_batch_transpose(weights["member"]))
            for group, (group_states, d_logits) in enumerate(
                zip(state_views, logit_views)
            ):
                sum_outer_products(group_states, d_logits, out=grads["member"][group])
                ones[: len(group_states)].dot(d_logits, grads["member_prior"][group])
                matmul_transposed(
                    d_logits,
                    weights["member"][group],
                    transposed[group],
                    out=group_states,
                )
            transposed, buffer = (
                workspace.copy(weights["group"].T),
                _flatten_to_2d(states)[: len(rows)],
            )
            sorted_states += matmul_transposed(
                d_groups, weights["group"], transposed, out=buffer
            )

            _flatten_to_2d(states)[padding_rows] = 0
            _view_rows_as_items(states).put(rows, _view_rows_as_items(sorted_states))
        return states


class _ScatterAdder:
    """Sums rows by id into the given table.

    The cost scales with the element count, so adjacent pairs are added as one complex number.
    """

    def __init__(self, table: np.ndarray):
        complex_dtype = np.result_type(table, np.complex64)
        self._sums = table.view(table.dtype if table.shape[1] % 2 else complex_dtype)
        self._cells = np.arange(self._sums.size).reshape(self._sums.shape)

    def fill(self, rows: np.ndarray, ids: np.ndarray, workspace: Workspace) -> None:
        self._sums.view(np.uint8).fill(0)
        indices = workspace.rows(self._cells, ids)
        np.add.at(
            self._sums.ravel(), indices.ravel(), rows.view(self._sums.dtype).ravel()
        )


def _flatten_weights(arrays: Weights) -> tuple[np.ndarray, Weights]:
    """Copy the arrays into one flat vector, and return it along with a view for each array."""
    vector = aligned_copy(np.concatenate([value.ravel() for value in arrays.values()]))
    parts = np.split(vector, np.cumsum([value.size for value in arrays.values()]))
    return vector, {
        name: part.reshape(arrays[name].shape) for name, part in zip(arrays, parts)
    }


def _times(values: np.ndarray, matrix: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute ``values @ matrix`` for a batch of windows, a few windows per matmul."""
    rows = math.gcd(len(values), _WINDOWS_PER_MATMUL) * values.shape[1]
    in_dim, out_dim = matrix.shape
    np.matmul(
        values.reshape(-1, rows, in_dim), matrix, out=out.reshape(-1, rows, out_dim)
    )
    return out


def _zero_windows(shape: ModelShape, dtype: np.dtype) -> np.ndarray:
    return aligned_copy(
        np.zeros((_WINDOWS_PER_MATMUL, shape.stride, shape.hidden), dtype)
    )


def _relu_inplace(hidden: np.ndarray, zeros: np.ndarray) -> None:
    """Apply ReLU in place. Comparing with a block of zeros is faster than with a scalar zero."""
    zero_block = zeros[: math.gcd(len(hidden), len(zeros))]
    blocks = hidden.reshape(-1, *zero_block.shape)
    np.maximum(blocks, zero_block, out=blocks)


def _cross_entropy_grad_inplace(
    logits: np.ndarray,
    prior_odds: np.ndarray,
    targets: np.ndarray,
    logit_views: list[np.ndarray],
) -> None:
    """Overwrite ``logits`` with the base-2 cross-entropy gradient: softmax minus one-hot target.

    ``logit_views`` are row slices of ``logits``. Each is summed separately, so that its
    floating-point rounding does not depend on the others.
    """
    grad = _stable_exp_inplace(logits, prior_odds)
    ones = np.ones(logits.shape[1], logits.dtype)
    grad *= prior_odds
    grad *= 1 / np.concatenate([view.dot(ones) for view in logit_views])[:, None]
    np.subtract.at(grad.ravel(), np.arange(0, grad.size, len(ones)) + targets, ones[0])


def _iter_group_batches(
    groups: np.ndarray, batch_size: int
) -> Iterable[tuple[int, np.ndarray]]:
    """Yield each group id with its row indices, in batches of at most ``batch_size``."""
    order = np.argsort(groups.astype(np.min_scalar_type(groups.max())), kind="stable")
    for group, indices in enumerate(
        np.split(order, np.cumsum(np.bincount(groups))[:-1])
    ):
        for start in range(0, len(indices), batch_size):
            yield group, indices[start : start + batch_size]


def _target_log_probs(
    logits: np.ndarray, bias: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log-softmax of each row at its target column. The result is always finite."""
    prior_odds = np.exp2(bias)
    odds = _stable_exp_inplace(logits, prior_odds)
    target_odds = odds.take(
        np.arange(0, odds.size, len(bias)) + targets
    ) * prior_odds.take(targets)
    return np.log(target_odds / (odds @ prior_odds) + np.finfo(odds.dtype).tiny)


def _softmax(logits: np.ndarray, prior_odds: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities in place."""
    odds = _stable_exp_inplace(logits, prior_odds)
    odds *= prior_odds
    odds *= 1 / _row_sums(odds)
    return odds


def _stable_exp_inplace(logits: np.ndarray, prior_odds: np.ndarray) -> np.ndarray:
    """Compute ``exp2(logits)`` in place, up to a scale factor per row.

    Finding the maxima of short rows is slow, so they are subtracted only when stability needs it.
    """
    if logits.size and max(logits.max(), -logits.min()) > _MAX_SAFE_LOGIT:
        np.copyto(logits, -np.inf, where=prior_odds == 0)
        logits -= logits.max(axis=-1, keepdims=True)
    return np.exp2(logits, out=logits)


def _distances(shape: ModelShape) -> np.ndarray:
    """Return the relative position (query minus key) of every query-key pair in a window."""
    positions = np.arange(shape.context)
    return positions[-shape.stride :, None] - positions


def _causal_mask(weights: Weights, distances: np.ndarray) -> np.ndarray:
    """Return a multiplicative mask: 0 for future positions, else ``exp2`` of the position bias."""
    return np.exp2(weights["distance"])[distances] * (distances >= 0)


def _flatten_to_2d(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _view_rows_as_items(values: np.ndarray) -> np.ndarray:
    """View each row as a single opaque element, so that it is copied as one block."""
    return values.view((np.void, values.shape[-1] * values.itemsize))


def _row_sums(values: np.ndarray) -> np.ndarray:
    return (_flatten_to_2d(values) @ np.ones(values.shape[-1], values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.transpose(0, 2, 1)
