"""The Adam optimiser (Kingma and Ba, 2015) for weights stored in a dict of NumPy arrays."""

import numpy as np

from tillstream.llm.dense import Workspace, aligned_copy

Weights = dict[str, np.ndarray]


class Adam:
    """Updates ``weights`` in place from the given gradients to minimise the loss."""

    def __init__(
        self,
        weights: Weights,
        beta1: float = 0.9,
        beta2: float = 0.99,
        workspace: Workspace | None = None,
    ):
        self._weights = weights
        self._decay = beta1
        self._square_decay = beta2
        self._means = {
            name: aligned_copy(np.zeros_like(value)) for name, value in weights.items()
        }
        self._squares = {
            name: aligned_copy(np.zeros_like(value)) for name, value in weights.items()
        }
        self._space = workspace or Workspace()
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - self._square_decay**self._steps) ** 0.5 / (
            1 - self._decay**self._steps
        )
        for name, gradient in gradients.items():
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            # Reuse the two temporary buffers so that they stay in the CPU cache.
            with self._space as workspace:
                delta = workspace.empty(
                    exp_avg.shape, np.result_type(gradient, exp_avg)
                )
                np.subtract(gradient, exp_avg, out=delta)
                exp_avg += np.multiply(delta, 1 - self._decay, out=delta)
                np.subtract(np.square(gradient, out=delta), exp_avg_sq, out=delta)
                exp_avg_sq += np.multiply(delta, 1 - self._square_decay, out=delta)
                denom = np.sqrt(
                    exp_avg_sq, out=delta.astype(exp_avg_sq.dtype, copy=False)
                )
                denom += 1e-8
                update = np.multiply(exp_avg, lr, out=workspace.like(exp_avg))
                self._weights[name] -= np.divide(update, denom, out=update)
