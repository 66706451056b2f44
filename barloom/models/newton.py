"""Newton's method for solving many small convex problems at once over distributed training examples.

With few inputs the Hessian is cheap, so reaching the exact optimum takes about ten passes over the data, versus
dozens to hundreds for MLlib's first-order solvers. Tasks aggregate by key, so all problems share those passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from barloom.models.examples import ExampleBatch, Examples

# Takes a fold's trial points and a batch, and yields each problem's summed loss, gradient and Hessian.
Derivatives = Callable[
    [Mapping[int, np.ndarray], ExampleBatch], Iterator[tuple[int, np.ndarray]]
]
# Divisor applied to the step when it overshoots.
BACKTRACKING = 3
_DAMPING = 1e-11


@dataclass
class NewtonSearch:
    """Solver state for one problem, minimising its loss plus the L2 term ``penalty @ weights**2 / 2``."""

    best: np.ndarray
    penalty: np.ndarray
    objective: float = np.inf
    step: np.ndarray | float = 0.0
    done: bool = False

    @property
    def trial(self) -> np.ndarray:
        """The point to evaluate next."""
        return self.best + self.step

    def advance(self, packed_derivatives: np.ndarray, tolerance: float) -> bool:
        """Accept the trial point and compute the next step, or backtrack if it overshot. Return True if accepted."""
        point = self.trial
        loss, gradient, hessian = np.split(packed_derivatives, [1, 1 + len(point)])
        objective = float(loss[0] + self.penalty @ point**2 / 2)
        if not objective <= self.objective * (1 + 1e-13):
            self.step = self.step / BACKTRACKING
            return False
        gradient = gradient + self.penalty * point
        hessian = hessian.reshape(len(point), -1) + np.diag(self.penalty)
        # A small damping term bounds the step in directions where the loss is flat, e.g. shifting all intercepts.
        hessian += _DAMPING * hessian.diagonal().max() * np.eye(len(point))
        self.best, self.objective, self.step = (
            point,
            objective,
            -np.linalg.solve(hessian, gradient),
        )
        self.done = -gradient @ self.step < tolerance * objective
        return True


def pack_derivatives(
    loss: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Flatten the loss, gradient and Hessian into the vector that a ``Derivatives`` function yields."""
    return np.concatenate([[loss], gradient.ravel(), hessian.ravel()])


def minimise(
    examples: Examples,
    searches: list[list[NewtonSearch]],
    derivatives: Derivatives,
    max_iterations: int,
    tolerance: float,
) -> None:
    """Iterate each search until its expected relative improvement is below ``tolerance``, up to ``max_iterations``."""

    def compute_fold_derivatives(
        fold: int, batches: Iterator[ExampleBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        return (term for batch in batches for term in derivatives(trials[fold], batch))

    for _ in range(max_iterations):
        trials = [
            {
                key: search.trial
                for key, search in enumerate(fold_searches)
                if not search.done
            }
            for fold_searches in searches
        ]
        if not any(trials):
            return
        for (fold, key), sums in examples.summed(
            compute_fold_derivatives,
            [fold for fold, fold_trials in enumerate(trials) if fold_trials],
        ).items():
            searches[fold][key].advance(sums, tolerance)
