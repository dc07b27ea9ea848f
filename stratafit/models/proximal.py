"""Accelerated proximal gradient descent, for penalised fits where the Hessian is too expensive.

Implements FISTA (Beck and Teboulle, 2009) with per-coefficient step sizes and gradient-based
adaptive restart (O'Donoghue and Candès, 2015). The solver stores only a few vectors.
"""

import math

import numpy as np

from stratafit.models.quadratic import Penalty

MIN_STEPS = 4


class ProximalDescent:
    """Minimises a smooth loss plus a penalty, given the loss and its gradient at each ``probe``.

    The caller evaluates both, so that several fits can share one pass over the data.
    ``curvatures`` approximates the Hessian diagonal; steps shrink if observed curvature is higher.
    """

    def __init__(self, start: np.ndarray, curvatures: np.ndarray, penalty: Penalty):
        self.probe = self.coefficients = self._iterate = start
        self.objectives: list[float] = []
        self._curvatures = curvatures
        self._penalty = penalty
        self._momentum, self._previous = 1.0, None

    def advance(self, loss: float, gradient: np.ndarray) -> None:
        """Update ``probe`` from its loss and gradient. ``coefficients`` tracks the best point."""
        objective = loss + self._penalty.cost(self.probe)
        if not self.objectives or objective <= self.objectives[-1]:
            self.coefficients = self.probe
        self.objectives.append(min([objective, *self.objectives[-1:]]))
        self._adapt(gradient)
        l1, l2 = self._penalty.weights(len(gradient))
        prox_input = self._curvatures * self.probe - gradient
        iterate = (prox_input - prox_input.clip(-l1, l1)) / (self._curvatures + l2)
        step = iterate - self._iterate
        if (self.probe - iterate) @ (self._curvatures * step) > 0:
            self._momentum = 1.0
        momentum = (1 + math.sqrt(1 + 4 * self._momentum**2)) / 2
        self.probe = iterate + (self._momentum - 1) / momentum * step
        self._iterate, self._momentum = iterate, momentum

    def has_settled(self, baseline: float, tolerance: float) -> bool:
        """Return whether the last half of the steps gave at most ``tolerance`` of the improvement.

        Improvement is the total decrease in the objective from ``baseline``. The error decays as
        O(1/k^2) over k steps, so the remaining improvement is smaller than that fraction.
        """
        if len(self.objectives) < MIN_STEPS:
            return False
        midpoint = self.objectives[len(self.objectives) // 2]
        latest = self.objectives[-1]
        return midpoint - latest <= tolerance * (baseline - latest) + 1e-13 * abs(
            baseline
        )

    def _adapt(self, gradient: np.ndarray) -> None:
        if self._previous is not None:
            step = self.probe - self._previous[0]
            gradient_delta = gradient - self._previous[1]
            observed = step @ gradient_delta
            expected = step @ (self._curvatures * step)
            if observed > expected > 0:
                self._curvatures = self._curvatures * min(observed / expected, 2.0)
        self._previous = self.probe, gradient
