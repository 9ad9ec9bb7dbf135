"""Early stopping for training runs whose validation metric has stopped improving."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass
class EarlyStopping:
    """Track a metric to maximize. Training stops after ``patience`` consecutive steps without improvement."""

    patience: int
    n_steps: int = 0
    n_kept: int = 0
    best: float = -math.inf

    def __post_init__(self) -> None:
        if self.patience < 1:
            raise ValueError("the patience must be at least 1")

    def record(self, value: float | None) -> bool:
        """Record the next step's metric (None if unavailable) and return whether it is a new best."""
        self.n_steps += 1
        if improved := value is not None and value > self.best:
            self.best, self.n_kept = value, self.n_steps
        return improved

    @property
    def steps_left(self) -> int:
        """The number of steps that will run regardless of their metrics and can be evaluated together; 0 when done."""
        return self.n_kept + self.patience - self.n_steps
