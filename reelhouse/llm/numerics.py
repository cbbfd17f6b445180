"""Numerically stable activation functions shared by the models."""

from __future__ import annotations

import numpy as np


def softplus(values: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, values)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-softplus(-values))
