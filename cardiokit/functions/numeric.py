"""Small NumPy kernels run inside Arrow batches on executors."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Logistic function, stable for large |z|."""
    small = np.exp(-np.abs(z))
    return np.where(z >= 0, 1.0, small) / (1.0 + small)


def mlp_forward(x: np.ndarray, layers) -> np.ndarray:
    """Probability of class 1 from a ReLU, ReLU, sigmoid network (no dropout)."""
    w1, b1, w2, b2, w3, b3 = layers
    h1 = np.maximum(x @ w1 + b1, 0.0)
    h2 = np.maximum(h1 @ w2 + b2, 0.0)
    return sigmoid((h2 @ w3 + b3).reshape(-1))


def rbf_kernel(x: np.ndarray, z: np.ndarray, gamma: float, block: int = 256) -> np.ndarray:
    """``exp(-gamma * |x_i - z_k|^2)`` for every row pair, as an (n, m) matrix.

    Distances come from exact differences (so a row against itself gives
    exactly 1 and the kernel is symmetric), a block of rows at a time to
    bound memory.
    """
    out = np.empty((x.shape[0], z.shape[0]))
    for start in range(0, x.shape[0], block):
        d = x[start:start + block, None, :] - z[None, :, :]
        out[start:start + block] = np.exp(-gamma * np.einsum("ijk,ijk->ij", d, d))
    return out


def rbf_margin(x: np.ndarray, support: np.ndarray, dual: np.ndarray, gamma: float,
               intercept: float, block: int = 4096) -> np.ndarray:
    """Kernel SVM decision value, accumulated over blocks of support vectors."""
    out = np.full(x.shape[0], float(intercept))
    for start in range(0, support.shape[0], block):
        k = rbf_kernel(x, support[start:start + block], gamma)
        out += k @ dual[start:start + block]
    return out


def platt_probability(margin: np.ndarray, a: float, b: float) -> np.ndarray:
    """``1 / (1 + exp(a * margin + b))``."""
    return sigmoid(-(a * margin + b))
