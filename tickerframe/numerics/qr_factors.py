"""Batched least squares from mergeable QR factors, with one small problem per row (Demmel et al., 2012).

A sample is a sequence of input prices followed by the target price. Each block of samples is reduced to the triangular
R factor of the matrix ``[1, sample - anchor]``, where the anchor is one of the block's own prices. Stacking the R
factors of several blocks and factoring again gives the R factor of all their samples. Nothing is squared, so an
ill-conditioned series loses half as many digits as it would with the normal equations. R factors (``triangles``) are
packed in row-major order and zero-padded.
"""

import numpy as np

# A singular value is treated as zero unless it exceeds this multiple of the prices' rounding error. Otherwise
# the floating-point representation error of decimal prices would be mistaken for signal.
_ROUNDING_TOLERANCE_FACTOR = 32


def factor_blocks(
    samples: np.ndarray, n_samples: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each block's anchor and packed R factor from its flattened samples of ``width`` prices each."""
    prices = _pad_if_empty(samples, width).reshape(len(samples), -1, width)
    anchor = prices[:, 0, 0]
    design = np.insert(prices - anchor[:, None, None], 0, 1, axis=2)
    design[np.arange(design.shape[1]) >= n_samples[:, None]] = 0
    return anchor, _compute_r_factor(design)[:, *np.triu_indices(width + 1)]


def fit_block(
    samples: np.ndarray, n_samples: np.ndarray, width: int
) -> tuple[np.ndarray]:
    """Fit the intercept and slopes to the samples of a single block."""
    anchor, r_factor = factor_blocks(samples, n_samples, width)
    return fit_merged(anchor[:, None], r_factor, width)


def fit_merged(
    anchors: np.ndarray, triangles: np.ndarray, width: int
) -> tuple[np.ndarray]:
    """Merge all blocks in each row and fit the intercept and slopes."""
    return (_LeastSquaresFit(*_merge_qr_factors(anchors, triangles, width)).weights(),)


def fit_with_errors(
    anchors: np.ndarray, triangles: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the :func:`fit_merged` weights, their standard errors for unit noise variance, and the residual norm."""
    fit = _LeastSquaresFit(*_merge_qr_factors(anchors, triangles, width))
    return fit.weights(), fit.unit_errors(), fit.residual()


def fit_nested(
    anchors: np.ndarray, triangles: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank and residual norm of the nested fits on each sample's first price, first two prices, and so on.

    A column subset of R has the same R factor as that subset of the samples, so the samples are not needed.
    """
    anchor, r_factor = _merge_qr_factors(anchors, triangles, width)
    fits = [
        _LeastSquaresFit(
            anchor, _compute_r_factor(r_factor[:, :, [*range(n_features + 1), width]])
        )
        for n_features in range(1, width)
    ]
    return np.column_stack([fit.rank() for fit in fits]), np.column_stack(
        [fit.residual() for fit in fits]
    )


def fit_running(
    anchors: np.ndarray, triangles: np.ndarray, width: int
) -> tuple[np.ndarray]:
    """Fit the intercept and slopes on an expanding window: for each block, all preceding blocks in its row."""
    anchor, blocks = _shift_to_first_anchor(anchors, triangles, width)
    merged = np.zeros_like(blocks[:, 0])
    weights = np.zeros((*blocks.shape[:2], width))
    for block_idx in range(blocks.shape[1]):
        rows = np.flatnonzero(blocks[:, block_idx, 0, 0] != 0)
        weights[rows, block_idx] = _LeastSquaresFit(
            anchor[rows], merged[rows]
        ).weights()
        merged[rows] = _compute_r_factor(
            np.hstack([merged[rows], blocks[rows, block_idx]])
        )
    return (weights.reshape(len(weights), -1),)


def _shift_to_first_anchor(
    anchors: np.ndarray, triangles: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack each row's R factors and shift them to the anchor of its first block.

    Changing an anchor adds a multiple of the intercept column to the others, which affects only the top row of R.
    """
    anchors, (row_idx, col_idx) = _pad_if_empty(anchors, 1), np.triu_indices(width + 1)
    blocks = np.zeros((*anchors.shape, width + 1, width + 1))
    blocks[..., row_idx, col_idx] = _pad_if_empty(triangles, len(row_idx)).reshape(
        *anchors.shape, -1
    )
    blocks[..., 0, 1:] += ((anchors - anchors[:, :1]) * blocks[..., 0, 0])[..., None]
    return anchors[:, 0], blocks


def _merge_qr_factors(
    anchors: np.ndarray, triangles: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    anchor, blocks = _shift_to_first_anchor(anchors, triangles, width)
    return anchor, _compute_r_factor(blocks.reshape(len(blocks), -1, width + 1))


class _LeastSquaresFit:
    """Least-squares fit from each row's R factor. Results are NaN if a row has no samples or its factor overflowed."""

    def __init__(self, anchor: np.ndarray, r_factor: np.ndarray):
        self.is_usable = np.isfinite(r_factor).all(axis=(1, 2)) & (
            r_factor[:, 0, 0] != 0
        )
        r_factor = np.where(
            self.is_usable[:, None, None], r_factor, np.eye(r_factor.shape[1])
        )
        # The top row gives the means, and the rest is the R factor of the centred samples.
        self.anchor = anchor
        self.triangle = r_factor
        self.means = r_factor[:, 0, 1:] / r_factor[:, 0, :1]
        left_vectors, self.spread, self.axes = np.linalg.svd(r_factor[:, 1:-1, 1:-1])
        scale = np.abs(anchor * r_factor[:, 0, 0]) + np.abs(r_factor[:, :, 1:-1]).max(
            axis=(1, 2)
        )
        self.rounding = _ROUNDING_TOLERANCE_FACTOR * np.finfo(float).eps * scale
        self.varies = self.spread > self.rounding[:, None]
        self.along_axes = (left_vectors.mT @ r_factor[:, 1:-1, -1:])[..., 0]

    def weights(self) -> np.ndarray:
        """Return the intercept and slopes, using the minimum-norm slopes if the fit is rank-deficient."""
        slopes = (
            self.axes.mT
            @ np.where(self.varies, self.along_axes / self.spread, 0)[..., None]
        )[..., 0]
        intercept = (
            self.anchor * (1 - slopes.sum(axis=1))
            + self.means[:, -1]
            - np.vecdot(slopes, self.means[:, :-1])
        )
        return np.where(
            self.is_usable[:, None], np.column_stack([intercept, slopes]), np.nan
        )

    def rank(self) -> np.ndarray:
        return np.where(self.is_usable, self.varies.sum(axis=1), np.nan)

    def residual(self) -> np.ndarray:
        """Return the residual norm, or 0 if it is within the rounding tolerance."""
        residuals = np.column_stack(
            [np.where(self.varies, 0, self.along_axes), self.triangle[:, -1, -1]]
        )
        norm = np.hypot.reduce(residuals, axis=1)
        return np.where(self.is_usable, np.where(norm > self.rounding, norm, 0), np.nan)

    def unit_errors(self) -> np.ndarray:
        """Return the unscaled standard errors ``sqrt(diag(inv(X.T @ X)))``, or NaN if the fit is rank-deficient."""
        scaled_axes = self.axes / self.spread[..., None]
        projected_means = (
            scaled_axes @ (self.means[:, :-1] + self.anchor[:, None])[..., None]
        )[..., 0]
        intercept_error = np.hypot(
            np.hypot.reduce(projected_means, axis=1), 1 / self.triangle[:, 0, 0]
        )
        errors = np.column_stack(
            [intercept_error, np.hypot.reduce(np.abs(scaled_axes), axis=1)]
        )
        return np.where(
            (self.is_usable & self.varies.all(axis=1))[:, None], errors, np.nan
        )


def _compute_r_factor(matrices: np.ndarray) -> np.ndarray:
    n_pad_rows = max(matrices.shape[2] - matrices.shape[1], 0)
    return np.linalg.qr(np.pad(matrices, ((0, 0), (0, n_pad_rows), (0, 0))), mode="r")


def _pad_if_empty(matrix: np.ndarray, min_width: int) -> np.ndarray:
    return matrix if matrix.shape[1] else np.zeros((len(matrix), min_width))
