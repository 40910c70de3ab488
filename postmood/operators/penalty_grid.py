"""Logistic regression over a regularization grid, with all fits sharing passes over the data.

Separate fits would each scan all documents once or twice per iteration. Here the trial weights of
all penalties are stacked, so one Spark job looks up each term once and returns all their losses
and gradients. The objective, standardization and tolerance match MLlib's ``LogisticRegression``.
"""

import pickle
import sys
from collections import deque
from collections.abc import Generator, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-6
# A fit has converged once its relative improvement over this many iterations is within tolerance.
PATIENCE = 20
LBFGS_HISTORY_SIZE = 10
_MAX_BACKTRACKING_STEPS = 30
_SUFFICIENT_DECREASE = 1e-4
_BATCHES_PER_BLOCK = 2

# Row index lists grouped by padded length: their keys, and a matrix with one list per column.
PaddedLists = list[tuple[np.ndarray, np.ndarray]]
# Summed loss per model, and summed residuals per model and class, both overall and per term.
Totals = tuple[np.ndarray, np.ndarray, np.ndarray]
# An optimizer that yields trial points, receives each one's loss and gradient, and returns the best.
Search = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]

# Pickle this module's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_together(
    train_df: DataFrame,
    idf: np.ndarray,
    class_counts: Sequence[int],
    grid: Sequence[tuple[float, float]],
    max_iterations: int,
    aggregation_depth: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Fit one model per ``(reg_param, elastic_net)`` and return each one's intercepts and weights.

    The weights have one row per class. ``train_df`` has a ``label`` and sparse ``features``, which
    are term counts times ``idf``.
    """
    num_classes = len(class_counts)
    summary = Summarizer.metrics("mean", "std").summary(F.col("features"))
    mean, std = (
        vector.toArray()[:, None] for vector in train_df.select(summary).first()[0]
    )
    scale = np.divide(1, std, out=np.zeros_like(std), where=std > 0)

    def unstandardize(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = point[num_classes:].reshape(-1, num_classes) * scale
        return point[:num_classes] - np.einsum("t,tc->c", mean[:, 0], weights), weights

    def evaluate(points: Iterable[np.ndarray]) -> Iterator[tuple[float, np.ndarray]]:
        intercepts, weights = map(
            np.hstack, zip(*map(unstandardize, points), strict=True)
        )
        totals = _aggregate_totals(
            blocks, num_classes, intercepts, weights * idf[:, None], aggregation_depth
        )
        losses, errors, term_errors = (total / sum(class_counts) for total in totals)
        gradients = np.vstack(
            [errors, (term_errors * idf[:, None] - mean * errors) * scale]
        )
        return zip(
            losses, map(np.ravel, np.hsplit(gradients, len(losses))), strict=True
        )

    initial_point, reg_mask = np.zeros((2, (len(idf) + 1) * num_classes))
    initial_point[:num_classes], reg_mask[num_classes:] = np.log1p(class_counts), 1
    optimizers = [
        _minimize(initial_point, reg_mask, penalty, max_iterations) for penalty in grid
    ]
    trials = dict(enumerate(map(next, optimizers)))
    solutions = {}

    vector = F.unwrap_udt("features")
    blocks = (
        train_df.select(
            "label", vector["indices"].alias("terms"), vector["values"].alias("tfidf")
        )
        .mapInArrow(partial(_pack_blocks, idf), "block binary")
        .rdd.map(lambda row: pickle.loads(row.block))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        while trials:
            for i, loss_and_grad in zip(
                list(trials), evaluate(trials.values()), strict=True
            ):
                try:
                    trials[i] = optimizers[i].send(loss_and_grad)
                except StopIteration as stop:
                    solutions[i] = stop.value
                    del trials[i]
    finally:
        blocks.unpersist()
    fitted = [unstandardize(solutions[i]) for i in range(len(grid))]
    return [
        (intercepts - intercepts.mean(), weights.T) for intercepts, weights in fitted
    ]


def _pack_blocks(
    idf: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pickled blocks of labels and term occurrences, indexed both by document and by term."""
    for group in batched(batches, _BATCHES_PER_BLOCK):
        table = pa.Table.from_batches(group)
        labels, terms, tfidf = (column.combine_chunks() for column in table.columns)
        documents = np.repeat(np.arange(len(labels)), terms.value_lengths().to_numpy())
        terms = terms.flatten().to_numpy()
        counts = np.rint(
            tfidf.flatten().to_numpy() / np.where(idf > 0, idf, 1)[terms]
        ).astype(int)
        documents = np.repeat(documents, counts)
        terms = np.repeat(terms, counts)
        block = (
            labels.to_numpy().astype(np.int32),
            _build_padded_lists(documents, terms, len(idf)),
            _build_padded_lists(terms, documents, len(labels)),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _build_padded_lists(
    keys: np.ndarray, values: np.ndarray, pad_value: int
) -> PaddedLists:
    """Group values by key, padding long lists by up to 1/8 so there are few distinct lengths."""
    values = values[np.argsort(keys, kind="stable")]
    sizes = np.bincount(keys)
    starts = np.cumsum(sizes) - sizes
    alignment = 1 << np.maximum(np.frexp(sizes)[1] - 4, 0)
    padded_lengths = -(-sizes // alignment) * alignment
    groups = []
    for length in np.unique(padded_lengths[sizes > 0]):
        group_keys = np.flatnonzero(padded_lengths == length)
        offsets = np.arange(length)[:, None]
        gathered = values.take(starts[group_keys] + offsets, mode="clip")
        padded = np.where(offsets < sizes[group_keys], gathered, pad_value)
        groups.append(
            (group_keys.astype(np.int32), padded.astype(np.min_scalar_type(pad_value)))
        )
    return groups


def _aggregate_totals(
    blocks: RDD,
    num_classes: int,
    intercepts: np.ndarray,
    weights: np.ndarray,
    depth: int,
) -> Totals:
    """Sum losses and residuals over all documents. ``weights`` are already multiplied by IDF."""
    bc_weights = blocks.context.broadcast(
        np.vstack([weights, np.zeros_like(intercepts)])
    )
    try:
        totals = blocks.mapPartitions(
            lambda part: [
                _partition_totals(part, num_classes, intercepts, bc_weights.value)
            ]
        )
        return totals.treeReduce(lambda *pair: tuple(map(np.add, *pair)), depth)
    finally:
        bc_weights.destroy()


def _partition_totals(
    blocks: Iterable[tuple],
    num_classes: int,
    intercepts: np.ndarray,
    weights: np.ndarray,
) -> Totals:
    """Sum losses and residuals over one partition.

    Padding indices point to a trailing row of zeros in both ``weights`` and the residual buffer.
    """
    width = len(intercepts)
    losses = np.zeros(width // num_classes)
    total_errors = np.zeros(width)
    term_errors = 0 * weights
    for labels, by_document, by_term in blocks:
        buffer = np.zeros((len(labels) + 1, width))
        for documents, terms in by_document:
            buffer[documents] = _sum_rows(weights, terms)
        margins = np.add(buffer[:-1].T, intercepts[:, None], order="C")
        margins = margins.reshape(width // num_classes, num_classes, -1)
        margins -= margins.max(axis=1, keepdims=True)
        one_hot_labels = (labels == np.arange(num_classes)[:, None]).astype(float)
        losses -= np.einsum("mcd,cd->m", margins, one_hot_labels)
        errors = np.exp(margins, out=margins)
        sum_exp = errors.sum(axis=1, keepdims=True)
        losses += np.log(sum_exp).sum(axis=(1, 2))
        errors *= 1 / sum_exp
        errors -= one_hot_labels
        total_errors += errors.sum(axis=2).ravel()
        buffer[:-1] = errors.reshape(width, -1).T
        for terms, documents in by_term:
            term_errors[terms] += _sum_rows(buffer, documents)
    return losses, total_errors, term_errors[:-1]


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return matrix.take(indices, axis=0).sum(axis=0)


def _minimize(
    point: np.ndarray,
    reg_mask: np.ndarray,
    penalty: tuple[float, float],
    max_iterations: int,
) -> Search:
    """Minimize with orthant-wise L-BFGS (OWL-QN). No L1-penalized weight crosses 0 in one step."""
    reg_param, l1_ratio = penalty
    l1_reg = reg_param * l1_ratio * reg_mask
    l2_reg = reg_param * (1 - l1_ratio) * reg_mask
    has_l1 = l1_reg > 0
    # The initial weights are all zero, so there is no penalty to add.
    objective, grad = yield point
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    past_objectives = deque([np.inf], maxlen=PATIENCE)
    for _ in range(max_iterations):
        at_zero = has_l1 & (point == 0)
        pseudo_grad = (
            grad + l1_reg * np.sign(point) - at_zero * grad.clip(-l1_reg, l1_reg)
        )
        norm = np.sqrt(_dot(pseudo_grad, pseudo_grad))
        if min(norm, past_objectives[0] - objective) <= TOLERANCE * objective:
            break
        direction = (
            _search_direction(pseudo_grad, history)
            if history
            else -pseudo_grad / max(1, norm)
        )
        direction *= ~at_zero | (direction * pseudo_grad < 0)
        for _ in range(_MAX_BACKTRACKING_STEPS):
            trial = point + direction
            trial[has_l1 & (trial * point < 0)] = 0
            loss, loss_grad = yield trial
            trial_objective = (
                loss + _dot(l1_reg, abs(trial)) + _dot(l2_reg, trial * trial) / 2
            )
            if trial_objective < objective + _SUFFICIENT_DECREASE * min(
                0, _dot(pseudo_grad, trial - point)
            ):
                break
            direction /= 2
        else:
            break
        trial_grad = loss_grad + l2_reg * trial
        step = trial - point
        grad_delta = (trial_grad - grad) * (step != 0)
        if (curvature := _dot(step, grad_delta)) > 0:
            history.append((step, grad_delta, curvature))
        past_objectives.append(objective)
        point = trial
        objective = trial_objective
        grad = trial_grad
    return point


def _search_direction(pseudo_grad: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the descent direction from recent curvature, using the L-BFGS two-loop recursion."""
    direction, alphas = -pseudo_grad, []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / _dot(grad_delta, grad_delta)
    for (step, grad_delta, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        direction += (alpha - _dot(grad_delta, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Unlike ``@``, einsum starts no BLAS threads that would compete with Spark tasks.
    return np.einsum("i,i", left, right)
