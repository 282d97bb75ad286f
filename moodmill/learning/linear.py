"""Fit multiple logistic regressions and linear support vector classifiers using shared scans.

Text vectors are low-dimensional enough to aggregate the full Hessian of the loss in one scan. Newton's
method then needs about ten scans, each shared by every model and fold. Spark ML's estimators minimise
the same objectives, but scan the examples up to hundreds of times per model.
"""

import itertools
from collections import defaultdict
from collections.abc import Callable, Generator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from moodmill.learning.losses import (
    NO_FOLD,
    LossQuery,
    LossResult,
    measure,
    pack_examples,
    plan_aggregation_levels,
)
from moodmill.models.classifiers import LinearModel
from moodmill.operators.partitioning import partition_count
from moodmill.runtime import persisted

LOGISTIC = "logistic"
HINGE = "hinge"

# Stop when the predicted decrease is too small, or the objective is near zero because the data is separable.
MIN_GAIN = 1e-12
NEGLIGIBLE_OBJECTIVE = 1e-6

# Relative convergence tolerance for the hinge objective, and the factor by which smoothing is reduced each time.
HINGE_RELATIVE_TOLERANCE = 2.5e-3
SMOOTHING_REDUCTION_FACTOR = 4

# Backtracking line search accepts the first step length that achieves this fraction of its predicted decrease.
STEP_LENGTHS = tuple(3.0**-power for power in range(19))
ARMIJO_COEFFICIENT = 1e-4

# Keeps the Hessian invertible when features are collinear.
RIDGE = 1e-12


@dataclass(frozen=True)
class LinearSettings:
    """Settings for minimising the mean loss plus ``reg_param * (a * sum|u| + (1 - a) * sum(u * u) / 2)``.

    ``a`` is ``elastic_net``, and ``u`` are the weights times their features' standard deviations.
    The intercept is not penalised, and constant features get weight 0. The model predicts 1 for a
    margin above ``threshold``. ``aggregation_depth`` is the maximum depth of the tree aggregation:
    a deeper tree takes more stages, but merges fewer partial sums in each task and on the driver.
    """

    loss: str
    max_iter: int
    reg_param: float = 0.0
    elastic_net: float = 0.0
    fit_intercept: bool = True
    threshold: float = 0.0
    aggregation_depth: int = 2


@dataclass(frozen=True)
class LinearFit:
    """A fitted model with its final objective value and number of training examples."""

    model: LinearModel
    objective: float
    rows: int


def fit_linear(
    examples: DataFrame, size: int, settings: Sequence[LinearSettings]
) -> list[LinearFit]:
    """Fit one model per configuration on all examples. ``size`` is the number of features."""
    return [fits[0] for fits in fit_linear_folds(examples, size, settings, [NO_FOLD])]


def fit_linear_folds(
    examples: DataFrame,
    size: int,
    settings: Sequence[LinearSettings],
    folds: Sequence[int],
) -> list[list[LinearFit]]:
    """Fit one model per configuration and held-out fold, training on all other folds.

    Optimizers with the same aggregation tree run in lockstep and share each scan. Configurations that
    differ only in options that do not affect the fit issue identical loss queries, so they cost nothing extra.
    """
    fits = {}
    with persisted(pack_examples(examples)) as packed:
        num_partitions = partition_count(packed)
        optimizers_by_levels = defaultdict(dict)
        for config, fold in itertools.product(settings, folds):
            optimizers_by_levels[
                plan_aggregation_levels(num_partitions, config.aggregation_depth)
            ][config, fold] = _run_proximal_newton(config, fold, size)
        for levels, optimizers in optimizers_by_levels.items():
            fits |= _run_optimizers(packed, levels, optimizers)
    return [[fits[config, fold] for fold in folds] for config in settings]


def _run_optimizers(
    packed: DataFrame, levels: Sequence[int], optimizers: Mapping
) -> dict:
    fits = {}
    pending = {key: next(optimizer) for key, optimizer in optimizers.items()}
    while pending:
        queries = list(dict.fromkeys(pending.values()))
        results = dict(zip(queries, measure(packed, levels, queries)))
        for key in list(pending):
            try:
                pending[key] = optimizers[key].send(results[pending.pop(key)])
            except StopIteration as stop:
                fits[key] = stop.value
    return fits


def _run_proximal_newton(
    settings: LinearSettings, held_out: int, size: int
) -> Generator[LossQuery, LossResult, LinearFit]:
    """Run the proximal Newton method, yielding a query for each loss evaluation.

    The hinge loss has no curvature, so a smoothed version is minimised. Smoothing is reduced until the
    duality gap shows that the hinge objective is within tolerance.
    """
    is_hinge = settings.loss == HINGE
    smoothing = 1.0

    def build_query(coefficients: np.ndarray) -> LossQuery:
        return LossQuery(
            held_out, float(is_hinge), smoothing, tuple(coefficients.tolist())
        )

    point = np.zeros(size + 1)
    result = yield build_query(point)
    penalty = _Penalty(settings, _feature_stddevs(result))

    def objective() -> float:
        return (result.hinge if is_hinge else result.loss) + penalty.at(point)

    for _ in range(settings.max_iter):
        if objective() < NEGLIGIBLE_OBJECTIVE:
            break
        step, gain = penalty.newton_step(point, result)
        if is_hinge and gain < HINGE_RELATIVE_TOLERANCE * objective() / 10:
            if result.duality_gap < HINGE_RELATIVE_TOLERANCE * objective():
                break
            smoothing /= SMOOTHING_REDUCTION_FACTOR
            result = yield build_query(point)
            continue
        if gain < MIN_GAIN:
            break
        accepted = yield from _line_search(
            point, result, step, gain, penalty, build_query
        )
        if accepted is None:
            break
        point, result = accepted
    model = LinearModel(
        float(point[-1]), tuple(point[:-1].tolist()), settings.threshold
    )
    return LinearFit(model, objective(), result.rows)


def _line_search(
    point: np.ndarray,
    result: LossResult,
    step: np.ndarray,
    gain: float,
    penalty: "_Penalty",
    build_query: Callable[[np.ndarray], LossQuery],
) -> Generator[LossQuery, LossResult, tuple[np.ndarray, LossResult] | None]:
    """Backtrack to the first point that meets the Armijo condition. Return it with its loss result, or None."""
    initial_objective = result.loss + penalty.at(point)
    for step_length in STEP_LENGTHS:
        trial_point = point + step_length * step
        trial_result = yield build_query(trial_point)
        if (
            trial_result.loss + penalty.at(trial_point)
            <= initial_objective - ARMIJO_COEFFICIENT * step_length * gain
        ):
            return trial_point, trial_result
    return None


def _feature_stddevs(origin_result: LossResult) -> np.ndarray:
    """Compute the sample standard deviation of each feature.

    At the origin all examples have the same curvature, so the Hessian holds their second moments.
    """
    if origin_result.rows < 2:
        return np.zeros(len(origin_result.gradient) - 1)
    moments = origin_result.hessian / origin_result.hessian[-1, -1]
    mean_squares = np.diag(moments)[:-1]
    means = moments[-1, :-1]
    variances = np.where(
        mean_squares - means**2 > 1e-12 * mean_squares, mean_squares - means**2, 0
    )
    return np.sqrt(variances * origin_result.rows / (origin_result.rows - 1))


class _Penalty:
    """Elastic net penalty on the standardised coefficients."""

    def __init__(self, settings: LinearSettings, stddevs: np.ndarray):
        scales = np.append(stddevs, float(settings.fit_intercept))
        self.free = np.flatnonzero(scales)
        self.scales = scales[self.free]
        strength = np.where(self.free < len(stddevs), settings.reg_param, 0.0)
        self.l1 = strength * settings.elastic_net
        self.l2 = strength * (1 - settings.elastic_net)

    def at(self, point: np.ndarray) -> float:
        scaled = point[self.free] * self.scales
        return float(self.l1 @ np.abs(scaled) + self.l2 @ scaled**2 / 2)

    def newton_step(
        self, point: np.ndarray, result: LossResult
    ) -> tuple[np.ndarray, float]:
        """Return the step that minimises the penalised quadratic model, and its first-order predicted decrease."""
        current = point[self.free] * self.scales
        gradient = result.gradient[self.free] / self.scales + self.l2 * current
        hessian = result.hessian[np.ix_(self.free, self.free)] / np.outer(
            self.scales, self.scales
        )
        hessian += np.diag(self.l2 + RIDGE * (1 + np.diag(hessian)))
        solution = _minimise_quadratic(
            hessian, gradient - hessian @ current, self.l1, current
        )
        step = np.zeros_like(point)
        step[self.free] = solution / self.scales - point[self.free]
        return step, float(
            gradient @ (current - solution)
            + self.l1 @ (np.abs(current) - np.abs(solution))
        )


def _minimise_quadratic(
    hessian: np.ndarray, linear: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise ``x'Hx / 2 + linear'x + l1'|x|`` using feature-sign search (Lee et al., 2006)."""
    point, signs = start, np.sign(start) * (l1 > 0)
    for _ in range(20 * len(start)):
        active = (signs != 0) | (l1 == 0)
        target = np.zeros_like(point)
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], -(linear + l1 * signs)[active]
        )
        sign_changes = np.flatnonzero(target * signs < 0)
        if sign_changes.size:
            zero_crossings = point[sign_changes] / (
                point[sign_changes] - target[sign_changes]
            )
            point = point + zero_crossings.min() * (target - point)
            point[sign_changes[zero_crossings.argmin()]] = signs[
                sign_changes[zero_crossings.argmin()]
            ] = 0
            continue
        point = target
        gradient = hessian @ target + linear
        violations = np.where(active, 0, np.abs(gradient) - l1)
        if violations.max() < 1e-12:
            break
        signs[violations.argmax()] = -np.sign(gradient[violations.argmax()])
    return point
