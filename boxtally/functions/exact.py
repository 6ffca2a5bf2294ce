"""Rational arithmetic for equations that Spark's numeric types cannot compute exactly.

Terms that cancel must give exactly 0, or a later division returns a huge value instead of null.
Doubles fail this for ``0.1*A+0.2*A-0.3*A`` and decimals for ``A/3*3-A``. These Arrow UDFs
therefore use fractions to fold constants and evaluate non-linear equations. Constants are folded
once per distinct formula, and values are computed after Spark's joins and aggregations.

The UDFs take a *formula*: a validated equation without whitespace, with ``#`` for each reference.
"""

import math
import operator
import re
import sys
from collections.abc import Callable
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values keyed by period number. A missing period represents null.
Series = dict[int, Fraction]

# Larger weights could overflow a decimal(38,2) when multiplied by totals.
MAX_WEIGHT = 10**12

_PRECEDENCE = {"max": 0, "min": 0, "+": 1, "-": 1, "*": 2, "/": 2}


class _Undefined:
    """Sentinel for a division by zero that propagates through subsequent arithmetic."""

    def _absorb(self, _: object) -> "_Undefined":
        return self

    __add__ = __radd__ = __mul__ = __rmul__ = __rtruediv__ = _absorb


def _combine_outer(op: Callable, left: Series, right: Series) -> Series:
    return {p: op(left.get(p, 0), right.get(p, 0)) for p in left.keys() | right.keys()}


def _combine_inner(op: Callable, left: Series, right: Series) -> Series:
    return {p: op(left[p], right[p]) for p in left.keys() & right.keys()}


def _lag(series: Series) -> Series:
    return {period + 1: value for period, value in series.items()}


def _round_to_cents(value: Fraction) -> Fraction:
    return Fraction(
        math.floor(abs(value) * 100 + Fraction(1, 2)), 100 if value >= 0 else -100
    )


BINARY_OPERATIONS: dict[str, Callable[[Series, Series], Series]] = {
    "+": lambda left, right: _combine_outer(operator.add, left, right),
    "-": lambda left, right: _combine_outer(operator.sub, left, right),
    "*": lambda left, right: _combine_inner(operator.mul, left, right),
    "/": lambda left, right: {
        p: value / right[p] for p, value in left.items() if right.get(p)
    },
    "max": lambda left, right: _combine_inner(max, left, right),
    "min": lambda left, right: _combine_inner(min, left, right),
}

UNARY_OPERATIONS: dict[str, Callable[[Series], Series]] = {
    "flow": lambda series: _combine_inner(operator.sub, series, _lag(series)),
    "net_inflow": lambda series: _combine_inner(operator.sub, series, _lag(series)),
    "lag": _lag,
    "avg": lambda series: _combine_inner(
        lambda curr, prev: (curr + prev) / 2, series, _lag(series)
    ),
    "abs": lambda series: {period: abs(value) for period, value in series.items()},
    "round2": lambda series: {
        period: _round_to_cents(value) for period, value in series.items()
    },
}


def _steps(formula: str) -> list[str | Fraction]:
    """Convert a formula to postfix order using the shunting-yard algorithm.

    A unary minus becomes a subtraction from the "null" token. A misplaced comma returns an
    empty list.
    """
    postfix: list[str | Fraction] = []
    scopes: list[tuple[str, list[str]]] = []
    normalized = re.sub(r"(?<=[(,])-", "null-", f"({formula})")
    for token in re.findall(r"\w*\(|null|[0-9.]+|.", normalized):
        if token.endswith("("):
            scopes.append((token[:-1], []))
        elif token == ")":
            function, operator_stack = scopes.pop()
            postfix += reversed(operator_stack)
            if function in UNARY_OPERATIONS:
                postfix.append(function)
        elif token in "+-*/,":
            function, operator_stack = scopes[-1]
            symbol = function if token == "," else token
            if symbol not in _PRECEDENCE:
                return []
            while (
                operator_stack
                and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE[symbol]
            ):
                postfix.append(operator_stack.pop())
            operator_stack.append(symbol)
        else:
            postfix.append(
                token if token in ("#", "null") else Fraction(Decimal(token))
            )
    return postfix


def _to_double(value: Fraction | _Undefined | None) -> float | None:
    """Convert to the nearest double, or None if the value is null, undefined or out of range."""
    in_range = isinstance(value, Fraction) and abs(value) <= sys.float_info.max
    return float(value) if in_range else None


def _evaluate_formula(
    formula: str | None, readings: list[dict], periods: list[int]
) -> list | None:
    if formula is None:
        return None
    totals: list[Series] = [{} for _ in range(formula.count("#"))]
    for reading in readings:
        totals[reading["ref_no"]][reading["period"]] = Fraction(reading["total"])
    operands = iter(totals)
    # Each function call can extend the lookback by one period.
    max_lookback = len(re.findall(r"\w\(", formula))
    required_periods = {
        period - lag for period in periods for lag in range(max_lookback + 1)
    }
    stack: list[Series] = []
    for token in _steps(formula):
        if isinstance(token, Fraction):
            stack.append(dict.fromkeys(required_periods, token))
        elif token in BINARY_OPERATIONS:
            stack[-2:] = [BINARY_OPERATIONS[token](*stack[-2:])]
        elif token in UNARY_OPERATIONS:
            stack[-1] = UNARY_OPERATIONS[token](stack[-1])
        else:
            stack.append(next(operands) if token == "#" else {})
    return [_to_double(stack[0].get(period)) for period in periods] if stack else None


def _get_linear_coefficients(formula: str, undefined: _Undefined | None) -> list | None:
    """Return the constant term followed by each reference's coefficient, or None if non-linear.

    A division by zero multiplies by ``undefined``. None drops out of later sums, whereas an
    ``_Undefined`` propagates.
    """
    stack: list[list] = []
    for token in _steps(formula):
        if isinstance(token, Fraction):
            stack.append([token])
        elif token not in BINARY_OPERATIONS:
            stack.append([None, Fraction(1)] if token == "#" else [None])
        elif token in "+-":
            right = _scale_coefficients(stack.pop(), 1 if token == "+" else -1)
            left = stack[-1]
            left[0] = right[0] if left[0] is None else left[0] + (right[0] or 0)
            left += right[1:]
        else:
            right, left = stack.pop(), stack.pop()
            if token == "*" and len(right) > 1:
                left, right = right, left
            if len(right) > 1:
                return None
            [factor] = right
            if token == "/":
                factor = 1 / factor if factor else undefined
            stack.append(_scale_coefficients(left, factor))
    return stack[0]


def _scale_coefficients(coeffs: list, factor: Fraction | _Undefined | None) -> list:
    return [
        None if coeff is None or factor is None else coeff * factor for coeff in coeffs
    ]


def _compute_weights(formula: str) -> dict:
    coeffs = _get_linear_coefficients(formula, undefined=None)
    if coeffs is None:
        return {"linear": False}
    divisor = math.lcm(*(coeff.denominator for coeff in coeffs if coeff is not None))
    scaled = [None if coeff is None else int(coeff * divisor) for coeff in coeffs]
    if any(abs(number or 0) > MAX_WEIGHT for number in (divisor, *scaled)):
        return {"linear": True}
    return {
        "linear": True,
        "constant": scaled[0],
        "weights": scaled[1:],
        "divisor": divisor,
    }


@arrow_udf(ArrayType(DoubleType()))
def coefficients(formulas: pa.Array) -> pa.Array:
    """Return each reference's coefficient (null on division by zero), or null if non-linear."""
    coeffs = (
        _get_linear_coefficients(formula, _Undefined())
        for formula in formulas.to_pylist()
    )
    rows = [row and [_to_double(coeff) for coeff in row[1:]] for row in coeffs]
    return pa.array(rows, pa.list_(pa.float64()))


@arrow_udf(
    StructType()
    .add("linear", BooleanType())
    .add("constant", LongType())
    .add("weights", ArrayType(LongType()))
    .add("divisor", LongType())
)
def whole_weights(formulas: pa.Array) -> pa.Array:
    """Express a linear formula as ``(constant + sum(weight * total)) / divisor`` using integers.

    Only ``linear`` is set if the formula is non-linear or a number would exceed ``MAX_WEIGHT``.
    """
    int64 = pa.int64()
    schema = {
        "linear": pa.bool_(),
        "constant": int64,
        "weights": pa.list_(int64),
        "divisor": int64,
    }
    rows = [formula and _compute_weights(formula) for formula in formulas.to_pylist()]
    return pa.array(rows, pa.struct(schema))


@arrow_udf(ArrayType(DoubleType()))
def values(formulas: pa.Array, readings: pa.Array, periods: pa.Array) -> pa.Array:
    """Evaluate a formula for each of ``periods`` from its ``(ref_no, period, total)`` readings.

    In addition and subtraction a null operand counts as 0 unless both are null. Elsewhere a null
    operand gives null, as does a zero divisor. A misplaced comma makes the whole array null.
    """
    rows = map(
        _evaluate_formula,
        formulas.to_pylist(),
        readings.to_pylist(),
        periods.to_pylist(),
    )
    return pa.array(list(rows), pa.list_(pa.float64()))
