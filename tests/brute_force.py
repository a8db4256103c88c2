"""Naive single-machine reference implementations for computations that have no SQL reference."""

import math
import re
from datetime import datetime

import numpy as np

from rationcast.sources.schemas import LAYOUTS


def parse_number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def parse_csv_line(line: str) -> list[str] | None:
    """Parse a CSV line into fields, one character at a time. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = {"start": "bare", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def _parse_value(text: str | None, dtype: str):
    if text is None or dtype == "string":
        return text
    if dtype == "double":
        return parse_number(text)
    if dtype == "int":
        value = parse_number(text)
        return (
            int(value)
            if value is not None and value.is_integer() and -(2**31) <= value < 2**31
            else None
        )
    timestamp = datetime.strptime(
        text, "%Y-%m-%d" if dtype == "date" else "%Y-%m-%d %H:%M:%S"
    )
    value = timestamp.date() if dtype == "date" else timestamp
    if str(value) != text:
        raise ValueError(text)
    return value


def load_csv(kind: str, content: str) -> tuple[tuple, list[tuple]]:
    """Return a file's validation result (status, record count, invalid number count) and its typed rows."""
    lines = [
        parse_csv_line(line)
        for line in re.split("\r?\n", content.removeprefix("\ufeff"))
        if line
    ]

    def reject(status: str) -> tuple[tuple, list]:
        return (status, len(lines[1:]), None), []

    if kind not in LAYOUTS:
        return reject("unknown_kind")
    if not lines:
        return reject("empty")
    if None in lines:
        return reject("broken_quoting")
    header, *records = lines
    if any(field.required and field.header not in header for field in LAYOUTS[kind]):
        return reject("missing_column")
    if any(len(record) > len(header) for record in records):
        return reject("long_line")
    raw_rows = [dict(reversed(list(zip(header, record)))) for record in records]
    try:
        rows = [
            tuple(
                _parse_value(row.get(field.header) or None, field.dtype)
                for field in LAYOUTS[kind]
            )
            for row in raw_rows
        ]
    except ValueError:
        return reject("bad_date")
    measure = {"transactions": "qty", "members": "age", "cards": "NO_OF_MEMBERS"}[kind]
    return (
        "ok",
        len(rows),
        sum(
            1
            for row in raw_rows
            if row.get(measure) and parse_number(row[measure]) is None
        ),
    ), rows


def base_features(history: list[float], calendar_month: int) -> list[float]:
    """Compute the 17 base features for the next month from at least six months of history."""
    active_months = sum(value > 0 for value in history)
    angle = 2 * math.pi * calendar_month / 12
    return [
        *(history[-lag] for lag in (1, 2, 3, 6)),
        *(np.mean(history[-months:]) for months in (3, 6)),
        *(np.std(history[-months:], ddof=1) for months in (3, 6)),
        *(math.sin(angle), math.cos(angle), math.ceil(calendar_month / 3)),
        *(10 <= calendar_month <= 11, 6 <= calendar_month <= 8),
        *(
            active_months,
            np.mean(history),
            len(history),
            active_months / (len(history) + 1),
        ),
    ]


class LeastSquaresRidge:
    """Ridge regression solved as ordinary least squares, augmented with one L2 penalty row per feature."""

    def __init__(self, features, target) -> None:
        features = np.asarray(features, float)
        target = np.asarray(target, float)
        self.means = features.mean(axis=0)
        self.intercept = target.mean()
        self.deviations = np.where(
            np.ptp(features, axis=0) > 0, features.std(axis=0), 0
        )
        num_features = features.shape[1]
        design_matrix = np.vstack([self._standardised(features), np.eye(num_features)])
        self.weights = np.linalg.lstsq(
            design_matrix, np.append(target - self.intercept, np.zeros(num_features))
        )[0]

    def _standardised(self, features):
        return (np.asarray(features, float) - self.means) / np.where(
            self.deviations > 0, self.deviations, np.inf
        )

    def predict(self, features):
        return (self._standardised(features) @ self.weights + self.intercept).clip(
            min=0
        )


def error_metrics(actual, predicted) -> tuple[float, float, float | None, float | None]:
    actual = np.asarray(actual, float)
    abs_error = np.abs(actual - predicted)
    is_positive = actual > 0
    mse = (abs_error**2).mean()
    mape = (
        100 * (abs_error[is_positive] / actual[is_positive]).mean()
        if is_positive.any()
        else None
    )
    r2 = 1 - mse / actual.var() if np.ptp(actual) else float(mse == 0)
    return abs_error.mean(), math.sqrt(mse), mape, r2 if len(actual) > 1 else None
