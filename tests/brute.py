"""Simple single-machine reference implementations of the model inputs."""

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stratafit.airline import FIELDS

TERMS = ["intercept", "distance", *(f"day{day}" for day in range(2, 8))]
WIDE_TERMS = ["intercept", *(f"x{j}" for j in range(100))]


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def parse_numeric_fields(data_dir: str) -> pd.DataFrame:
    """Parse the raw flight lines into records, with NaN for non-numeric fields."""
    split_lines = (line.split(",") for line in table(data_dir, "flight_lines").line)
    records = [
        fields for fields in split_lines if len(fields) == 29 and fields[0] != "Year"
    ]
    rows = [
        [int(f) if re.fullmatch("-?[0-9]{1,9}", f) else np.nan for f in r]
        for r in records
    ]
    return pd.DataFrame(rows, columns=FIELDS)


def filter_valid_flights(flights: pd.DataFrame) -> pd.DataFrame:
    has_valid_delay = flights.arr_delay.between(-29, 719)
    return flights[
        has_valid_delay & flights.distance.notna() & flights.day_of_week.between(1, 7)
    ]


def build_arrival_delay_matrix(flights: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    valid_flights = filter_valid_flights(flights)
    day_dummies = [valid_flights.day_of_week == day for day in range(2, 8)]
    x = np.column_stack(
        [np.ones(len(valid_flights)), valid_flights.distance / 1000, *day_dummies]
    )
    return x, valid_flights.arr_delay.to_numpy(float)


def build_late_departure_matrix(flights: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    valid_flights = filter_valid_flights(flights[flights.dep_delay.notna()])
    return build_arrival_delay_matrix(valid_flights)[0], (
        valid_flights.dep_delay > 30
    ).to_numpy(float)


def load_wide_matrix(data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the predictors, responses and IDs of the valid observations."""
    rows = table(data_dir, "observations")
    has_valid_features = rows.features.map(
        lambda f: f is not None and len(f) == 100 and np.isfinite(f).all()
    )
    rows = rows[has_valid_features & np.isfinite(rows.response)]
    return np.stack(rows.features), rows.response.to_numpy(), rows.obs_id.to_numpy()


def standardised(x: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    like = x if like is None else like
    return (x - like.mean(axis=0)) / np.where(
        np.ptp(like, axis=0) > 0, like.std(axis=0), np.inf
    )


def reference_elastic_net_sweeps(
    z: np.ndarray, y: np.ndarray, penalty: float, n_sweeps: int
) -> np.ndarray:
    """Run elastic net coordinate descent on row-level data; return each sweep's coefficients."""
    beta = np.zeros(z.shape[1])
    residual = y.astype(float)
    history = []
    for _ in range(n_sweeps):
        for j, column in enumerate(z.T):
            ols_coef = beta[j] + column @ residual / len(y)
            new_coef = (
                np.sign(ols_coef)
                * max(abs(ols_coef) - 0.99 * penalty, 0)
                / (1 + 0.01 * penalty)
            )
            residual -= column * (new_coef - beta[j])
            beta[j] = new_coef
        history.append(beta.copy())
    return np.array(history)


def by_term(
    df: DataFrame, column: str = "estimate", terms: list[str] = TERMS
) -> np.ndarray:
    """Collect ``column`` from a result with one row per term, in the order of ``terms``."""
    rows = df.select("term", column).collect()
    assert sorted(term for term, _ in rows) == sorted(terms)
    return np.array([dict(rows)[term] for term in terms], dtype=float)


def pivot_history(
    df: DataFrame, step_col: str, term_col: str, value_col: str, terms: list
) -> np.ndarray:
    """Pivot a result with one row per step and term into a steps-by-terms matrix."""
    return (
        df.toArrow()
        .to_pandas()
        .pivot(index=step_col, columns=term_col, values=value_col)[terms]
        .to_numpy()
    )
