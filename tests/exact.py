"""Single-machine reference implementations used to validate the distributed models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from parcelscope.models.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from parcelscope.plans.catalog import load_sql_definitions
from tests.comparing import connect_duckdb


def run_reference_sql(query_name: str, data_dir: str) -> pd.DataFrame:
    """Run a named query's SQL definition in DuckDB and return the result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_sql_definitions()[query_name]).df()


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


@dataclass
class ExactLogistic:
    """L2-regularised logistic regression with balanced class weights, fitted by Newton's method."""

    train: pd.DataFrame

    def __post_init__(self):
        design_matrix = self.inputs(self.train)
        x = design_matrix.to_numpy()
        y = self.train["label"].to_numpy()
        sample_weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        penalty = np.array([0.0] + [1.0] * (x.shape[1] - 1))
        beta = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ beta))
            hessian = (x.T * sample_weight * p * (1 - p)) @ x + np.diag(penalty)
            beta -= np.linalg.solve(
                hessian, x.T @ (sample_weight * (p - y)) + penalty * beta
            )
        self.coefficients = dict(zip(design_matrix.columns, beta))

    def inputs(self, df: pd.DataFrame) -> pd.DataFrame:
        columns = {("intercept", "", ""): np.ones(len(df))}
        for name in NUMERIC_FEATURES:
            train_values = self.train[name].astype(float)
            stddev = train_values.std(ddof=0) if train_values.nunique() > 1 else 1.0
            columns[name, "numeric", ""] = (df[name] - train_values.mean()) / stddev
        for name in CATEGORICAL_FEATURES:
            counts = self.train[name].value_counts()
            columns |= {
                (name, "frequent", level): df[name] == level
                for level in counts.index[counts >= 20]
            }
            if counts.min() < 20:
                columns[name, "rare", ""] = df[name].isin(counts.index[counts < 20])
        return pd.DataFrame(columns).astype(float)

    def probabilities(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (
            1
            + np.exp(
                -self.inputs(df).to_numpy() @ np.array(list(self.coefficients.values()))
            )
        )
