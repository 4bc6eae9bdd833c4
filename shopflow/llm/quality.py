"""Quality classifier learned from trusted good texts and unlabelled web text.

No trusted bad examples are needed.  The classifier minimises the non-negative
unbiased risk of Kiryo et al. (2017): with class prior p (the share of good
texts in the unlabelled ones), good texts G and unlabelled texts U,

    risk = p * loss(G, +) + max(0, loss(U, -) - p * loss(G, -)).

The prior itself is estimated first: a plain good-against-unlabelled model is
fitted on half of the good texts, and the smallest ratio "share of U above a
cut-off / share of G above it" over the other half bounds p from above.

Only the text enters a score.  Rows with a null text count as empty; an empty
text has all-zero features and gets a score like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"


def text_features(text: str | None) -> list[float]:
    """Shares between 0 and 1 that describe a text's form, not its topic."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, size = max(1, len(words)), max(1, len(raw))
    upper, lower = int(counts[65:91].sum()), int(counts[97:123].sum())
    stutter = sum(map(bytes.__eq__, words, words[1:])) / n
    triples = len(set(zip(words, words[1:], words[2:])))
    return [
        upper / max(1, upper + lower),
        min(1.0, 5.0 * int(counts[list(SYMBOLS)].sum()) / size),
        min(1.0, 5.0 * int(counts[list(MARKS)].sum()) / size),
        min(1.0, 5.0 * int(counts[48:58].sum()) / size),
        stutter,
        1.0 - triples / max(1, len(words) - 2) if len(words) > 2 else 0.0,
        1.0 - len(set(lines)) / max(1, len(lines)) if lines else 0.0,
        min(1.0, size / n / 40.0),
        min(1.0, 20.0 / n),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def features(text: pd.Series) -> pd.Series:
    return text.map(text_features)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))


def _minimise(gradient, width: int, steps: int, rate: float = 0.1) -> np.ndarray:
    """Adam from zero weights; the last weight is the intercept."""
    w, m, v = np.zeros(width), np.zeros(width), np.zeros(width)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, web: np.ndarray, steps: int = 400) -> float:
    """Upper bound for the share of good texts in ``web``, tight when some region is purely good."""
    fit, rest = good[::2], good[1::2] if len(good) > 1 else good

    def gradient(w):
        return (web.T @ _sigmoid(web @ w)) / len(web) - (fit.T @ _sigmoid(-(fit @ w))) / len(fit) + 1e-4 * w

    w = _minimise(gradient, good.shape[1], steps)
    kept, all_web = np.sort(rest @ w), np.sort(web @ w)
    cuts = np.quantile(kept, np.linspace(0.02, 0.9, 45))
    share = 1 - np.searchsorted(kept, cuts) / len(kept)
    web_share = 1 - np.searchsorted(all_web, cuts) / len(all_web)
    slack = np.sqrt(1.0 / len(rest)) + np.sqrt(1.0 / len(web))
    best = int(np.argmin((web_share + slack) / share))
    return float(np.clip(web_share[best] / share[best], 0.01, 0.99))


@dataclass(frozen=True)
class QualityModel:
    """Linear weights over ``text_features`` (intercept last) and the estimated prior."""

    weights: tuple[float, ...]
    prior: float

    def score(self, text: Column) -> Column:
        """Estimated probability that the text is good."""
        weights = np.array(self.weights)

        @F.pandas_udf(DoubleType())
        def scored(texts: pd.Series) -> pd.Series:
            x = np.array([text_features(t) for t in texts], dtype=float).reshape(len(texts), len(weights) - 1)
            return pd.Series(_sigmoid(x @ weights[:-1] + weights[-1]))

        return scored(text)


def train(good: np.ndarray, web: np.ndarray, steps: int = 800) -> QualityModel:
    """Fit on feature rows of trusted good texts and of unlabelled texts."""
    if not len(good) or not len(web):
        return QualityModel((0.0,) * (len(text_features("")) + 1), 0.5)
    good, web = (np.hstack([x, np.ones((len(x), 1))]) for x in (good, web))
    prior = estimate_prior(good, web)

    def gradient(w):
        as_good, as_web = good @ w, web @ w
        towards_good = -(good.T @ _sigmoid(-as_good)) / len(good)
        bad = (np.logaddexp(0, as_web).mean() - prior * np.logaddexp(0, as_good).mean())
        bad_gradient = (web.T @ _sigmoid(as_web)) / len(web) - prior * (good.T @ _sigmoid(as_good)) / len(good)
        # a negative estimate means over-fitting: step back instead of following it
        return prior * towards_good + bad_gradient + 1e-4 * w if bad >= 0 else -bad_gradient

    return QualityModel(tuple(float(x) for x in _minimise(gradient, good.shape[1], steps)), prior)


def _sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash of the key."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int(rows / total * (1 << 30)))


def fit_quality_model(docs: DataFrame, good_ids: DataFrame, sample_rows: int = 20_000) -> QualityModel:
    """Learn from ``docs`` (doc_id, text), of which ``good_ids`` (doc_id) are trusted to be good.

    About ``sample_rows`` good and as many unlabelled texts are used, chosen by
    a hash of doc_id; only their feature rows reach the driver.
    """
    chosen = _sampled(good_ids.select("doc_id").where(F.col("doc_id").isNotNull()).distinct(), "doc_id", sample_rows)
    good = docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi")
    web = _sampled(docs.select("doc_id", "text"), "doc_id", sample_rows)

    def rows(df: DataFrame) -> np.ndarray:
        got = df.select(features("text").alias("x")).toPandas()["x"]
        return np.array(sorted(tuple(x) for x in got), dtype=float)

    return train(rows(good), rows(web))
