"""Quality classification of documents by co-training.

Two classifiers look at different sides of a document: one at its text (which
characters it uses, how often words repeat), one at its page data (source,
language, length and layout). Both start from the labelled documents. In each
round all other documents are scored, and those that one classifier is sure of
become examples for the other one. In the end both are calibrated on labelled
documents that neither has seen, and their calibrated views are combined into
one score for every document.

The examples are never gathered. A view is a linear model that needs only the sums
of products of its features, which every task adds up for its own documents.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import log1p
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.session import materialize, ship_package

# Labelled documents that are gathered for training, at most.
LABELLED_SAMPLE = 6_000
ROUNDS = 3
# How sure a view must be of a document to hand it to the other one.
CONFIDENT = 0.95
# Weight of all documents handed over, against that of the labelled ones.
HANDED_OVER_WEIGHT = 1.0
# Documents whose features a task holds at a time.
_ROWS = 500
# Rows in which the tasks' sums reach the driver, for each view and class.
_SUMS = 8
_SOURCE_BINS = 32


def text_features(text: str | None) -> np.ndarray:
    """Shares of all byte values, and how much the words of the text repeat."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    shares = np.sqrt(np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) / max(1, len(raw)))
    repeats = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    fresh = len(set(words)) / max(1, len(words))
    return np.append(shares, [repeats, np.sqrt(repeats), fresh]).astype(np.float32)


def page_features(text: str | None, source: str | None, lang: str | None) -> np.ndarray:
    """Source and language in hashed bins, length, and layout of the lines."""
    lines = (text or "").split("\n")
    lengths = [len(x) for x in lines]
    found = np.zeros(2 * _SOURCE_BINS + 5, dtype=np.float32)
    found[crc32((source or "").encode()) % _SOURCE_BINS] = 1
    found[_SOURCE_BINS + crc32((lang or "").encode()) % _SOURCE_BINS] = 1
    found[-5:] = [log1p(sum(lengths)), log1p(len(lines)), log1p(max(lengths)),
                  log1p(sum(lengths) / len(lines)), len(set(lines)) / len(lines)]
    return found


@dataclass(frozen=True)
class Linear:
    """A logistic model over standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.spread @ self.weights[1:] + self.weights[0], -30, 30)


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 3.0) -> Linear:
    """Ridge-penalised logistic regression by Newton's method."""
    x = x.astype(np.float64)
    mean, spread = x.mean(axis=0), x.std(axis=0)
    spread[spread < 1e-6] = 1e6  # a feature that never varied says nothing
    scaled = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    ridge = penalty * np.eye(scaled.shape[1])
    ridge[0, 0] = 1e-3
    weights = np.zeros(scaled.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(scaled @ weights, -30, 30)))
        slope = scaled.T @ (p - y) + ridge @ weights
        curve = (scaled * (p * (1 - p) + 1e-6)[:, None]).T @ scaled + ridge
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return Linear(mean, spread, weights)


@dataclass(frozen=True)
class QualityModel:
    """Two views of a document and their calibrated combination."""

    text: Linear
    page: Linear
    combined: Linear

    def views(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        return np.column_stack([self.text.log_odds(text), self.page.log_odds(page)])

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.combined.log_odds(self.views(text, page))))


def _features(docs: DataFrame) -> DataFrame:
    @F.pandas_udf("struct<text_view array<float>, page_view array<float>>")
    def features(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"text_view": [text_features(t) for t in text],
                             "page_view": [page_features(*x) for x in zip(text, source, lang)]})

    return docs.select("hash", "label", features("text", "source", "lang").alias("f")).select("hash", "label", "f.*")


def _products(x: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of features, a constant first one included."""
    rows = np.column_stack([np.ones(len(x)), x.astype(np.float64)])
    return rows.T @ rows


def fit_view(x: np.ndarray, y: np.ndarray, handed_over: dict[int, np.ndarray], penalty: float = 3e-3) -> Linear:
    """A linear model of labelled examples and of the sums of those handed over.

    Least squares give the direction that tells the classes apart. The handed-over
    classes count in the proportion of the labels. Logistic regression on the
    labelled examples then turns places along the direction into log-odds.
    """
    classes = {c: _products(x[y == c]) for c in (0, 1)}
    total = np.zeros_like(classes[0])
    target = np.zeros(len(total))
    for c, own in classes.items():
        more = handed_over.get(c)
        if more is not None and more[0, 0]:
            own = own + more * (HANDED_OVER_WEIGHT * own[0, 0] / more[0, 0])
        total += own
        target += (2 * c - 1) * own[0]
    n = total[0, 0]
    mean = total[0, 1:] / n
    spread = np.sqrt(np.maximum(np.diag(total)[1:] / n - mean ** 2, 0))
    spread[spread < 1e-6] = 1e6  # a feature that never varied says nothing
    scaled = (total[1:, 1:] / n - np.outer(mean, mean)) / np.outer(spread, spread)
    direction = np.linalg.solve(scaled + penalty * np.eye(len(mean)), (target[1:] / n - mean * target[0] / n) / spread)
    along = fit_linear(((x - mean) / spread @ direction)[:, None], y, penalty=0.1)
    slope = along.weights[1] / along.spread[0]
    return Linear(mean, spread, np.append(along.weights[0] - slope * along.mean[0], slope * direction))


def _hand_over(docs: DataFrame, models: dict[str, Linear]) -> dict[str, dict[int, np.ndarray]]:
    """Per view and class, the sums over all documents that the other view is sure of."""
    least = np.log(CONFIDENT / (1 - CONFIDENT))

    def add_up(frames: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        sums = {}
        for frame in (whole.iloc[i:i + _ROWS] for whole in frames for i in range(0, len(whole), _ROWS)):
            views = {"text": np.stack([text_features(t) for t in frame["text"]]),
                     "page": np.stack([page_features(*x) for x in zip(frame["text"], frame["source"], frame["lang"])])}
            for view, other in (("text", "page"), ("page", "text")):
                odds = models[other].log_odds(views[other])
                for kind, sure in ((1, odds >= least), (0, odds <= -least)):
                    if sure.any():
                        sums[view, kind] = sums.get((view, kind), 0) + _products(views[view][sure])
        part = TaskContext.get().partitionId() % _SUMS
        yield pd.DataFrame([(view, kind, part, own.tobytes()) for (view, kind), own in sums.items()],
                           columns=["view", "kind", "part", "sums"])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        merged = sum(np.frombuffer(x) for x in frame["sums"])
        return frame.head(1).assign(sums=[merged.tobytes()])

    schema = "view string, kind int, part int, sums binary"
    rows = docs.mapInPandas(add_up, schema).groupBy("view", "kind", "part").applyInPandas(merge, schema).collect()
    found: dict[str, dict[int, np.ndarray]] = {"text": {}, "page": {}}
    for row in rows:
        own = np.frombuffer(row.sums)
        size = int(len(own) ** 0.5)
        found[row["view"]][row.kind] = found[row["view"]].get(row.kind, 0) + own.reshape(size, size)
    return found


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source", lang_col: str = "lang", label_col: str = "quality") -> QualityModel | None:
    """Train on a bounded sample of labelled documents, and on all others.

    At most ``LABELLED_SAMPLE`` labelled rows are gathered, equal ones once: those
    with the smallest hashes. Every fifth is kept for calibration. A document with
    several labels has their majority; ties, null labels and null ids are left
    out. Returns None when the labels do not show both classes in both parts.
    """
    ship_package(docs.sparkSession)
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null")
             .groupBy("id").agg(F.avg("label").alias("label")).where("label <> 0.5"))
    drawn = materialize(known.orderBy(F.xxhash64("id"), "id").limit(LABELLED_SAMPLE)
                        .select("id", F.round("label").alias("label")), "quality-labels")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"),
                       F.col(lang_col).alias("lang"))
    labelled = rows.join(F.broadcast(drawn), "id").withColumn("hash", F.xxhash64("id", "text", "source", "lang"))
    bounded = labelled.dropDuplicates(["hash"]).orderBy("hash").limit(LABELLED_SAMPLE)
    sample = _features(bounded.select("hash", "label", "text", "source", "lang")).toPandas().sort_values("hash")
    label = sample["label"].to_numpy(dtype=np.float64)
    held = np.arange(len(label)) % 5 == 0
    if min(len(np.unique(label[held])), len(np.unique(label[~held]))) < 2:
        return None
    views = {"text": np.stack(sample["text_view"].to_list()), "page": np.stack(sample["page_view"].to_list())}
    others = rows.join(F.broadcast(drawn.select("id")), "id", "left_anti").select("text", "source", "lang")
    handed_over: dict[str, dict[int, np.ndarray]] = {"text": {}, "page": {}}
    for left in range(ROUNDS, -1, -1):
        models = {name: fit_view(x[~held], label[~held], handed_over[name]) for name, x in views.items()}
        if left:
            handed_over = _hand_over(others, models)
    odds = np.column_stack([models[name].log_odds(views[name][held]) for name in ("text", "page")])
    return QualityModel(models["text"], models["page"], fit_linear(odds, label[held], penalty=0.1))


def score_column(model: QualityModel | None, text: Column, source: Column, lang: Column) -> Column:
    """``struct<text_score, page_score, score>``: the views' and the joint probability of good quality."""
    def probability(odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-odds))

    @F.pandas_udf("struct<text_score double, page_score double, score double>")
    def score(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.DataFrame:
        scores = np.empty((len(texts), 3))
        for i in range(0, len(texts), _ROWS):
            own = [column.iloc[i:i + _ROWS] for column in (texts, sources, langs)]
            t, p = np.stack([text_features(x) for x in own[0]]), np.stack([page_features(*x) for x in zip(*own)])
            scores[i:i + _ROWS] = np.column_stack([probability(model.views(t, p)), model.score(t, p)])
        return pd.DataFrame(scores, columns=["text_score", "page_score", "score"])

    if model is None:
        nothing = F.lit(None).cast("double")
        return F.struct(nothing.alias("text_score"), nothing.alias("page_score"), nothing.alias("score"))
    return score(text, source, lang)


def classify(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5, text_col: str = "text",
             source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Add ``text_score``, ``page_score``, ``score`` and ``keep`` to every document.

    Whole texts are scored; null texts count as empty, null sources and
    languages as empty names. Without a model the scores are null and every
    document is kept. Columns that already have those four names are replaced.
    """
    ship_package(docs.sparkSession)
    scored = docs.withColumn("_scores", score_column(model, F.col(text_col), F.col(source_col), F.col(lang_col)))
    return scored.withColumns({
        "text_score": F.col("_scores.text_score"), "page_score": F.col("_scores.page_score"),
        "score": F.col("_scores.score"),
        "keep": F.coalesce(F.col("_scores.score") >= threshold, F.lit(True))}).drop("_scores")
