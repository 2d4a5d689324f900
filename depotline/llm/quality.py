"""Document quality by hierarchical empirical Bayes over sites and their sections.

A small text classifier gives each document its own evidence. Hosts and the
paths below them get posterior rates of good documents: the fewer documents a
path has, the closer its rate stays to its host's, and a host's to the rate of
the whole corpus. How close is learned from how much hosts and paths differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.session import fresh_path

# Labelled documents that the text classifier is fitted on, at most.
FIT_ROWS = 20_000

_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_CLASSES = np.zeros((256, 6 + len(_SIGNS)))
for _code in range(256):
    _CLASSES[_code, 0] = chr(_code).islower() and _code < 128
    _CLASSES[_code, 1] = chr(_code).isupper() and _code < 128
    _CLASSES[_code, 2] = 48 <= _code <= 57
    _CLASSES[_code, 3] = _code > 127
    _CLASSES[_code, 4] = _code == 32
    _CLASSES[_code, 5] = _code < 32
for _i, _code in enumerate(_SIGNS):
    _CLASSES[_code, 6 + _i] = 1


def text_features(text: bytes | None) -> np.ndarray:
    """Shares of kinds of characters and signs, and how often words repeat, over the whole text."""
    text = text or b""
    words = text.lower().split()
    shares = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ _CLASSES / max(1, len(text))
    repeats = 1 - len(set(words)) / max(1, len(words))
    runs = sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))
    length = np.log1p(len(words))
    return np.concatenate([[1.0, length, repeats, repeats * length, runs, len(text) / max(1, len(words)) / 10], np.sqrt(shares)])


def fit_classifier(features: np.ndarray, good: np.ndarray, penalty: float = 0.1, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method; zeros without both classes."""
    weights = np.zeros(features.shape[1])
    if len(set(good.tolist())) < 2:
        return weights
    ridge = np.full(len(weights), penalty)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (good - chance) - ridge * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + np.diag(ridge)
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def score_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, host, path) with the help of ``labels`` (doc_id, quality 0 or 1).

    Per row: doc_id, evidence (the text's own chance of being good), host_rate,
    path_rate, quality (the combined chance) and keep (quality is at least one
    half). The rates are those of the other documents of its host and path, each
    counted by its label where it has one and by its evidence otherwise, so that
    no document confirms itself. Conflicting labels of one document
    are averaged. NULL hosts and paths are groups of their own, and a NULL text
    is empty. With labels of one kind only, all evidence is one half.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))

    sample = docs.join(F.broadcast(labels.orderBy(F.xxhash64("doc_id")).limit(fit_rows)), "doc_id")  # at most fit_rows rows

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(text) for text in texts.to_pylist()], pa.list_(pa.float64()))

    # Repeated document ids could enlarge the sample, so it is cut to the same bound.
    rows = sample.select(features(F.col("text").cast("binary")).alias("x"), "label").limit(fit_rows).toArrow()
    x = np.array(rows["x"].to_pylist()).reshape(rows.num_rows, len(text_features(None)))
    weights = fit_classifier(x, (rows["label"].to_numpy() >= 0.5).astype(float))

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([float(1 / (1 + np.exp(-np.clip(text_features(text) @ weights, -30, 30)))) for text in texts.to_pylist()])

    path = fresh_path(spark, "evidence")  # every later step reads it, none the texts
    docs.select("doc_id", _group_key("host").alias("host"), _group_key("path").alias("path"), evidence(F.col("text").cast("binary")).alias("evidence")).write.parquet(path)
    scored = spark.read.schema("doc_id long, host string, path string, evidence double").parquet(path)
    scored = scored.join(labels, "doc_id", "left").withColumn("good", F.coalesce("label", "evidence"))

    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    overall, host_weight = _prior(hosts.select(F.col("host_n").alias("n"), F.col("host_good").alias("good"), F.lit(None).alias("centre")))
    paths = paths.join(hosts, "host")
    _, path_weight = _prior(paths.select("n", "good", (F.col("host_good") / F.col("host_n")).alias("centre")))

    chance = _log_odds(F.col("evidence")) + _log_odds(F.col("path_rate")) - float(np.log(overall / (1 - overall)))
    combined = scored.withColumnRenamed("good", "own").join(paths, ["host", "path"])
    combined = combined.withColumn("host_rate", _rate_of_others("host_good", "host_n", F.lit(overall), host_weight))
    combined = combined.withColumn("path_rate", _rate_of_others("good", "n", F.col("host_rate"), path_weight))
    return combined.withColumn("quality", 1 / (1 + F.exp(-chance))).select(
        "doc_id", "evidence", "host_rate", "path_rate", "quality", (F.col("quality") >= 0.5).alias("keep")
    )


def _group_key(name: str) -> Column:
    """The column's text, told apart from NULL by a leading mark so that NULLs join."""
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))


def _rate_of_others(good: str, n: str, prior: Column, weight: float) -> Column:
    """A group's rate without the row's own part, drawn towards ``prior`` the more the smaller the group is."""
    return (F.col(good) - F.col("own") + prior * weight) / (F.col(n) - 1 + weight)


def _log_odds(chance: Column) -> Column:
    held = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(held / (1 - held))


def _prior(groups: DataFrame) -> tuple[float, float]:
    """The overall rate, and how many documents the prior counts for, by the method of moments.

    ``centre`` is the rate that a group is expected to have, the overall rate where it is NULL.
    """
    total = groups.agg(F.sum("n"), F.sum("good"), F.count("*"), F.sum(F.col("n") * F.col("n"))).first()
    n = total[0] or 0
    rate = (total[1] + 0.5) / (n + 1) if n else 0.5
    gap = F.col("good") / F.col("n") - F.coalesce("centre", F.lit(rate))
    spread = groups.agg(F.sum(F.col("n") * gap * gap)).first()[0] or 0.0
    noise = rate * (1 - rate)
    between = (spread - (total[2] - 1) * noise) / max(1.0, n - (total[3] or 0) / max(1, n))
    return rate, min(1e4, max(1.0, noise / max(between, 1e-9) - 1))
