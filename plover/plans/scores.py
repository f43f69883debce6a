"""Exam-score jobs over ``exam_scores (student_id, subject, score, taken_at)``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.operators.aggregates import fold_by_key, mean_by_key
from plover.operators.joins import broadcast_lookup, inner_join
from plover.operators.ranking import top_k_per_group
from plover.operators.transforms import project_with_params
from plover.operators.udf import map_partitions
from plover.session import materialize
from plover.sources.tables import read_table


def exam_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exam_scores")


def mean_score_per_student(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per student from a running (sum, count) of non-null scores."""
    return mean_by_key(exam_scores(spark, root), ["student_id"], "score",
                       count="n_scores", total="score_sum", mean="mean_score")


def score_total_per_subject(spark: SparkSession, root: str) -> DataFrame:
    """Total score per subject, folded from zero (all-null subjects give 0)."""
    return fold_by_key(exam_scores(spark, root), ["subject"], "score", 0, "total")


def top_students_per_subject(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` students with the best score in each subject."""
    best = (exam_scores(spark, root).where(F.col("score").isNotNull())
            .groupBy("subject", "student_id").agg(F.max("score").alias("best_score")))
    return (top_k_per_group(best, ["subject"], [F.desc("best_score"), F.asc("student_id")], k)
            .select("subject", "rnk", "student_id", "best_score"))


def scores_with_students(spark: SparkSession, root: str) -> DataFrame:
    """Exam sittings with the student's name (inner join on the id)."""
    scores = exam_scores(spark, root)
    students = read_table(spark, root, "students").select("id", "name")
    return (inner_join(scores, students, ["student_id"], ["id"])
            .select("student_id", "name", "subject", "score", "taken_at"))


def scores_scaled(spark: SparkSession, root: str, factor: int = 2) -> DataFrame:
    """Each score times a caller-supplied integer factor, as a 64-bit integer."""
    return project_with_params(
        exam_scores(spark, root),
        lambda factor: {"scaled": F.col("score").cast("bigint") * factor.cast("bigint")},
        factor=int(factor))


def doubling_counter():
    """A per-partition function: doubles each score and counts rows seen.

    Built once per partition, it keeps its counter across the partition's
    Arrow batches.
    """
    seen = {"rows": 0}

    def apply(batch: pd.DataFrame) -> pd.DataFrame:
        seen["rows"] += len(batch)
        out = batch[["student_id", "subject", "score", "taken_at"]].copy()
        out["doubled"] = out["score"].astype("Int64") * 2
        return out

    return apply


def score_partition_transform(spark: SparkSession, root: str) -> DataFrame:
    """Run a per-partition function over the scores (here: doubling them)."""
    return map_partitions(exam_scores(spark, root), doubling_counter,
                          "student_id bigint, subject string, score int, taken_at timestamp, "
                          "doubled bigint")


def approx_score_quantiles_per_subject(spark: SparkSession, root: str,
                                       accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile per subject from a mergeable quantile
    sketch (relative rank error about 1/accuracy)."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (exam_scores(spark, root).where(F.col("score").isNotNull())
            .groupBy("subject").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("subject", "n", *[F.col("_q")[i].cast("int").alias(name)
                                      for i, name in enumerate(["p25", "p50", "p75", "p90"])]))


def report_cards(students: DataFrame, scores: DataFrame) -> DataFrame:
    """Per student the best score and place in each subject, and the mean of these scores.

    A place is one more than the number of students with a better score. It comes
    from the number of students per subject and score, a few rows, rather than from
    sorting all students of a subject in one task.
    """
    best = materialize(
        scores.where(F.col("score").isNotNull()).groupBy(F.col("student_id").alias("id"), "subject").agg(F.max("score").alias("best_score"))
        .join(students.select("id"), "id", "left_semi"), "best-scores")
    better = Window.partitionBy("subject").orderBy(F.desc("best_score")).rowsBetween(Window.unboundedPreceding, -1)
    places = (best.groupBy("subject", "best_score").agg(F.count(F.lit(1)).alias("n"))
              .select("subject", "best_score", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).alias("place")))
    graded = (broadcast_lookup(best, places, ["subject", "best_score"]).groupBy("id")
              .agg(F.array_sort(F.collect_list(F.struct("subject", "best_score", "place"))).alias("subjects"),
                   F.avg("best_score").alias("mean_best")))
    none = F.array().cast(graded.schema["subjects"].dataType)
    return students.select("id", "name").join(graded, "id", "left").select("id", "name", F.coalesce("subjects", none).alias("subjects"), "mean_best")


def student_report_cards(spark: SparkSession, root: str) -> DataFrame:
    """A report card for every registered student."""
    return report_cards(read_table(spark, root, "students"), exam_scores(spark, root))


def _pair_sums(best: pd.DataFrame) -> pd.DataFrame:
    """Sums over the students of ``best`` for every two subjects that one of them has scores in."""
    table = best.pivot(index="student_id", columns="subject", values="best_score")
    has, x = table.notna().to_numpy(dtype=float), table.fillna(0).to_numpy(dtype=float)
    n, total, squares, products = has.T @ has, x.T @ has, (x * x).T @ has, x.T @ x
    a, b = np.nonzero(np.triu(n, 1))
    names = table.columns.to_numpy()
    sums = {"n": n[a, b], "x": total[a, b], "y": total[b, a], "xx": squares[a, b], "yy": squares[b, a], "xy": products[a, b]}
    return pd.DataFrame({"subject_a": names[a], "subject_b": names[b]} | {k: v.astype("int64") for k, v in sums.items()})


def subject_correlations(scores: DataFrame) -> DataFrame:
    """Pearson's correlation of students' best scores for every two subjects they share.

    Students lie together in a task, which adds up all pairs of subjects by matrix
    products, some thousand rows at a time; no pairs are listed per student. The sums
    are whole numbers, so ``r`` does not depend on how the rows are dealt. It is null
    where one of the subjects has no two different scores.
    """
    best = (scores.where(F.col("score").isNotNull()).groupBy("student_id", "subject")
            .agg(F.max("score").alias("best_score")))

    def add_up(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            if frame.empty:
                continue
            frame = frame if rest is None else pd.concat([rest, frame])
            last = frame["student_id"] == frame["student_id"].iloc[-1]  # this student may go on
            rest = frame[last]
            yield _pair_sums(frame[~last])
        if rest is not None:
            yield _pair_sums(rest)

    names = ["n", "x", "y", "xx", "yy", "xy"]
    sums = (best.repartition("student_id").sortWithinPartitions("student_id")
            .mapInPandas(add_up, "subject_a string, subject_b string, " + ", ".join(f"{c} bigint" for c in names))
            .groupBy("subject_a", "subject_b").agg(*[F.sum(c).alias(c) for c in names]))
    n, x, y, xx, yy, xy = (F.col(c).cast("decimal(19,0)") for c in names)
    spread_x, spread_y = (n * xx - x * x).cast("double"), (n * yy - y * y).cast("double")
    r = (n * xy - x * y).cast("double") / (F.sqrt(spread_x) * F.sqrt(spread_y))
    return sums.select("subject_a", "subject_b", F.col("n").alias("students"),
                       F.when((spread_x > 0) & (spread_y > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))


def subject_score_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Which subjects go together: how strongly results in one are tied to those in another."""
    return subject_correlations(exam_scores(spark, root))
