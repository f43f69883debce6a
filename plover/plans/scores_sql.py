"""Reference SQL (DuckDB dialect) for the exam-score jobs in ``plover.plans.scores``."""

MEAN_SCORE_PER_STUDENT = """
SELECT student_id, count(score) AS n_scores, CAST(coalesce(sum(score), 0) AS BIGINT) AS score_sum,
       CASE WHEN count(score) > 0 THEN sum(score) / count(score) END AS mean_score
FROM exam_scores GROUP BY student_id
"""

SCORE_TOTAL_PER_SUBJECT = """
SELECT subject, CAST(0 + coalesce(sum(score), 0) AS BIGINT) AS total
FROM exam_scores GROUP BY subject
"""

TOP_STUDENTS_PER_SUBJECT = """
SELECT subject, rnk, student_id, best_score FROM (
  SELECT subject, student_id, max(score) AS best_score,
         CAST(row_number() OVER (PARTITION BY subject ORDER BY max(score) DESC, student_id)
              AS INTEGER) AS rnk
  FROM exam_scores WHERE score IS NOT NULL GROUP BY subject, student_id)
WHERE rnk <= 3
"""

SCORES_WITH_STUDENTS = """
SELECT e.student_id, s.name, e.subject, e.score, e.taken_at
FROM exam_scores e JOIN students s ON e.student_id = s.id
"""

SCORES_SCALED = """
SELECT student_id, subject, score, taken_at, CAST(score AS BIGINT) * 2 AS scaled FROM exam_scores
"""

SCORE_PARTITION_TRANSFORM = """
SELECT student_id, subject, score, taken_at, CAST(score AS BIGINT) * 2 AS doubled FROM exam_scores
"""

STUDENT_REPORT_CARDS = """
WITH b AS (
  SELECT student_id, subject, max(score) AS best_score
  FROM exam_scores WHERE score IS NOT NULL AND student_id IN (SELECT id FROM students)
  GROUP BY student_id, subject),
p AS (SELECT *, rank() OVER (PARTITION BY subject ORDER BY best_score DESC) AS place FROM b),
g AS (
  SELECT student_id, list(struct_pack(subject, best_score, place) ORDER BY subject) AS subjects,
         avg(best_score) AS mean_best
  FROM p GROUP BY student_id)
SELECT id, name, coalesce(subjects, []) AS subjects, mean_best
FROM students LEFT JOIN g ON id = student_id
"""

SUBJECT_SCORE_CORRELATIONS = """
WITH b AS (
  SELECT student_id, subject, CAST(max(score) AS DOUBLE) AS best
  FROM exam_scores WHERE score IS NOT NULL GROUP BY student_id, subject)
SELECT x.subject AS subject_a, y.subject AS subject_b, count(*) AS students,
       CASE WHEN min(x.best) < max(x.best) AND min(y.best) < max(y.best) THEN corr(x.best, y.best) END AS r
FROM b x JOIN b y ON x.student_id = y.student_id AND x.subject < y.subject
GROUP BY 1, 2
"""
