"""Corpus, exam-score and student-register jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plover.plans import scores, scores_sql, students, students_sql, words, words_sql
from tests.compare import assert_same_rows

CASES = [
    (words.word_count, words_sql.WORD_COUNT),
    (words.folded_word_count, words_sql.FOLDED_WORD_COUNT),
    (words.top_words, words_sql.TOP_WORDS),
    (words.split_words, words_sql.SPLIT_WORDS),
    (words.words_containing_h, words_sql.WORDS_CONTAINING_H),
    (words.copy_text_lines, words_sql.COPY_TEXT_LINES),
    (scores.mean_score_per_student, scores_sql.MEAN_SCORE_PER_STUDENT),
    (scores.score_total_per_subject, scores_sql.SCORE_TOTAL_PER_SUBJECT),
    (scores.top_students_per_subject, scores_sql.TOP_STUDENTS_PER_SUBJECT),
    (scores.scores_with_students, scores_sql.SCORES_WITH_STUDENTS),
    (scores.scores_scaled, scores_sql.SCORES_SCALED),
    (scores.score_partition_transform, scores_sql.SCORE_PARTITION_TRANSFORM),
    (students.all_student_names, students_sql.ALL_STUDENT_NAMES),
    (students.student_name_tags, students_sql.STUDENT_NAME_TAGS),
    (students.student_names_by_position, students_sql.STUDENT_NAMES_BY_POSITION),
    (students.students_to_named_columns, students_sql.STUDENTS_TO_NAMED_COLUMNS),
    (students.cogroup_students_inserts_by_name, students_sql.COGROUP_STUDENTS_INSERTS_BY_NAME),
    (students.student_ids_by_enrolment_day, students_sql.STUDENT_IDS_BY_ENROLMENT_DAY),
    (students.student_id_gaps, students_sql.STUDENT_ID_GAPS),
    (students.free_ids_in_range, students_sql.FREE_IDS_IN_RANGE),
    (students.pair_inserts_with_free_ids, students_sql.PAIR_INSERTS_WITH_FREE_IDS),
    (students.merge_student_inserts_idempotent, students_sql.MERGE_STUDENT_INSERTS_IDEMPOTENT),
    (students.place_students_by_id_mod, students_sql.PLACE_STUDENTS_BY_ID_MOD),
    (students.student_ids_per_partition, students_sql.STUDENT_IDS_PER_PARTITION),
    (students.rows_per_partition_report, students_sql.ROWS_PER_PARTITION_REPORT),
]

ORDERED = [
    (students.students_ordered_by_age, students_sql.STUDENTS_ORDERED_BY_AGE),
    (students.ads_by_id_desc, students_sql.ADS_BY_ID_DESC),
]

IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), query, sf001)


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), query, odd_dir)


@pytest.mark.parametrize("job,query", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_rows_come_out_in_position_order(spark, sf001, odd_dir, job, query):
    for root in (sf001, odd_dir):
        assert_same_rows(job(spark, root), query, root, ordered=True)


def test_callback_export_stores_every_row_once(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same_rows(students.export_students_via_callback(spark, root),
                         students_sql.PLACE_ALL_IN_ONE_PARTITION, root)


def test_merge_into_register_is_idempotent(spark, sf001, tmp_path):
    register = str(tmp_path / "register")
    students.students(spark, sf001).write.parquet(register)
    pending = students.student_inserts(spark, sf001)
    expected = students.rows_to_merge(students.students(spark, sf001), pending).count()
    assert students.merge_into_register(spark, register, pending).count() == expected
    assert students.merge_into_register(spark, register, pending).count() == 0
    table = spark.read.parquet(register)
    assert table.count() == students.students(spark, sf001).count() + expected
    assert table.select("id").distinct().count() == table.count()


def test_free_ids_of_a_wide_range_are_not_shuffled(spark):
    """Ids in use lie millions apart, some of them below zero, so almost the whole range is free."""
    used = [-15_000, -14_999, -5_001, 0, 9_999, 10_000, 2_999_999]
    ids = spark.createDataFrame([(i,) for i in [*used, used[0], -20_000, 5_000_000]], "id bigint")
    found = students.free_ids(spark, ids, -15_000, 2_999_999, 4)
    first = found.where(F.col("id") < 12_000).orderBy("id").collect()
    assert [r.id for r in first] == [i for i in range(-15_000, 12_000) if i not in used]
    totals = found.agg(F.count("id"), F.count_distinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(totals) == (3_015_000 - len(used), 3_015_000 - len(used), -14_998, 2_999_998)
    # What is joined and shuffled are blocks of ids; they are listed after that.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Range (-15000, 3000000, step=10000" in plan and plan.index("Generate explode") < plan.index("Join")
