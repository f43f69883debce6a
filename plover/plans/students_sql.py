"""Reference SQL (DuckDB dialect) for the student-register jobs in
``plover.plans.students``."""

ALL_STUDENT_NAMES = """
SELECT name, 'students' AS source FROM students
UNION ALL SELECT name, 'inserts' AS source FROM student_inserts
"""

STUDENT_NAME_TAGS = "SELECT id, name || '|||' AS tagged FROM students"

STUDENT_NAMES_BY_POSITION = "SELECT name FROM students"

STUDENTS_TO_NAMED_COLUMNS = """
SELECT id AS student_id, name AS student_name, age AS student_age, sex AS student_sex,
       enrolled_at AS enrolled
FROM students
"""

STUDENTS_ORDERED_BY_AGE = """
SELECT row_number() OVER (ORDER BY age ASC NULLS LAST, id) AS pos, id, age FROM students
ORDER BY pos
"""

ADS_BY_ID_DESC = """
SELECT row_number() OVER (ORDER BY ad_id DESC) AS pos, ad_id, advertiser FROM ad_catalog
ORDER BY pos
"""

COGROUP_STUDENTS_INSERTS_BY_NAME = """
WITH s AS (SELECT name, list(id ORDER BY id) AS student_ids FROM students GROUP BY name),
     i AS (SELECT name, list(struct_pack(batch_id := batch_id, seq := seq) ORDER BY batch_id, seq)
                  AS pending
           FROM student_inserts GROUP BY name)
SELECT CASE WHEN s.name IS NOT NULL THEN s.name ELSE i.name END AS name,
       coalesce(s.student_ids, []) AS student_ids,
       coalesce(i.pending, []) AS pending
FROM s FULL OUTER JOIN i ON s.name IS NOT DISTINCT FROM i.name
"""

STUDENT_IDS_BY_ENROLMENT_DAY = """
SELECT day, count(*) AS n, list(id ORDER BY id) AS ids FROM (
  SELECT CAST(timezone('UTC', enrolled_at) AS DATE) AS day, id FROM students)
GROUP BY day
"""

STUDENT_ID_GAPS = """
SELECT id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - id - 1 AS gap_size FROM (
  SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM students)
WHERE next_id - id > 1
"""

FREE_IDS_IN_RANGE = """
SELECT range AS id FROM range((SELECT min(id) FROM students), (SELECT max(id) FROM students) + 1)
WHERE range NOT IN (SELECT id FROM students)
"""

PAIR_INSERTS_WITH_FREE_IDS = """
WITH free AS (
  SELECT range AS new_id, row_number() OVER (ORDER BY range) AS k
  FROM range((SELECT min(id) FROM students) + 1,
             (SELECT max(id) FROM students) + (SELECT count(*) FROM student_inserts) + 1)
  WHERE range NOT IN (SELECT id FROM students)),
pend AS (
  SELECT *, row_number() OVER (ORDER BY batch_id, seq) AS k FROM student_inserts)
SELECT f.new_id, p.batch_id, p.seq, p.name, p.age, p.sex FROM pend p JOIN free f USING (k)
"""

MERGE_STUDENT_INSERTS_IDEMPOTENT = """
SELECT batch_id, seq, name, age, sex FROM (
  SELECT *, row_number() OVER (PARTITION BY name, age, sex ORDER BY batch_id, seq) AS k
  FROM student_inserts) p
WHERE k = 1 AND NOT EXISTS (
  SELECT 1 FROM students s
  WHERE s.name IS NOT DISTINCT FROM p.name AND s.age IS NOT DISTINCT FROM p.age
    AND s.sex IS NOT DISTINCT FROM p.sex)
"""

# Placement by id mod 4, the jobs' default partition count.
PLACE_STUDENTS_BY_ID_MOD = "SELECT id, CAST(((id % 4) + 4) % 4 AS INTEGER) AS partition FROM students"

STUDENT_IDS_PER_PARTITION = """
SELECT CAST(p.range AS INTEGER) AS partition,
       coalesce(list(s.id ORDER BY s.id) FILTER (WHERE s.id IS NOT NULL), []) AS ids
FROM range(4) p LEFT JOIN students s ON ((s.id % 4) + 4) % 4 = p.range
GROUP BY p.range
"""

ROWS_PER_PARTITION_REPORT = """
SELECT CAST(p.range AS INTEGER) AS partition, count(s.id) AS rows
FROM range(4) p LEFT JOIN students s ON ((s.id % 4) + 4) % 4 = p.range
GROUP BY p.range
"""

PLACE_ALL_IN_ONE_PARTITION = "SELECT id, name, age, sex, enrolled_at FROM students"
