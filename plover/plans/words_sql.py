"""Reference SQL (DuckDB dialect) for the text-corpus jobs in ``plover.plans.words``."""

_OCCURRENCES = r"""
WITH w AS (
  SELECT file_name, line_no,
         list_filter(regexp_split_to_array(line, '[ \t\n\r]+'), lambda x: x <> '') AS ws
  FROM text_lines),
occ AS (
  SELECT file_name, line_no, CAST(unnest(range(1, len(ws) + 1)) AS INTEGER) AS pos,
         unnest(ws) AS word
  FROM w)
"""

WORD_COUNT = _OCCURRENCES + "SELECT word, count(*) AS n FROM occ GROUP BY word"

FOLDED_WORD_COUNT = _OCCURRENCES + r"""
SELECT word, count(*) AS n FROM (
  SELECT lower(regexp_replace(word, '[.,]+$', '')) AS word FROM occ)
WHERE word <> '' GROUP BY word
"""

TOP_WORDS = _OCCURRENCES + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rnk, word, n
FROM (SELECT word, count(*) AS n FROM occ GROUP BY word)
QUALIFY rnk <= 20
"""

SPLIT_WORDS = _OCCURRENCES + "SELECT file_name, line_no, pos, word FROM occ"

WORDS_CONTAINING_H = _OCCURRENCES + """
SELECT file_name, line_no, pos, word FROM occ WHERE contains(word, 'h')
"""

COPY_TEXT_LINES = "SELECT line FROM text_lines"

WORD_WEIGHTS_PER_FILE = _OCCURRENCES + r"""
, f AS (
  SELECT file_name, lower(regexp_replace(word, '[.,]+$', '')) AS word, count(*) AS n
  FROM occ GROUP BY 1, 2),
k AS (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM f WHERE word <> '')
SELECT file_name, word, n, files,
       n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files) AS weight
FROM k
"""

PHRASES_IN_CORPUS = _OCCURRENCES + r"""
, f AS (
  SELECT file_name, line_no, pos, lower(regexp_replace(word, '[.,]+$', '')) AS word FROM occ),
p AS (
  SELECT word AS first_word, lead(word) OVER (PARTITION BY file_name, line_no ORDER BY pos) AS second_word
  FROM f WHERE word <> ''),
c AS (SELECT first_word, second_word, count(*) AS n FROM p WHERE second_word IS NOT NULL GROUP BY 1, 2)
SELECT first_word, second_word, n,
       n * CAST(sum(n) OVER () AS DOUBLE)
       / (CAST(sum(n) OVER (PARTITION BY first_word) AS DOUBLE) * sum(n) OVER (PARTITION BY second_word)) AS lift
FROM c
"""
