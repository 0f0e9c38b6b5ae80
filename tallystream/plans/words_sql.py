"""Reference SQL (DuckDB dialect) for the word jobs over the ``text_lines`` view."""

# Tokens with the classic split rules: trailing spaces removed, a line of spaces gives none.
_TOKENS_CTE = """
WITH tokenized AS (
    SELECT file_path, line_no, landed_at,
           CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
    FROM text_lines
),
occurrences AS (
    SELECT file_path, line_no, landed_at,
           unnest(range(1, len(tokens) + 1)) AS token_pos, unnest(tokens) AS word
    FROM tokenized
)
"""

WORD_COUNTS_SQL = _TOKENS_CTE + """
SELECT word, count(*) AS cnt FROM occurrences GROUP BY word
"""

LINE_TOKENS_SQL = _TOKENS_CTE + """
SELECT file_path, line_no, tokens FROM tokenized
"""

RUNNING_WORD_COUNTS_SQL = _TOKENS_CTE + """
SELECT file_path, line_no, CAST(token_pos AS INTEGER) AS token_pos, word,
       row_number() OVER (PARTITION BY word
                          ORDER BY landed_at, file_path, line_no, token_pos) AS running_cnt
FROM occurrences
"""

FIRST_FILE_OF_SAME_CONTENT_SQL = """
WITH files AS (
    SELECT file_path, min(landed_at) AS landed_at, count(*) AS lines, list({'n': line_no, 'v': value} ORDER BY line_no) AS content
    FROM text_lines GROUP BY file_path
)
SELECT file_path, first_value(file_path) OVER (PARTITION BY content ORDER BY landed_at, file_path) AS original_path, lines FROM files
"""
