"""Reference SQL (DuckDB dialect) for the remark and line jobs."""

from __future__ import annotations

# tokens of each line: trailing spaces removed; an empty line is one empty
# token, a line of only spaces none, otherwise a split at every single space
REMARK_TOKENS = (
    "(SELECT remark_id, Id, unnest(CASE WHEN value = '' THEN [''] "
    "WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END) AS word, "
    "generate_subscripts(CASE WHEN value = '' THEN [''] "
    "WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END, 1)::INTEGER AS pos FROM listing_remarks)"
)

TOKENIZE_REMARKS_SQL = f"SELECT remark_id, Id, pos, word FROM {REMARK_TOKENS}"

REMARK_WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {REMARK_TOKENS} GROUP BY word"

TOP_REMARK_WORDS_SQL = (
    "SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n "
    f"FROM ({REMARK_WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100"
)

DROP_HEADER_LINES_SQL = (
    "SELECT * FROM feature_lines WHERE value <> (SELECT value FROM feature_lines ORDER BY line_id LIMIT 1)"
)
