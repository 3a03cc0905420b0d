"""DuckDB reference queries for the text similarity jobs."""

from talentloom.plans.affinity import (
    IN_HOUSE_COURSE_LABEL,
    HISTORY_TABLE_BY_COLUMN,
    TEXT_COLUMNS,
)
from talentloom.plans.tables_sql import PAIRS

_TEXTS_SQL = " UNION ".join(
    f"SELECT {column} AS text FROM {table}"
    for table, columns in TEXT_COLUMNS.items()
    for column in columns
)

EMBED_TEXTS = f"""
SELECT text, CAST(count(token) AS INT) AS n_tokens,
       [{", ".join(f"coalesce(avg(CAST(tokens.vector[{j}] AS DOUBLE)), 0)" for j in range(1, 33))}] AS vector
FROM ({_TEXTS_SQL}) LEFT JOIN token_vectors AS tokens ON contains(text, token)
WHERE text IS NOT NULL GROUP BY text
"""

_COSINE_SQL = """coalesce(list_dot_product(a.vector, b.vector)
    / nullif(sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 0), 0)"""

CATEGORY_TITLE_SIMILARITY = f"""
WITH vectors AS ({EMBED_TEXTS}),
combined AS (
    SELECT unnest((SELECT list(v) FROM vectors AS v WHERE text IN (SELECT category FROM {PAIRS}))) AS a, b
    FROM vectors AS b WHERE text IN (SELECT course_title FROM lesson_activity) AND text != '{IN_HOUSE_COURSE_LABEL}')
SELECT a.text AS category, b.text AS course_title, {_COSINE_SQL} AS similarity FROM combined
"""


def _affinity_sql(table: str, prefix_by_expr: dict[str, str]) -> str:
    join_clauses = [
        f"""LEFT JOIN (
            SELECT employee_id, category, avg({_COSINE_SQL}) AS {prefix}sim_mean, max({_COSINE_SQL}) AS {prefix}sim_max,
                   min({_COSINE_SQL}) AS {prefix}sim_min
            FROM pairs JOIN (SELECT DISTINCT employee_id, {text_expr} AS studied FROM {table}) USING (employee_id)
            JOIN vectors AS a ON a.text = category JOIN vectors AS b ON b.text = studied
            GROUP BY employee_id, category) USING (employee_id, category)"""
        for text_expr, prefix in prefix_by_expr.items()
    ]
    return f"""
    WITH vectors AS ({EMBED_TEXTS}), pairs AS (SELECT employee_id, category FROM {PAIRS})
    SELECT * FROM pairs {" ".join(join_clauses)}"""


LESSON_CATEGORY_AFFINITY = _affinity_sql(
    "lesson_activity", {f"nullif(course_category, '{IN_HOUSE_COURSE_LABEL}')": ""}
)
LESSON_TITLE_AFFINITY = _affinity_sql(
    "lesson_activity", {f"nullif(course_title, '{IN_HOUSE_COURSE_LABEL}')": ""}
)
DIGITAL_AFFINITY = _affinity_sql(
    "digital_trainings", {"training_category": "category_", "training_name": "name_"}
)
HR_AFFINITY = _affinity_sql(
    "hr_programs", {"program_category": "category_", "program_name": "name_"}
)

_HISTORIES_SQL = " UNION ".join(
    f"SELECT employee_id, '{column}' AS attribute, {column} AS text FROM {table}"
    for column, table in HISTORY_TABLE_BY_COLUMN.items()
)

SUBWORD_AFFINITY = f"""
WITH pieces AS (
    SELECT text, unnest(list_transform(range(1, length(text) - width + 2), lambda i: text[i:i + width - 1])) AS gram
    FROM (SELECT text, unnest([1, 2, 3]) AS width FROM ({_TEXTS_SQL}))
), entries AS (
    SELECT text, gram, count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY text)) AS entry
    FROM pieces WHERE NOT contains(gram, chr(10)) GROUP BY text, gram
), cosines AS (
    SELECT a.text AS category, b.text, sum(a.entry * b.entry) AS cosine
    FROM entries AS a JOIN entries AS b USING (gram) WHERE a.text IN (SELECT category FROM {PAIRS}) GROUP BY ALL
), compared AS (
    SELECT employee_id, category, attribute, CASE WHEN text IS NOT NULL THEN coalesce(cosine, 0) END AS similarity
    FROM (SELECT employee_id, category, unnest({list(HISTORY_TABLE_BY_COLUMN)}) AS attribute FROM {PAIRS})
    LEFT JOIN (FROM ({_HISTORIES_SQL}) WHERE text != '{IN_HOUSE_COURSE_LABEL}' OR attribute NOT LIKE 'course%')
        USING (employee_id, attribute)
    LEFT JOIN cosines USING (category, text)
)
SELECT employee_id, category, attribute, count(similarity) AS n_texts, avg(similarity) AS sim_mean,
       max(similarity) AS sim_max, min(similarity) AS sim_min
FROM compared GROUP BY ALL
"""
