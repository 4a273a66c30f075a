"""Independent SQL (DuckDB dialect) for employee, sales-table and text jobs."""

_EMP_LINES = r"""
WITH f AS (SELECT file_name, string_split(regexp_replace(body, '\n$', ''), chr(10)) AS ls
           FROM landing_files WHERE feed = 'employees'),
l AS (SELECT file_name, ls[1] AS first, generate_subscripts(ls, 1) AS line_no, unnest(ls) AS line FROM f),
k AS (SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line, string_split(line, ',') AS p
      FROM l WHERE regexp_matches(line, '\S') AND line <> first)
SELECT file_name, line_no, line,
       len(p) = 9 AND regexp_full_match(p[1], '\s*[+-]?[0-9]+\s*') AND regexp_full_match(p[9], '\s*[+-]?[0-9]+\s*')
       AND regexp_full_match(p[5], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
       AND regexp_full_match(p[8], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS valid, p
FROM k
"""

EMPLOYEE_LINES_VALIDATE_SQL = f"SELECT file_name, line_no, line, valid FROM ({_EMP_LINES})"
EMPLOYEE_NAME_COUNTS_SQL = f"SELECT p[2] AS name, count(*) AS line_count FROM ({_EMP_LINES}) GROUP BY 1"
EMPLOYEE_AVG_SALARY_BY_DEPARTMENT_SQL = f"""
SELECT p[3] AS department, avg(CAST(trim(p[5]) AS DOUBLE)) AS avg_salary FROM ({_EMP_LINES}) WHERE valid GROUP BY 1
"""
EMPLOYEE_HEADCOUNT_BY_DEPARTMENT_SQL = f"""
SELECT p[3] AS department, count(*) AS headcount FROM ({_EMP_LINES}) WHERE valid GROUP BY 1
"""


def _initcap(c: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({c}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


SALES_RECORDS_NORMALIZE_SQL = f"""
SELECT 'database' AS source_type, CAST(id AS VARCHAR) AS record_id,
       CASE WHEN customer_name IN ('N/A', 'None', 'null', '') THEN NULL ELSE customer_name END AS customer_name,
       CAST(NULL AS INTEGER) AS age, {_initcap('city')} AS city, {_initcap('product')} AS product,
       quantity, price, lower(order_status) AS status, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS event_time,
       CAST(price * quantity AS DECIMAL(12, 2)) AS total_amount
FROM sales_records
"""

SALES_RECORDS_INCREMENTAL_SQL = """
SELECT *, max(id) OVER () AS new_last FROM sales_records
"""

_TOKENS = r"""
SELECT doc_id, list_filter(string_split(regexp_replace(lower(coalesce(text, '')), '[^\p{L} ]', '', 'g'), ' '),
                           lambda w: w <> '') AS tokens
FROM documents
"""

TOKENIZE_DOCUMENTS_SQL = _TOKENS

VOCABULARY_SQL = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS "index"
FROM (SELECT DISTINCT unnest(tokens) AS term FROM ({_TOKENS}))
"""

BINARY_VECTORS_SQL = f"""
WITH t AS ({_TOKENS}), v AS ({VOCABULARY_SQL}),
p AS (SELECT DISTINCT doc_id, unnest(tokens) AS term FROM t)
SELECT t.doc_id, coalesce(list_sort(list(v."index") FILTER (WHERE v."index" IS NOT NULL)), []) AS term_indices,
       CAST(count(v."index") AS INTEGER) AS n_terms
FROM t LEFT JOIN p ON p.doc_id = t.doc_id LEFT JOIN v ON v.term = p.term
GROUP BY t.doc_id
"""

COSINE_PAIRS_SQL = f"""
WITH p AS (SELECT DISTINCT doc_id, unnest(tokens) AS term FROM ({_TOKENS})),
n AS (SELECT doc_id, count(*) AS n FROM p GROUP BY 1),
s AS (SELECT a.doc_id AS id_a, b.doc_id AS id_b, count(*) AS shared
      FROM p a JOIN p b ON a.term = b.term AND a.doc_id < b.doc_id GROUP BY 1, 2)
SELECT id_a, id_b, shared, shared / sqrt(na.n * nb.n) AS score
FROM s JOIN n na ON na.doc_id = id_a JOIN n nb ON nb.doc_id = id_b
"""

FEED_ORACLES = {
}
