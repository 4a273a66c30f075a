"""Independent SQL (DuckDB dialect) for the customer history jobs."""

SCD2_STATUS_COUNTS_SQL = "SELECT Is_Current, count(*) AS record_count FROM member_history GROUP BY 1"

SCD2_DUPLICATE_CURRENT_SQL = """
SELECT CustomerID, count(*) AS current_count FROM member_history WHERE Is_Current = '1'
GROUP BY 1 HAVING count(*) > 1
"""

MEMBER_SEED_LOAD_SQL = """
SELECT CustomerID, Name, Email, Phone_Number, Address, JOIN_Date, Start_Date,
       CASE WHEN regexp_matches(End_Date, '^\\s*$') THEN NULL ELSE End_Date END AS End_Date, Is_Current
FROM member_history
"""

SCD2_MEMBER_MERGE_SQL = """
WITH h AS (SELECT CustomerID, Name, Email, Phone_Number, Address, JOIN_Date, Start_Date,
                  CASE WHEN regexp_matches(End_Date, '^\\s*$') THEN NULL ELSE End_Date END AS End_Date, Is_Current
           FROM member_history),
     k AS (SELECT DISTINCT CustomerID FROM member_updates)
SELECT h.CustomerID, Name, Email, Phone_Number, Address, JOIN_Date, Start_Date,
       CASE WHEN k.CustomerID IS NOT NULL AND Is_Current = '1' THEN '2025-05-24' ELSE End_Date END AS End_Date,
       CASE WHEN k.CustomerID IS NOT NULL AND Is_Current = '1' THEN '0' ELSE Is_Current END AS Is_Current
FROM h LEFT JOIN k ON h.CustomerID = k.CustomerID
UNION ALL
SELECT CustomerID, Name, Email, Phone_Number, Address, JOIN_Date, '2025-05-24', NULL, '1' FROM member_updates
"""

MEMBER_VERSION_HISTORY_SQL = """
SELECT CustomerID, Name, Email, Phone_Number, Address, JOIN_Date, Start_Date,
       End_Date, Is_Current,
       coalesce(CAST(try_strptime(Start_Date, '%m/%d/%Y') AS DATE), CAST(try_strptime(Start_Date, '%Y-%m-%d') AS DATE)) AS start_date
FROM member_history
"""

MEMBER_HISTORY_AS_OF_SQL = """
WITH h AS (SELECT CustomerID, Name, Email, Phone_Number, Address, JOIN_Date, Start_Date,
                  CASE WHEN regexp_matches(End_Date, '^\\s*$') THEN NULL ELSE End_Date END AS End_Date, Is_Current
           FROM member_history)
SELECT * FROM h
WHERE coalesce(CAST(try_strptime(Start_Date, '%m/%d/%Y') AS DATE), CAST(try_strptime(Start_Date, '%Y-%m-%d') AS DATE)) <= DATE '2025-05-24'
  AND (End_Date IS NULL
       OR coalesce(CAST(try_strptime(End_Date, '%m/%d/%Y') AS DATE), CAST(try_strptime(End_Date, '%Y-%m-%d') AS DATE)) > DATE '2025-05-24'
       OR coalesce(CAST(try_strptime(End_Date, '%m/%d/%Y') AS DATE), CAST(try_strptime(End_Date, '%Y-%m-%d') AS DATE)) IS NULL)
"""

MEMBER_ORACLES = {
    "scd2_status_counts": SCD2_STATUS_COUNTS_SQL,
    "scd2_duplicate_current": SCD2_DUPLICATE_CURRENT_SQL,
    "member_seed_load": MEMBER_SEED_LOAD_SQL,
    "scd2_member_merge": SCD2_MEMBER_MERGE_SQL,
    "member_version_history": MEMBER_VERSION_HISTORY_SQL,
    "member_history_as_of": MEMBER_HISTORY_AS_OF_SQL,
}
