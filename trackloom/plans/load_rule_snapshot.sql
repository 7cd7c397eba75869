-- The last row read for each name, from the live rule table and then the staged one. For checking (DuckDB).
WITH rows_in_order AS (
    SELECT event_name, ta_format, 'mapping_rules' AS source_table, 1 AS table_number, rule_id AS id FROM mapping_rules
    UNION ALL
    SELECT event_name, ta_format, 'staged_rules', 2, draft_id FROM staged_rules
)
SELECT event_name, ta_format, source_table, count(*) OVER (PARTITION BY event_name) AS rows_read
FROM rows_in_order
WHERE event_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_name ORDER BY table_number DESC, id DESC) = 1
