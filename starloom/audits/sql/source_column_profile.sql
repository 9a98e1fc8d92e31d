WITH cells AS (
    SELECT 'source_orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM source_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'source_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM source_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS occurrences FROM cells
), declared AS (
    SELECT 'source_orders' AS table_name, column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE source_orders)
    UNION ALL
    SELECT 'source_customers', column_name, column_type = 'VARCHAR' FROM (DESCRIBE source_customers)
)
SELECT table_name, column_name, count(occurrences) AS row_count, count(occurrences) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, coalesce(max(occurrences), 0) AS top_count,
       if(is_text, count(*) FILTER (value = ''), NULL) AS empty_count,
       if(is_text, count(*) FILTER (value LIKE ' %' OR value LIKE '% '), NULL) AS padded_count,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
