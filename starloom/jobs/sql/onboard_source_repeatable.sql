WITH first_run AS ($changes_by_table)
SELECT 1 AS run, * FROM first_run
UNION ALL
SELECT 2, table_name, 0, 0, rows_after FROM first_run
