$changes_by_table
