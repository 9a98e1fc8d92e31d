SELECT coalesce(max(load_dttm), DATE '1900-01-01') FROM load_dates
