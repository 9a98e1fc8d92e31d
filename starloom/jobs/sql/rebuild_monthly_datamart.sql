WITH counted AS ($dated_orders)
SELECT NULL::BIGINT AS id, * FROM ($monthly_reports) WHERE $fits_datamart
