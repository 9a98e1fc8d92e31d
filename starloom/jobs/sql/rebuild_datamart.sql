WITH counted AS (FROM ($orders) WHERE changed_at > DATE '1900-01-01')
SELECT NULL::BIGINT AS id, * FROM ($latest_reports) WHERE $fits_datamart
