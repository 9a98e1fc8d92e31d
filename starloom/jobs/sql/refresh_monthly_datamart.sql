$refreshed_monthly_datamart
