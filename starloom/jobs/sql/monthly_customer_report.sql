WITH counted AS ($dated_orders) FROM ($monthly_reports)
