SELECT DISTINCT * FROM monthly_changes
