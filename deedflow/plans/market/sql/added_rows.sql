SELECT * FROM monthly_changes WHERE record_status = 'A'
