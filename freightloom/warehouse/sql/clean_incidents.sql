SELECT * FROM incidents_with_dates
QUALIFY load_seq = min(load_seq) OVER (PARTITION BY incident_id)
