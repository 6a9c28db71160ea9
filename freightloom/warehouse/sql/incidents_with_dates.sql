-- Every raw incident row, with its date text read.
SELECT * REPLACE (try_cast(regexp_extract(regexp_replace(incident_date, '^ *0000', '?'),
                                          '^ *(\d{4}-\d\d-\d\d)', 1) AS DATE) AS incident_date)
FROM raw_incidents
