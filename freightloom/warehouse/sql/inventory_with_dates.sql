-- Every raw snapshot, with its date text read.
SELECT * REPLACE (try_cast(regexp_extract(regexp_replace(snapshot_date, '^ *0000', '?'),
                                          '^ *(\d{4}-\d\d-\d\d)', 1) AS DATE) AS snapshot_date)
FROM raw_inventory
