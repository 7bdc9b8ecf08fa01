-- Landed records read back from JSON: the records themselves.
SELECT * FROM trip_records
