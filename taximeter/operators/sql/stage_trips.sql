-- One typed staging row per trip.
SELECT * FROM staged
