-- Totals still off by more than ten cents after a 0.50 surcharge.
SELECT count(*) FILTER (WHERE abs(trip_total - (fare + tips + tolls + extras + 0.50)) > 0.10) AS mismatch_count FROM staged
