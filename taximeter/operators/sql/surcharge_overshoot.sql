-- Parts plus the 0.50 surcharge above the total by more than ten cents.
SELECT count(*) FILTER (WHERE trip_total - (fare + tips + tolls + extras + 0.50) < -0.10) AS overshoot_count FROM staged
