-- The stored trips with the columns of staging; they have no census tracts.
SELECT *, CAST(NULL AS VARCHAR) AS pickup_census_tract, CAST(NULL AS VARCHAR) AS dropoff_census_tract
FROM stored_trips
