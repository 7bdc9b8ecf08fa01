-- Fare, tips, extras and tolls per date, as amounts and shares of their sum.
SELECT trip_date, component, amount, CAST(amount AS DOUBLE) / nullif(CAST(whole AS DOUBLE), 0) AS share
FROM (
    SELECT trip_date, 'fare' AS component, total_fare AS amount,
           total_fare + total_tips + total_extras + total_tolls AS whole FROM daily_kpis
    UNION ALL SELECT trip_date, 'tips', total_tips, total_fare + total_tips + total_extras + total_tolls FROM daily_kpis
    UNION ALL SELECT trip_date, 'extras', total_extras, total_fare + total_tips + total_extras + total_tolls FROM daily_kpis
    UNION ALL SELECT trip_date, 'tolls', total_tolls, total_fare + total_tips + total_extras + total_tolls FROM daily_kpis
) c
