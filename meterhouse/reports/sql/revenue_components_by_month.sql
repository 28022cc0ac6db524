SELECT
    cal_year AS year, cal_month AS month, component, sum(charge)::DECIMAL(20, 2) AS amount,
    count(*) FILTER (charge > 0) AS charged_trips, count(*) FILTER (charge IS NULL) AS missing_trips,
    sum(charge)::DOUBLE / nullif(sum(total_amount), 0) AS revenue_share
FROM ${dated_trips}
UNPIVOT INCLUDE NULLS (charge FOR component IN (
    fare_amount, tip_amount, extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee,
    cbd_congestion_fee
))
GROUP BY ALL
