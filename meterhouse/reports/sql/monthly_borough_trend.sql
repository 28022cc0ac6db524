WITH monthly AS (
    SELECT pickup_borough, year, month, count(*) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM ${counted_trips}
    GROUP BY ALL
)
SELECT
    m.*, (m.revenue - b.revenue)::DOUBLE / nullif(b.revenue, 0) AS revenue_growth,
    (sum(m.revenue) OVER (PARTITION BY m.pickup_borough, m.year ORDER BY m.month))::DECIMAL(20, 2) AS revenue_ytd
FROM monthly m
LEFT JOIN monthly b
    ON b.pickup_borough IS NOT DISTINCT FROM m.pickup_borough AND b.year * 12 + b.month + 1 = m.year * 12 + m.month
