-- The minute dimension's columns for a table named minutes with a column named moment.
SELECT
    strftime(moment, '%Y%m%d%H%M')::BIGINT AS datetime_id, moment AS full_datetime, moment::DATE AS cal_date,
    year(moment)::INTEGER AS cal_year, quarter(moment)::INTEGER AS cal_quarter, month(moment)::INTEGER AS cal_month,
    day(moment)::INTEGER AS cal_day, hour(moment)::INTEGER AS cal_hour, minute(moment)::INTEGER AS cal_minute,
    (dayofweek(moment) + 1)::INTEGER AS day_of_week, dayofweek(moment) IN (0, 6) AS is_weekend
FROM minutes
