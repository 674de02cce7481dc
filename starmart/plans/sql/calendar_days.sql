-- The days of the calendar dimension.
SELECT day::DATE AS full_date
FROM generate_series(DATE '2016-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS days(day)
