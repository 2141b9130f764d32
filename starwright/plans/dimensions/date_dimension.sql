WITH days AS (
    SELECT unnest(generate_series(min(o_orderdate)::DATE, max(o_orderdate)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM orders
)
SELECT d AS calendar_date, strftime(d, '%Y%m%d')::INT AS date_key, year(d)::INT AS year_no,
       quarter(d)::INT AS quarter_no, month(d)::INT AS month_no, isodow(d)::INT AS weekday_no,
       isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week, d = last_day(d) AS is_month_end
FROM days
