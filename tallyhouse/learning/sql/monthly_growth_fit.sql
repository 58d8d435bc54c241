SELECT country_id, strftime(snapshot_date, '%Y-%m') AS year_month, count(*) AS points,
       round(regr_slope(y, x), 6) AS daily_growth,
       if(min(active) < max(active), round(regr_r2(y, x), 6), NULL) AS r_squared,
       exp(regr_intercept(y, x) + regr_slope(y, x) * max(x)) AS fitted_active
FROM (SELECT *, ln(active) AS y, day(snapshot_date) AS x FROM (${snapshots}) WHERE active > 0)
GROUP BY country_id, year_month
HAVING points >= 3
