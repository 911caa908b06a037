WITH cases AS (
    SELECT id, unnest(['zero', 'last_month', 'mean_3', 'last_year']) AS method, coalesce(actual, 0) AS actual,
           unnest([0, coalesce(last_month, 0), coalesce(mean_3, 0), coalesce(last_year, 0)]) AS forecast
    FROM forecast_requests LEFT JOIN levels USING (shop_id, item_id) LEFT JOIN actuals USING (shop_id, item_id)
)
SELECT method, count(id) AS requests, sqrt(avg((forecast - actual) ** 2)) AS rmse, avg(abs(forecast - actual)) AS mae,
       avg(forecast) AS mean_forecast, avg(actual) AS mean_actual
FROM (VALUES ('zero'), ('last_month'), ('mean_3'), ('last_year')) AS methods (method)
LEFT JOIN cases USING (method) GROUP BY method
