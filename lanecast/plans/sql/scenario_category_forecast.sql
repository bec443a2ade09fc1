-- uses: category_forecast, scenario_outlook
SELECT o.scenario AS scenario, date, category, forecast_units, forecast_units * o.multiplier
    AS scenario_units
FROM (
    SELECT *, unnest((SELECT list(scenario_outlook) FROM scenario_outlook)) AS o
    FROM category_forecast
)
