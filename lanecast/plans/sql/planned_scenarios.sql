SELECT scenario, demand_multiplier AS d, freight_multiplier AS f, service_multiplier AS s
FROM planning_scenarios
WHERE isfinite(d) AND isfinite(f) AND isfinite(s)
