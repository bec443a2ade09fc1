-- uses: daily_demand
SELECT * FROM daily_demand
