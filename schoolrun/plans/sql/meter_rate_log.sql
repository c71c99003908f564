SELECT * FROM meter_rates WHERE rate IS NOT NULL
