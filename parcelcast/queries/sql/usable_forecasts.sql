SELECT * FROM forecast_log WHERE NOT isnan(forecast_days)
