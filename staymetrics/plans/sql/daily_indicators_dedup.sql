-- Each distinct daily counter row once.
SELECT DISTINCT * FROM daily_indicators
