SELECT * FROM quality_weekly
