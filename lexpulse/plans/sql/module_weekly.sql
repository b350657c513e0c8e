SELECT * FROM module_weekly
