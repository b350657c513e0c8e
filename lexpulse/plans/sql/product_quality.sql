SELECT * FROM module_weekly ORDER BY module_tag ASC NULLS LAST, week_start
