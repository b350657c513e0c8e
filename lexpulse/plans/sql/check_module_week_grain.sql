SELECT week_start, module_tag, count(*) AS row_count FROM module_weekly GROUP BY week_start, module_tag HAVING count(*) > 1
