SELECT 'module_tag_raw' AS field, module_tag_raw AS value, count(*) AS row_count FROM stage_events
WHERE module_tag_raw IS NOT NULL GROUP BY module_tag_raw
UNION ALL SELECT 'module_tag', module_tag, count(*) FROM stage_events WHERE module_tag IS NOT NULL GROUP BY module_tag
UNION ALL SELECT 'thumbs_raw', CAST(thumbs AS VARCHAR), count(*) FROM kept_feedback WHERE thumbs IS NOT NULL GROUP BY thumbs
UNION ALL SELECT 'reason_tag_raw', coalesce(reason_tag, '<null>'), count(*) FROM kept_feedback GROUP BY reason_tag
