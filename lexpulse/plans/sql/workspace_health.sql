SELECT * FROM workspace_health
