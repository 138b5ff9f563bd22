SELECT stock.*, kind, base_output, production_limit, 3 * production_limit AS cap
FROM stock LEFT JOIN game_resources USING (game_id, resource_no)
