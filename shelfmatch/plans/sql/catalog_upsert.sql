SELECT id, title, description, manufacturer, price, update_id FROM latest_updates WHERE NOT is_deleted
UNION ALL
SELECT id, title, description, manufacturer, price, NULL FROM right_records ANTI JOIN updates USING (id)
