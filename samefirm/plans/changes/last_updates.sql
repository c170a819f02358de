-- Each company's last edit.
FROM company_update
QUALIFY 1 = row_number() OVER (PARTITION BY company_id ORDER BY changed_at DESC, update_id DESC)
