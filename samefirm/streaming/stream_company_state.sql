-- Each company's state once all edits have arrived.
SELECT company_id, update_id, changed_at, state IS NULL AS deleted, state.*
FROM ${edit_states} SEMI JOIN ${last_updates} USING (update_id)
