-- The company rows that are whitelisted or active.
FROM company WHERE company_status IN ('whitelist', 'active')
