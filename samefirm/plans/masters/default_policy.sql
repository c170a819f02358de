-- The settings of a run unless stated otherwise.
SELECT
    'US' AS home_country,
    'US' AS default_contact_country,
    ['brd', 'chf', 'vp', 'dir', 'mgr'] AS senior_levels,
    'siq' AS trusted_source,
    false AS ignore_null_domains
