-- The contact rows in use, each with its one country.
WITH policy AS ${default_policy}
FROM ${contacts_by_policy}
