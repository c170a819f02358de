-- The master relations under the delivery's column names.
FROM ${master_relations}
    AS edge(domain, countryCode, relationship_company_domain, relationship, relationship_country)
