-- The sibling relations under the delivery's column names.
FROM ${sibling_relations}
    AS edge(domain, countryCode, relationship_company_domain, relationship, relationship_country)
