-- The corrections of all four attributes.
FROM ${value_corrections} UNION ALL FROM ${code_corrections}
