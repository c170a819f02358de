-- The contact counts once the whole export has arrived.
FROM ${market_contacts}
