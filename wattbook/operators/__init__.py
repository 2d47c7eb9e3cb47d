"""DataFrame operators over a ledger. Each takes DataFrames and returns DataFrames;
only the store in ``wattbook.sources.ledger_io`` writes."""
