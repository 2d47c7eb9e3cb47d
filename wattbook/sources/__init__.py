"""Reading and writing ledgers and their input feeds."""
