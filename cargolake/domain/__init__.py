"""Domain logic for reading the raw tables: code lookups, phase histories and stock balances."""
