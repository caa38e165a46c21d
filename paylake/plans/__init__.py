"""Models built from staged tables: dimensions, histories, facts, marts and ledgers."""
