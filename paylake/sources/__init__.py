"""Reading and writing the raw lake: envelopes, typed raw views and NDJSON landing."""
