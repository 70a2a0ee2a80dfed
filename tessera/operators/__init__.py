"""Table operators: ingest steps, contracts, layout, spatial joins."""
