"""Column functions: WKB decoding, geometry measures and predicates, text keys."""
