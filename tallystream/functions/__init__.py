"""Column expressions: token rules, start-up log decoding, keyed-line decoding, rendering."""
