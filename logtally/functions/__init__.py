"""Column expressions: line grammars, clock arithmetic and text measures."""
