"""Column expressions: decoding, strict message parsing, dates, names, prices."""
