"""Scalar functions: row text, strict typing, load ids, and the polynomial string hash."""
