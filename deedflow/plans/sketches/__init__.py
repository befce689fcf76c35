"""Approximate queries using bounded-size sketches with known error bounds."""
