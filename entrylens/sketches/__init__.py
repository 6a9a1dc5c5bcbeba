"""Approximate aggregations using bounded-size sketches and sampling."""
