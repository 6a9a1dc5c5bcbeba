"""Core transformations: hit flattening, sessionisation, funnels, ordering and graph operations."""
