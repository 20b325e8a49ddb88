"""DataFrame -> DataFrame operators; each passes unrelated columns through."""
