"""Column expressions for the registry rules: status, key matching, text normalizing, UTC dates."""
