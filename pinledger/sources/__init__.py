"""Reading the registry tables, storage helpers and the JDBC reader."""
