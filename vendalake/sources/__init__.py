"""Where data comes from and goes to: the extract and masters, JDBC tables, the lake table."""
