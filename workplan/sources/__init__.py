"""Readers: the service's tables, workbooks, the user file and JDBC."""
