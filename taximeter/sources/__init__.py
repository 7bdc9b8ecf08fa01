"""Readers: the landed tables, landed JSON pages, a paged HTTP feed and JDBC."""
