"""Readers and writers: tables, text folders, topics, entry logs, JDBC and bulk loads."""
