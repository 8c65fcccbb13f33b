"""Readers and writers for landed feeds, stored tables, text reports and external databases."""
