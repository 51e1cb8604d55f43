"""Readers and writers: raw feeds, loaded tables, documents and shared work folders."""
