"""Readers and writers for collections, text directories, relational tables and incremental tables."""
