"""Readers: columnar tables, header-bound CSV day files, raw day-file lines,
ZIP archives read in place, and file listings of the lake."""
