"""Writers: headed CSV report folders, partitioned columnar tables, JDBC tables
and object-store uploads."""
