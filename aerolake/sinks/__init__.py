"""Writers: versioned table publishing, staged CSV files, catalog tables and JDBC."""
