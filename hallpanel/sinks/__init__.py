"""Writers: snapshot CSV files and published report tables."""
