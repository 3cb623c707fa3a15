"""Migration of legacy CSV files and workbooks: staging, validation, loading and reporting."""
