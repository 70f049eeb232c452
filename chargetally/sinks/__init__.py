"""Writers for Parquet tables, the upload history and upload files."""
