"""Inputs: landed Parquet tables, ERP export rows with their header row, and plan
workbooks as decoded sheet rows or as .xlsx files."""
