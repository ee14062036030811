"""Readers: stored tables, CSV, GeoJSON, HTML pages and XLSX workbooks."""
