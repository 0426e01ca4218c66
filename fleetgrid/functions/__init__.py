"""Column expressions for GPS fix validation, grid arithmetic, geospatial calculations, UTC time and text formats."""
