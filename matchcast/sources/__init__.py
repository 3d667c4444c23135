"""Reading inputs with declared schemas and writing tables to shared storage."""
