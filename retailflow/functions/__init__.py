"""Column expressions for type parsing, CSV fields, monetary amounts and calendar months."""
