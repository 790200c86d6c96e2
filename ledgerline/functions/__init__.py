"""Column expressions for string parsing, JSON, monetary amounts and UTC timestamps."""
