"""Models trained on purchase history. Each is stored as plain tables and applied with joins or column expressions."""
