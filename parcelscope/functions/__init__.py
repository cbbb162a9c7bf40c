"""Column expressions shared by the marts, reports and models."""
