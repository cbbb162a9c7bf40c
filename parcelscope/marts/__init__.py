"""Order-level and item-level tables that the reports and models are built on."""
