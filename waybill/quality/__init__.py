"""Data quality checks on rejected and accepted rows, and on the completeness of loaded data."""
