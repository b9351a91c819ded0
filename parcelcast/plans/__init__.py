"""End-to-end batch jobs that move data through the source, bronze, silver and gold layers."""
