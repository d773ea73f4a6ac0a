"""Warehouse builds: national and region loads, birth detail, partitioned copy, rebuild."""
