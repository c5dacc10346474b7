"""Pipeline definitions: the dependencies between tables and which intermediate results are materialized."""
