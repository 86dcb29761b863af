"""Batch jobs that maintain tables in a store. Each can be interrupted at any point and safely rerun."""
