"""End-to-end batch jobs that read and write folders."""
