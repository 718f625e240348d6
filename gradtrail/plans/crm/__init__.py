"""Maintenance of the CRM, the alumni database that staff update manually: checks, derived fields, backups and extracts."""
