"""Transform a registry snapshot into enrollment records in the CRM schema."""
