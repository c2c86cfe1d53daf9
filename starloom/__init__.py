"""A PySpark sales warehouse that builds a validated star schema from CRM and ERP feeds."""
