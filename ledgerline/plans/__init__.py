"""Jobs that validate, write atomically and audit, and the standard half-year runs."""
