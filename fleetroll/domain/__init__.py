"""Business rules shared across jobs, implemented as DataFrame transformations."""
