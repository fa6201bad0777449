"""Sales reports built from the office detail, the register and the fleet changes."""
