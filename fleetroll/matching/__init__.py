"""Entity resolution and similarity matching for company names, related managers and comparable ships."""
